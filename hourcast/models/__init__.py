"""Boosted-tree autoregression: learners, the fold ensemble and model persistence."""
