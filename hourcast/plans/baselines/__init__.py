"""Baseline forecasts that need no trained tree model, and benchmark scores for trained models."""
