"""Jobs for exploratory price analysis and feature selection."""
