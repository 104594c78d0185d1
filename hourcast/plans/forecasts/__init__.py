"""Jobs that train gradient-boosted trees: forecasts, backtests, request serving and experiments."""
