"""Hourly electricity price forecasting for many series at once, on PySpark."""

from hourcast.config import Boosting, FeatureSwitches, Folds, ForecastSettings, Period
from hourcast.models.pipelines import Ridge
from hourcast.sources.market import Market

__all__ = [
    "Boosting",
    "FeatureSwitches",
    "Folds",
    "ForecastSettings",
    "Market",
    "Period",
    "Ridge",
]
