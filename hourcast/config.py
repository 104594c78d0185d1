"""Market constants and configuration for feature engineering and forecasting."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from typing import Protocol, runtime_checkable

import numpy as np
from pyspark.ml import Estimator

MARKET_TIME_ZONE = "Europe/Istanbul"

# Forecast horizons, in hours.
DAY_AHEAD_HOURS = 24
FIVE_DAY_HOURS = 120

# Lags and window sizes, in rows.
PRICE_LAGS = (24, 48, 72, 96, 120, 144, 256, 400, 512, 724, 1024)
SPARSE_PRICE_LAGS = (36, 72, 128, 256, 400, 512, 724, 1024)
REALISED_LAG = 24
WEATHER_LAGS = (1, 11)
DAILY_LAGS = (1, 2, 3, 4, 5)
ROLLING_SHIFT = 24
ROLLING_WINDOW_SIZES = (10, 20)
HOLIDAY_LOOKAHEADS = (3, 7)

# Maximum number of weather cities per zone.
CITIES_PER_ZONE = 9

# Generation columns available as model features.
FUELS = (
    "fueloil",
    "black_coal",
    "lignite",
    "geothermal",
    "natural_gas",
    "river",
    "dammed_hydro",
    "biomass",
    "import_coal",
    "asphaltite_coal",
    "wind",
    "sun",
    "import_export",
    "wasteheat",
)


@dataclass(frozen=True)
class Period:
    """Inclusive date range of history to load; open-ended if ``end`` is not set.

    The first ``warmup_days`` only seed the forward fills and are excluded from model input. Each
    series is forecast from its own latest hour, unless ``origin`` sets a common forecast origin,
    which must be on the hour. History then ends with that hour, and ``end`` is set to its date.
    """

    start: date = date(2021, 1, 1)
    end: date | None = None
    warmup_days: int = 2
    origin: datetime | None = None

    def __post_init__(self) -> None:
        if self.origin is not None:
            origin_hour = self.origin.replace(minute=0, second=0, microsecond=0)
            if self.origin != origin_hour or self.end not in (None, self.origin.date()):
                raise ValueError(
                    "the origin must be a full hour on the last day of history"
                )
            object.__setattr__(self, "end", self.origin.date())
        if self.end is not None and self.end < self.start:
            raise ValueError(
                f"history ends on {self.end}, before it starts on {self.start}"
            )

    @property
    def first_model_day(self) -> date:
        return self.start + timedelta(days=self.warmup_days)


@dataclass(frozen=True)
class FeatureSwitches:
    """Flags that select the feature groups included in the model input."""

    holidays: bool = True
    cyclical: bool = True
    splines: bool = True
    day_parts: bool = True
    price_lag: bool = False
    generation: bool = False
    consumption: bool = False
    weather: bool = False
    weather_lags: bool = False

    def __post_init__(self) -> None:
        if self.weather_lags and not self.weather:
            raise ValueError("weather_lags needs the weather switch")


ALL_FEATURES = FeatureSwitches(
    price_lag=True, generation=True, consumption=True, weather=True, weather_lags=True
)


@dataclass(frozen=True)
class Folds:
    """Expanding-window backtest that validates on the last ``count`` blocks of ``rows`` rows."""

    count: int = 3
    rows: int = 24

    def __post_init__(self) -> None:
        if min(self.count, self.rows) < 1:
            raise ValueError("a backtest needs at least one fold of at least one row")

    @property
    def held_out(self) -> int:
        return self.count * self.rows


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted regression trees with squared loss.

    One model is trained per series, or a single global model if ``shared`` is set.
    """

    trees: int = 1000
    depth: int = 6
    learning_rate: float = 0.03
    bins: int = 32
    min_leaf_rows: int = 20
    seed: int = 42
    shared: bool = False

    def __post_init__(self) -> None:
        if min(self.trees, self.depth, self.min_leaf_rows) < 1 or self.bins < 2:
            raise ValueError(
                "trees, depth and min_leaf_rows must be positive, and bins at least 2"
            )
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must lie above 0 and be at most 1")


@runtime_checkable
class Regressor(Protocol):
    """A single-node, scikit-learn-style model, with one row of ``x`` per sample."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> object: ...

    def predict(self, x: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class ForecastSettings:
    """Training and prediction settings for a forecast run.

    Fold models are the trees configured by ``boosting``, unless ``estimator`` is set. An MLlib
    estimator is trained on all series together, while a ``Regressor`` is copied for each series.
    """

    horizon: int = DAY_AHEAD_HOURS
    period: Period = Period()
    features: FeatureSwitches = FeatureSwitches()
    lags: tuple[int, ...] = PRICE_LAGS
    folds: Folds = Folds()
    boosting: Boosting = Boosting()
    log_target: bool = False
    estimator: Estimator | Regressor | Boosting | None = None

    def __post_init__(self) -> None:
        if self.horizon < 1 or not self.lags or min(self.lags) < 1:
            raise ValueError("the horizon and at least one price lag must be positive")
        realised_features = [
            name
            for name in ("price_lag", "generation", "consumption")
            if getattr(self.features, name)
        ]
        max_horizon = max(self.horizon, self.folds.rows)
        if realised_features and max_horizon > REALISED_LAG:
            raise ValueError(
                f"cannot predict {max_horizon} hours with {', '.join(realised_features)} switched on: "
                f"those inputs are known only {REALISED_LAG} hours ahead"
            )

    @property
    def reserved_rows(self) -> int:
        """Rows consumed by the longest lag and the folds; training requires a longer series."""
        return max(self.lags) + self.folds.held_out

    def with_boosting(self, **changes: object) -> ForecastSettings:
        """Return a copy that uses the built-in trees, with the given hyperparameter overrides."""
        return replace(self, boosting=replace(self.boosting, **changes), estimator=None)

    def with_features(self, **changes: bool) -> ForecastSettings:
        return replace(self, features=replace(self.features, **changes))


# Fast settings for trial runs: fewer trees, with a higher learning rate to compensate.
TRIAL_SETTINGS = ForecastSettings(boosting=Boosting(trees=10, learning_rate=0.3))
