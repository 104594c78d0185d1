"""The design matrix shared by a run's training, backtesting and forecasting steps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from hourcast.config import ForecastSettings
from hourcast.functions.numeric import log_or_null
from hourcast.models.ensemble import TrainingConfig
from hourcast.models.inputs import Inputs
from hourcast.operators.windows import with_lags
from hourcast.plans.features.frame import (
    covariate_columns,
    with_row_positions,
    build_rows_with_rates,
    enrich_with_zone_features,
)
from hourcast.sources.market import Market
from hourcast.workspace import Scratch

_FIRST_OR_FUTURE_FILTER = "row_idx = 0 OR step > 0"


def build_recipe(settings: ForecastSettings) -> TrainingConfig:
    inputs = Inputs(tuple(settings.lags), covariate_columns(settings.features))
    estimator = settings.boosting if settings.estimator is None else settings.estimator
    return TrainingConfig(inputs, settings.folds, estimator, settings.log_target)


def build_target_rows(
    market: Market, settings: ForecastSettings, horizon: int, with_samples: bool = True
) -> DataFrame:
    """Build indexed feature rows with the untransformed ``price``, the target ``y`` and its lags.

    If ``with_samples`` is false, return only each series' first row and future rows, and compute
    lags over just the history that those rows need.
    """
    rows = build_rows_with_rates(market, horizon, settings.features).withColumn(
        "price", col("y")
    )
    if settings.log_target:
        nonpositive_count = count(expr("if(price <= 0, 1, NULL)"))
        log_rows = rows.withColumn("y", log_or_null("price"))
        rows = market.series.with_totals(log_rows, {"n_nonpositive": nonpositive_count})
    if with_samples:
        return with_row_positions(rows, market, settings.lags)
    is_required = (
        f"{_FIRST_OR_FUTURE_FILTER} OR row_idx >= n_train - {max(settings.lags)}"
    )
    required_rows = with_row_positions(rows, market).where(is_required)
    return with_lags(required_rows, market.series, ["y"], settings.lags).where(
        _FIRST_OR_FUTURE_FILTER
    )


@dataclass(frozen=True)
class DesignMatrix:
    """Each series' first and future rows, plus trainable series' rows from the maximum lag onward.

    ``rows`` omits features derived from the timestamp, which are cheaper to recompute than to store.
    """

    rows: DataFrame
    settings: ForecastSettings

    @classmethod
    def lazy(
        cls,
        market: Market,
        settings: ForecastSettings,
        with_future: bool = True,
        with_samples: bool = True,
    ) -> DesignMatrix:
        horizon = settings.horizon if with_future else 0
        is_trainable = (
            f"n_train > {settings.reserved_rows} AND row_idx >= {max(settings.lags)}"
        )
        rows = build_target_rows(market, settings, horizon, with_samples)
        rows = rows.where(f"{_FIRST_OR_FUTURE_FILTER} OR {is_trainable}")
        enriched = enrich_with_zone_features(rows, market, settings.features, horizon)
        return cls(enriched.drop("split", "day_key"), settings)

    @classmethod
    def build(
        cls,
        market: Market,
        settings: ForecastSettings,
        scratch: Scratch,
        with_future: bool = True,
    ) -> DesignMatrix:
        """Materialize the design matrix so that feed cleaning and lag computation run only once."""
        return cls(scratch.keep(cls.lazy(market, settings, with_future).rows), settings)

    @classmethod
    def for_scoring(
        cls, market: Market, settings: ForecastSettings, scratch: Scratch
    ) -> DesignMatrix:
        """Materialize only the rows needed for inference, omitting training samples."""
        return cls(
            scratch.keep(cls.lazy(market, settings, with_samples=False).rows), settings
        )

    @property
    def observed(self) -> DataFrame:
        return self.rows.where("row_idx > 0 AND step = 0")

    @property
    def future(self) -> DataFrame:
        """The rows to predict."""
        return self.rows.where(f"step > 0 AND n_train > {self.settings.reserved_rows}")

    @property
    def series(self) -> DataFrame:
        return self.rows.where("row_idx = 0")

    def short_series(self, market: Market) -> DataFrame:
        """Return the series too short to train on, with their actual and required row counts."""
        lengths = self.series.select("series_id", "n_train")
        return self.too_short(
            market.series_ids.join(lengths, "series_id", "left").fillna(0)
        )

    def too_short(self, lengths: DataFrame) -> DataFrame:
        min_rows = self.settings.reserved_rows + 1
        return lengths.where(f"n_train < {min_rows}").withColumn(
            "n_needed", lit(min_rows)
        )
