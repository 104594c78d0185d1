"""Model input features and missing-value imputation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, concat, expr, lit, transform, when

from hourcast.functions.numeric import mean_ignoring_nulls
from hourcast.operators.time_features import with_time_features
from hourcast.operators.windows import lag_names

# Lower than any real feature value, so a single split can isolate the missing values.
MISSING_SENTINEL = -1e12


@dataclass(frozen=True)
class Inputs:
    """Price lags, as row offsets, and the covariate names for the hour being predicted."""

    lags: tuple[int, ...]
    covariates: tuple[str, ...]

    @property
    def lag_columns(self) -> tuple[str, ...]:
        return lag_names(["y"], self.lags)

    @property
    def names(self) -> tuple[str, ...]:
        return self.lag_columns + self.covariates

    def named(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Select ``keep_cols`` and one column per feature, preserving nulls."""
        return with_time_features(df).selectExpr(*keep_cols, *self.names)

    def packed(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Select ``keep_cols``, the lags, and a ``covariates`` array including time features."""
        values = ", ".join(
            f"coalesce(double(`{name}`), {MISSING_SENTINEL}D)"
            for name in self.covariates
        )
        covariates = f"array({values}) AS covariates"
        return with_time_features(df).selectExpr(
            *keep_cols, *self.lag_columns, covariates
        )

    def assembled(self, packed_df: DataFrame) -> DataFrame:
        """Add ``lag_mean`` and ``features``, a null-free array of all inputs.

        A missing lag is imputed with the mean of the row's other lags: gaps are too rare for a tree
        to learn from, and would otherwise look like a very low price. Imputation uses only values
        from the same row, so there is no leakage between training and validation.

        The lambda also prevents Spark's codegen from emitting one method for all inputs, which
        would exceed the JVM's 8,000-byte limit for JIT compilation.
        """
        lags = array(*self.lag_columns)
        mean = mean_ignoring_nulls(self.lag_columns)
        has_null_lag = expr(" OR ".join(f"{name} IS NULL" for name in self.lag_columns))
        imputed = transform(
            lags, lambda lag: coalesce(lag, mean, lit(MISSING_SENTINEL))
        )
        features = concat(when(has_null_lag, imputed).otherwise(lags), "covariates")
        return packed_df.withColumns({"lag_mean": mean, "features": features})

    def labelled(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Select ``keep_cols``, the label ``y`` and ``features``."""
        return self.assembled(self.packed(df, *keep_cols, "y")).selectExpr(
            *keep_cols, "y", "features"
        )
