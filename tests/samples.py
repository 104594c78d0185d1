"""Small synthetic design matrices for model fitting and scoring tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.config import Boosting, Folds
from hourcast.models.inputs import Inputs

INPUTS = Inputs((2,), ("x", "hour", "spline_3"))
FOLDS = Folds(2, 6)
BOOSTING = Boosting(trees=3, depth=2, learning_rate=0.5, min_leaf_rows=3)


def make_observations(spark: SparkSession, n_series: int = 5) -> DataFrame:
    """Build 60 hourly observations per series, with a distinct price level for each series."""
    return spark.range(60 * n_series, numPartitions=2).selectExpr(
        "id DIV 60 AS series_id",
        "id % 60 AS row_idx",
        "60L AS n_train",
        "timestamp_ntz'2021-01-01' + make_dt_interval(0, int(id % 60)) AS ts",
        "if(id % 11 = 0, NULL, cos(id * id)) AS x",
        "100 * (id DIV 60) + sin(id - 2) AS lag_2_y",
        "100 * (id DIV 60) + sin(id) AS y",
        "y AS price",
    )
