"""Recursive multi-step forecasting, where earlier predictions are fed back as lag features."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from hourcast.operators.windows import lag_name, lag_names
from hourcast.workspace import written

Scorer = Callable[[DataFrame], DataFrame]

# Very short lags need many passes; truncate the lineage after this many to keep the plan small.
_PASSES_PER_PLAN = 10


def make_rule_scorer(rule: Column) -> Scorer:
    """Return a scorer that evaluates a single expression over each row's lags and covariates."""
    return lambda df: df.withColumn("prediction", rule)


def predict_recursively(
    df: DataFrame,
    keys: Sequence[str],
    lags: Sequence[int],
    horizon: int,
    scorer: Scorer,
) -> DataFrame:
    """Predict up to ``horizon`` consecutive rows per key, equivalent to predicting row by row.

    ``df`` must have ``lag_<n>_y`` columns, and ``scorer`` must add ``prediction``. Lags that fall
    within the forecast window are replaced by the corresponding predictions to prevent leakage.

    Rows closer together than the minimum lag cannot depend on each other, so each pass predicts
    that many rows for every key at once, and all passes share one shuffle. ``scorer`` may skip
    rows where ``is_due`` is false.
    """
    min_lag = min(lags)
    if horizon <= min_lag:
        return scorer(df.withColumn("is_due", lit(True))).drop("is_due")
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY ts)"
    recursive_lags = {
        name: expr(f"if(_nth <= {lag}, {name}, lag(_settled, {lag}) {over_clause})")
        for name, lag in zip(lag_names(["y"], lags), lags)
        if lag < horizon
    }
    updated_prediction = expr("if(is_due, prediction, _settled)")
    df = df.selectExpr(
        "*", f"row_number() {over_clause} AS _nth", "double(NULL) AS _settled"
    )
    for offset in range(0, horizon, min_lag):
        if offset and offset % (_PASSES_PER_PLAN * min_lag) == 0:
            df = written(df)
        is_due = expr(f"_nth > {offset} AND _nth <= {offset + min_lag}")
        scored_df = scorer(df.withColumns({**recursive_lags, "is_due": is_due}))
        df = scored_df.withColumn("_settled", updated_prediction).drop(
            "prediction", "is_due"
        )
    return df.drop("_nth").withColumnRenamed("_settled", "prediction")


def build_origin_lags(
    origins_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    lags: Sequence[int],
    horizon: int,
) -> DataFrame:
    """Build lag features for the ``horizon`` rows following each forecast origin.

    ``history_df`` has ``row_idx`` and ``y``; ``origins_df`` references its rows by ``row_idx``. Each
    origin is exploded over ``nth`` 1 to ``horizon``, and lags that fall after the origin are null.
    History is packed into arrays as long as the maximum lag, so each origin joins to at most two
    rows regardless of the series length or the number of origins.
    """
    max_lag = max(lags)
    block_id = expr(f"row_idx DIV {max_lag}")
    ordered_values = expr("sort_array(collect_list(struct(row_idx, y))).y AS _own")
    blocks_df = history_df.groupBy(*keys, block_id.alias("_block")).agg(ordered_values)
    prev_blocks_df = blocks_df.selectExpr(
        *keys, "_block + 1 AS _block", "_own AS _earlier"
    )
    concat_expr = (
        f"concat(coalesce(_earlier, array_repeat(double(NULL), {max_lag})), _own)"
    )
    lookback_values = expr(f"slice({concat_expr}, row_idx % {max_lag} + 2, {max_lag})")
    lag_cols = {
        lag_name("y", lag): expr(f"get(_recent, nth + {max_lag - 1 - lag})")
        for lag in lags
    }
    return (
        origins_df.withColumn("_block", block_id)
        .join(blocks_df, [*keys, "_block"])
        .join(prev_blocks_df, [*keys, "_block"], "left")
        .withColumn("_recent", lookback_values)
        .withColumn("nth", expr(f"explode(sequence(1, {horizon}))"))
        .withColumns(lag_cols)
        .drop("_block", "_own", "_earlier", "_recent")
    )
