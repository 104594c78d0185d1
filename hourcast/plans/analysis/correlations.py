"""Price autocorrelation and correlations between price and covariates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    count,
    desc_nulls_last,
    floor,
    lit,
    minute,
    pmod,
    row_number,
    second,
    unix_date,
    xxhash64,
)

from hourcast.config import ALL_FEATURES, PRICE_LAGS
from hourcast.functions.clock import week_start
from hourcast.operators.correlation import (
    compute_array_correlations,
    compute_autocorrelations,
    compute_correlation_matrix,
    compute_target_correlations,
)
from hourcast.operators.sets import union_all
from hourcast.operators.skew import salted_join, get_sort_partition_count
from hourcast.operators.time_features import with_time_features
from hourcast.plans.features.frame import (
    build_frame,
    covariate_columns,
    build_price_rows,
    build_rows_with_rates,
)
from hourcast.plans.features.zones import zone_columns, build_zone_tables
from hourcast.sources.feeds import ZONE_KEY
from hourcast.sources.market import Market
from hourcast.workspace import written

WEEK_ROWS = 168
_HASH_RANGE = 2**53
_SERIES_PER_SALT = 32
_WEEKS_PER_GROUP = 26


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of price and all model covariates across all series."""
    observed_df = build_frame(Market(spark, data_dir), horizon=0)
    return compute_correlation_matrix(observed_df, ["y", *covariate_columns()])


def target_corr_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' covariates by their signed correlation with its price."""
    observed_df = build_frame(Market(spark, data_dir), horizon=0)
    corr_df = compute_target_correlations(
        observed_df, ["series_id"], "y", ["y", *covariate_columns()]
    )
    corr_desc = desc_nulls_last(F.round("corr", 6))
    rank_window = Window.partitionBy("series_id").orderBy(corr_desc, "feature")
    return corr_df.withColumn("corr_rank", row_number().over(rank_window))


def covariate_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series with the optional zone features to find those worth enabling.

    Zone features and prices are grouped into 26-week buckets (4,368 hourly timestamps), and each
    task emits only partial sums. Series in a large zone are salted into small groups, and the
    zone's features are replicated for each salt.
    """
    market = Market(spark, data_dir)
    week_bucket = floor(unix_date(week_start("ts")) / (7 * _WEEKS_PER_GROUP))
    bucket_exprs = {"weeks": week_bucket, "past_hour": 60 * minute("ts") + second("ts")}
    series_df = market.raw("price_series").select("series_id", "zone_id")
    salt_counts_df = series_df.groupBy("zone_id").agg(
        ceil(count("*") / _SERIES_PER_SALT).alias("salts")
    )
    salt = pmod(xxhash64("series_id"), "salts").alias("salt")
    salted_series_df = series_df.join(salt_counts_df, "zone_id").select(
        "series_id", "zone_id", salt
    )
    zone_salts_df = salt_counts_df.selectExpr(
        "zone_id", "explode(sequence(0, salts - 1)) AS salt"
    )
    prices_df = market.prices.where("y IS NOT NULL").withColumnRenamed("y", "a")
    salted_prices_df = prices_df.join(salted_series_df, "series_id").withColumns(
        bucket_exprs
    )

    feature_names, feed_dfs = [], []
    for zone_df in build_zone_tables(market, ALL_FEATURES):
        feed_cols = [
            name for name in zone_df.columns if name in zone_columns(ALL_FEATURES)
        ]
        feature_array = array(*feed_cols).cast("array<double>").alias("values")
        hourly_df = zone_df.select(
            *ZONE_KEY, lit(len(feature_names)).alias("first"), feature_array
        )
        feed_dfs.append(salted_join(hourly_df, zone_salts_df, ["zone_id"], "ts"))
        feature_names += feed_cols
    features_df = union_all(feed_dfs).withColumns(bucket_exprs)
    group_keys = ["zone_id", *bucket_exprs, "salt"]
    n_partitions = get_sort_partition_count(spark, market.raw("price_ticks").count())
    return compute_array_correlations(
        salted_prices_df,
        features_df,
        group_keys,
        "series_id",
        feature_names,
        n_partitions,
    ).where("n_pairs > 0")


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' autocorrelation at all lags up to a week and the model's longer lags."""
    market = Market(spark, data_dir)
    lags = sorted({*range(1, WEEK_ROWS + 1), *PRICE_LAGS})
    return compute_autocorrelations(market.prices, market.series, "y", lags)


def approx_target_correlation(
    spark: SparkSession, data_dir: str, sample_rows: int = 100_000, seed: int = 42
) -> DataFrame:
    """Estimate each covariate's market-wide correlation with the price from a uniform sample.

    Rows are sampled by key hash, so the sample does not depend on partitioning. Only sampled rows
    are materialized and given time features.
    """
    market = Market(spark, data_dir)
    n_rows = build_price_rows(market).count()
    uniform_hash = (
        pmod(xxhash64("series_id", "ts", lit(seed)), lit(_HASH_RANGE)) / _HASH_RANGE
    )
    sample_df = written(
        build_rows_with_rates(market).where(uniform_hash * n_rows < sample_rows)
    )
    corr_df = compute_correlation_matrix(
        with_time_features(sample_df), ["y", *covariate_columns()]
    )
    return corr_df.where("col_a = 'y' AND col_b != 'y'").selectExpr(
        "col_b AS feature",
        f"{n_rows}L AS n_rows",
        f"{sample_df.count()}L AS n_sampled",
        "corr",
    )
