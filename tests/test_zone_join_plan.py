"""Joining prices to zone features does not shuffle columns that can be derived after the join."""

import re

from hourcast import Market
from hourcast.config import ALL_FEATURES, DAY_AHEAD_HOURS
from hourcast.plans.features.frame import build_frame
from tests.compare import assert_same_rows
from tests.plans import get_shuffle_columns


def test_derived_columns_are_not_shuffled_and_are_recomputed_identically(
    spark, odd_dir
):
    market = Market(spark, odd_dir)
    all_features_df = build_frame(market, DAY_AHEAD_HOURS, ALL_FEATURES)
    base_df = build_frame(market, DAY_AHEAD_HOURS)
    price_shuffle_columns = "".join(
        columns
        for columns in get_shuffle_columns(all_features_df)
        if "series_id" in columns
    )
    assert "gas_price" in price_shuffle_columns and not re.search(
        "is_weekend|split|ratio|day_key", price_shuffle_columns
    )
    assert_same_rows(
        all_features_df.select(base_df.columns).toArrow(), base_df.toArrow()
    )
