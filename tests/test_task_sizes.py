"""The sort partition count scales with archive size, keeping rows per task constant."""

import re
from math import ceil

from hourcast import Market
from hourcast.operators import skew
from hourcast.sources import market
from tests.plans import get_plan_text


def test_series_shuffle_partition_count_scales_with_archive_size(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(market, "leaves_cores_idle", lambda _: False)
    monkeypatch.setattr(skew, "_SORTED_ROWS", 500, raising=False)
    source = Market(spark, odd_dir)
    (n_partitions,) = re.findall(
        r"hashpartitioning\(series_id#\w+, (\d+)\)", get_plan_text(source.prices)
    )
    assert int(n_partitions) == ceil(source.raw("price_ticks").count() / 500) > 8


def test_sort_partition_size_is_constant_for_large_archives(spark):
    partition_sizes = {
        n_rows / skew.get_sort_partition_count(spark, n_rows)
        for n_rows in (10**8, 10**9, 10**10)
    }
    assert len(partition_sizes) == 1
