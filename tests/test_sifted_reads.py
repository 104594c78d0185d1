"""Merge-on-read of a large table does not shuffle its unchanged rows."""

from hourcast.operators.sets import build_bitmap_filter
from hourcast.sources.tables import Table
from hourcast.workspace import create_small_dataframe
from tests.markets import at
from tests.plans import get_plan_text

SCHEMA = "k bigint, ts timestamp_ntz, version int"
KEY = ["k", "ts"]
STORED_ROWS = [(k, at(hour), 1) for k in range(100) for hour in (100, 101, 400)]
CHANGED_ROWS = [(1, at(100), 2), (2, at(400), 0), (777, at(101), 1), (None, at(100), 1)]


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df, keys_df = (
        create_small_dataframe(spark, rows, SCHEMA)
        for rows in (STORED_ROWS + CHANGED_ROWS, CHANGED_ROWS)
    )
    matched_rows = set(
        map(tuple, df.where(build_bitmap_filter(keys_df, KEY)).collect())
    )
    assert (
        matched_rows >= set(CHANGED_ROWS) and len(matched_rows) < len(STORED_ROWS) / 5
    )
    assert df.where(build_bitmap_filter(keys_df.limit(0), KEY)).isEmpty()


def test_bitmap_filtered_read_returns_latest_version_per_key(
    spark, tmp_path, limit_groups
):
    table = Table.by_week(spark, f"{tmp_path}/table", SCHEMA)
    table.overwrite(create_small_dataframe(spark, STORED_ROWS, SCHEMA))
    changes_df = create_small_dataframe(spark, CHANGED_ROWS, SCHEMA)
    table.upsert(changes_df, KEY, ["version"])
    limit_groups(100)
    expected = {*STORED_ROWS, *CHANGED_ROWS} - {(1, at(100), 1), (2, at(400), 0)}
    assert "bit_or" in get_plan_text(table.read())
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
        expected, key=str
    )
    matched_rows = sorted(map(tuple, table.read_matching(changes_df, KEY).collect()))
    assert matched_rows == [(1, at(100), 2), (2, at(400), 1), (777, at(101), 1)]
