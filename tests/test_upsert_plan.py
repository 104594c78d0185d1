"""Upserting versioned rows takes a single shuffle and writes files sorted by key."""

import pyarrow.parquet as pq

from hourcast.sources.tables import Table
from hourcast.workspace import create_small_dataframe
from tests.compare import get_current_files
from tests.markets import at
from tests.plans import capture_writes, get_shuffle_columns

SCHEMA = "k bigint, ts timestamp_ntz, version int"


def test_upsert_deduplicates_and_writes_in_one_shuffle(spark, tmp_path, monkeypatch):
    versioned_rows = [
        (k, at(hour), version)
        for version in (1, 3, 2)
        for hour in (101, 100)
        for k in (5, 4)
    ]
    table = Table.by_week(spark, f"{tmp_path}/table", SCHEMA, key="k")
    written_dfs = capture_writes(monkeypatch)
    table.upsert(
        create_small_dataframe(spark, versioned_rows, SCHEMA), ["k", "ts"], ["version"]
    )
    assert [len(get_shuffle_columns(df)) for df in written_dfs] == [1]
    (file,) = get_current_files(table.path)
    stored_rows = [
        tuple(row.values()) for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert stored_rows == [(k, at(hour), 3) for k in (4, 5) for hour in (100, 101)]
