"""Tests that the consumption join shares one shuffle with its write, and merge-on-read uses one."""

import pyarrow.parquet as pq

from hourcast import Market
from hourcast.sources.tables import Table
from hourcast.streaming.covariates import ConsumptionJoin
from hourcast.workspace import create_small_dataframe
from tests.compare import assert_matches_sql, get_current_files
from tests.markets import at
from tests.plans import capture_writes, get_shuffle_columns

SCHEMA = "k bigint, ts timestamp_ntz, version int"


def test_ticks_are_joined_and_written_with_one_shuffle(
    spark, odd_dir, tmp_path, monkeypatch
):
    job = ConsumptionJoin(Market(spark, odd_dir), tmp_path)
    writes = capture_writes(monkeypatch)
    job.on_batch(job.events(*map(job.market.raw, job.feeds)), 0)
    assert len(get_shuffle_columns(writes[-1])) == 1
    assert_matches_sql(job.result(), "stream_consumption_join", odd_dir)
    footers = map(pq.read_metadata, get_current_files(job.joined.path))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_read_after_upsert_uses_one_shuffle_and_preserves_unmatched_rows(
    spark, tmp_path
):
    unmatched_rows = [(2, at(100), 1), (2, at(100), 1), (None, at(100), 1)]
    updates = [(1, at(100), 2), (None, at(100), 2)]
    table = Table.by_week(spark, f"{tmp_path}/table", SCHEMA)
    table.overwrite(
        create_small_dataframe(spark, [(1, at(100), 1), *unmatched_rows], SCHEMA)
    )
    table.upsert(
        create_small_dataframe(spark, updates, SCHEMA), ["k", "ts"], ["version"]
    )
    assert len(get_shuffle_columns(table.read())) == 1
    stored_rows = map(tuple, table.read().collect())
    assert sorted(stored_rows, key=str) == sorted(unmatched_rows + updates, key=str)
