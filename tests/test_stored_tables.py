"""Stored tables tolerate interrupted writes, and jobs that write to them are idempotent."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from hourcast.plans.baselines import archive
from hourcast.plans.ingest.revisions import merge_price_replies
from hourcast.sources.tables import BUCKETS_SETTING, CHANGES_SETTING, Table, read_table
from hourcast.workspace import (
    Folder,
    Scratch,
    save,
    get_shared_folder,
    create_small_dataframe,
)
from tests.compare import assert_matches_sql, get_current_files
from tests.markets import at

SCHEMA = "k bigint, ts timestamp_ntz, version int"
INITIAL_ROWS = [(1, at(100), 1), (2, at(100), 5), (1, at(400), 1)]


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


@pytest.fixture
def table(spark, tmp_path):
    table = Table.by_week(spark, str(tmp_path / "table"), SCHEMA)
    table.create(lambda: create_small_dataframe(spark, INITIAL_ROWS, SCHEMA))
    return table


def test_upsert_keeps_latest_versions_and_writes_only_affected_partitions(spark, table):
    files_before = get_current_files(table.path)
    updates = [(1, at(100), 2), (2, at(100), 4), (3, at(101), 1)]
    affected_weeks = table.upsert(
        create_small_dataframe(spark, updates, SCHEMA), ["k", "ts"], ["version"]
    )
    assert read_sorted_rows(table) == [
        (1, at(100), 2),
        (1, at(400), 1),
        (2, at(100), 5),
        (3, at(101), 1),
    ]
    assert affected_weeks == {date(2021, 1, 4)}
    assert [
        path.parent.name for path in files_before ^ get_current_files(table.path)
    ] == ["week=2021-01-04"]


def test_single_key_upsert_rewrites_one_bucket_using_original_bucket_count(
    spark, tmp_path, configure
):
    configure(BUCKETS_SETTING, 4)
    df = create_small_dataframe(
        spark, [(k, at(hour), 1) for k in range(40) for hour in (100, 400)], SCHEMA
    )
    Table.by_week(spark, f"{tmp_path}/table", SCHEMA, key="k").create(lambda: df)
    files_before = get_current_files(tmp_path / "table")

    configure(BUCKETS_SETTING, 3)
    table = Table.by_week(spark, f"{tmp_path}/table", SCHEMA, key="k")
    table.upsert(df.where("k = 7").replace(1, 2, "version"), ["k", "ts"], ["version"])
    table.compact()
    assert (len(files_before), len(files_before - get_current_files(table.path))) == (
        8,
        2,
    )
    assert [row[2] for row in read_sorted_rows(table)] == [1] * 14 + [2] * 2 + [1] * 64


def test_last_write_wins_before_and_after_compaction(spark, table, configure):
    configure(CHANGES_SETTING, 3)
    for value, n_files in [(9, 3), (4, 4), (7, 2), (0, 3)]:
        table.upsert(
            create_small_dataframe(spark, [(2, at(100), value)], SCHEMA), ["k", "ts"]
        )
        assert len(get_current_files(table.path)) == n_files
        rows = sorted(read_table(spark, table.path).collect())
        assert rows == [(1, at(100), 1), (1, at(400), 1), (2, at(100), value)]
    with pytest.raises(ValueError, match="other keys"):
        table.upsert(table.read(), ["k"])


def test_reading_selected_weeks_prunes_other_partitions(table):
    for df in (table.read([date(2021, 1, 11)]), table.read_between(date(2021, 1, 5))):
        assert {Path(file).parent.name for file in df.inputFiles()} == {
            "week=2021-01-11"
        }
        assert df.collect() == INITIAL_ROWS[2:]


def test_create_skips_existing_table(spark, table):
    table.upsert(
        create_small_dataframe(spark, [(9, at(0), 1)], SCHEMA), ["k", "ts"], ["version"]
    )
    table.create(lambda: pytest.fail("the table was loaded again"))


def test_replace_groups_can_empty_a_partition(spark, table):
    to_delete_df = create_small_dataframe(spark, INITIAL_ROWS[2:], SCHEMA)
    table.replace_groups(to_delete_df.limit(0), ["k", "ts"], to_delete_df)
    assert read_sorted_rows(table) == INITIAL_ROWS[:2]


def test_upsert_interrupted_after_commit_can_be_retried(spark, table, monkeypatch):
    original_move = Folder.move

    def move_then_fail(self, name, destination):
        original_move(self, name, destination)
        raise InterruptedError

    update_df = create_small_dataframe(spark, [(1, at(100), 2)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_then_fail)
        table.upsert(update_df, ["k", "ts"], ["version"])
    expected = [(1, at(100), 2), (1, at(400), 1), (2, at(100), 5)]
    assert read_sorted_rows(table) == expected

    table.upsert(update_df, ["k", "ts"], ["version"])
    assert read_sorted_rows(table) == expected
    table.upsert(
        create_small_dataframe(spark, [(2, at(100), 6)], SCHEMA),
        ["k", "ts"],
        ["version"],
    )
    assert read_sorted_rows(table)[-1] == (2, at(100), 6)


def test_merge_price_replies_is_idempotent(spark, odd_dir, tmp_path):
    merge_price_replies(spark, odd_dir, tmp_path)
    rerun_df = merge_price_replies(spark, odd_dir, tmp_path)
    assert_matches_sql(rerun_df, "merge_price_replies", odd_dir)


def test_publishing_as_csv_is_idempotent(spark, odd_dir, tmp_path):
    archive.publish_forecasts(spark, odd_dir, tmp_path, "csv")
    rerun_df = archive.publish_forecasts(spark, odd_dir, tmp_path, "csv")
    assert_matches_sql(rerun_df, "publish_forecasts", odd_dir)
    assert list(tmp_path.glob("published/_versions/*/origin_day=2021-03-18/*.csv"))


def test_partial_backfill_resumes_without_reprocessing_days(spark, odd_dir, tmp_path):
    partial_df = archive.backfill_forecasts(
        spark, odd_dir, tmp_path, span_days=10, max_spans=1
    )
    assert partial_df.select("origin_day").distinct().count() == 10
    completed_files = get_current_files(tmp_path / "backfill")
    resumed_df = archive.backfill_forecasts(spark, odd_dir, tmp_path)
    assert_matches_sql(resumed_df, "backfill_forecasts", odd_dir)
    assert completed_files < get_current_files(tmp_path / "backfill")


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "numbers")
    save(spark.range(3), path)
    with pytest.raises(Exception, match="feed broke"):
        save(spark.range(1).selectExpr("bigint(raise_error('feed broke')) AS id"), path)
    assert spark.read.parquet(path).count() == 3


def test_save_can_overwrite_its_source_and_retains_previous_version(spark, tmp_path):
    path = str(tmp_path / "numbers")
    original_df = save(spark.range(3), path)
    assert save(original_df.where("id = 2"), path).collect() == [(2,)]
    (backup_path,) = tmp_path.glob("_replaced/*/numbers")
    assert spark.read.parquet(str(backup_path)).count() == 3
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 1


def test_scratch_folder_is_created_in_shared_folder_and_removes_only_itself(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(shared_dir.iterdir())
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert set(shared_dir.iterdir()) - paths_before == {Path(scratch.path)}
    assert set(shared_dir.iterdir()) == paths_before


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
