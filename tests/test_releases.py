"""Releases are published atomically, and retention lists only unneeded versions as removable."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from hourcast.cli import main
from hourcast.plans.baselines.archive import PublishedForecasts
from hourcast.sources.releases import ReleaseError, ReleaseStore, publish
from hourcast.sources.retention import removable
from hourcast.sources.tables import read_table
from hourcast.workspace import Folder, save, create_small_dataframe
from tests.compare import get_current_folders, published
from tests.markets import at

NO_GRACE_PERIOD = timedelta(0)


def publish_two_tables(spark, output_dir, value):
    return publish(
        spark, str(output_dir), dict.fromkeys("ab", spark.range(value, value + 1, 1, 1))
    )


def forecast(spark, *runs):
    """Build a forecast DataFrame from (series ID, origin hour, hourly predictions) tuples."""
    rows = [
        (series_id, at(origin + step), step, value)
        for series_id, origin, values in runs
        for step, value in enumerate(values, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "series_id long, ts timestamp_ntz, step int, prediction double"
    )


def predictions(df):
    return sorted(row.prediction for row in df.collect())


def relative(paths, base_dir):
    """Return sorted paths relative to `base_dir`, with random version suffixes stripped."""
    parts = [Path(path).relative_to(base_dir).parts for path in paths]
    return sorted(
        "/".join(p[:19] if p.startswith("_version=") else p for p in ps) for ps in parts
    )


@pytest.fixture
def archive(spark, tmp_path):
    """Publish release 1 with origin days 1 and 2 January, then release 2 rewriting 2 January."""
    archive = PublishedForecasts(spark, f"{tmp_path}/published")
    archive.publish(
        forecast(spark, (1, 0, [1.0]), (1, 24, [2.0, 3.0, 4.0]), (2, 24, [5.0])), 1
    )
    archive.publish(forecast(spark, (1, 24, [2.0, 6.0]), (3, 24, [7.0])), 2)
    return archive


def test_reader_sees_consistent_snapshot_at_every_publish_step(
    spark, archive, monkeypatch
):
    snapshots = []

    def record_snapshots(method):
        def wrapper(*args):
            snapshots.append(predictions(read_table(spark, archive.table.path)))
            method(*args)
            snapshots.append(predictions(read_table(spark, archive.table.path)))

        return wrapper

    for name in ("write_text", "move"):
        monkeypatch.setattr(Folder, name, record_snapshots(getattr(Folder, name)))
    old_snapshot_df = archive.table.read()
    archive.publish(forecast(spark, (1, 0, [8.0]), (1, 24, [9.0])), 3)
    old, new = [1, 2, 5, 6, 7], [5, 7, 8, 9]
    assert snapshots == [old, old, old, new]
    assert predictions(old_snapshot_df) == old


def test_concurrent_reader_never_sees_partial_or_mixed_release(spark, tmp_path):
    publish_two_tables(spark, tmp_path, 0)
    versions = set()
    with ThreadPoolExecutor(1) as pool:
        writer = pool.submit(
            lambda: [publish_two_tables(spark, tmp_path, n) for n in range(1, 6)]
        )
        while not writer.done():
            (a,), (b,) = get_current_folders(tmp_path).values()
            assert (
                a.parent == b.parent
                and (a / "_SUCCESS").exists()
                and (b / "_SUCCESS").exists()
            )
            versions.add(a.parent)
    assert len(writer.result()) == 5 and len(versions) > 2


@pytest.mark.parametrize("step", ["write_text", "move"])
def test_failure_before_commit_keeps_current_release_and_leaves_removable_draft(
    spark, tmp_path, monkeypatch, step
):
    def interrupt(*_):
        raise InterruptedError

    publish_two_tables(spark, tmp_path, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, step, interrupt)
        publish_two_tables(spark, tmp_path, 2)
    assert list(published(tmp_path, "a").id) == [1]
    assert removable(spark, tmp_path, grace=NO_GRACE_PERIOD) == []

    publish_two_tables(spark, tmp_path, 3)
    (orphaned_draft,) = removable(spark, tmp_path, grace=NO_GRACE_PERIOD)
    assert spark.read.parquet(f"{orphaned_draft}/a").collect() == [(2,)]
    assert list(published(tmp_path, "b").id) == [3]


def test_rejects_update_based_on_stale_snapshot(spark, archive):
    def publish_conflicting_release(existing_df, _):
        PublishedForecasts(spark, archive.table.path).publish(
            forecast(spark, (9, 24, [9.0])), 3
        )
        return existing_df.limit(0)

    with pytest.raises(ReleaseError, match="another run has published"):
        archive.table.update(archive.table.read(), publish_conflicting_release)
    assert predictions(archive.table.read()) == [1, 2, 5, 6, 7, 9]


def test_concurrent_overwrites_keep_last_commit_and_preserve_other_tables(
    spark, tmp_path
):
    pending_draft = ReleaseStore(spark, tmp_path).draft()
    pending_draft.add("a", spark.range(7, 8))
    publish_two_tables(spark, tmp_path, 1)
    assert pending_draft.publish().number == 2
    assert [published(tmp_path, name).id[0] for name in "ab"] == [7, 1]


def test_release_diff_reads_only_changed_partitions(archive):
    releases = archive.table.releases
    changes_df = archive.changes(releases.get(1), releases.get(2))
    assert {Path(file).parent.name for file in changes_df.inputFiles()} == {
        "origin_day=2021-01-02"
    }
    assert sorted((row[0], row.step, *row[4:]) for row in changes_df.collect()) == [
        (1, 2, 3.0, 6.0, "revised"),
        (1, 3, 4.0, None, "withdrawn"),
        (3, 1, None, 7.0, "added"),
    ]


def test_retention_lists_only_superseded_paths_and_deletes_nothing(
    spark, archive, tmp_path
):
    for n_rows in (1, 2):
        save(spark.range(n_rows), f"{tmp_path}/quarantine/feed")
    (replaced_dir,) = tmp_path.glob("quarantine/_replaced/*")
    files_before = set(tmp_path.rglob("*"))
    assert removable(spark, tmp_path, keep=1) == []
    assert removable(spark, tmp_path, keep=2, grace=NO_GRACE_PERIOD) == [
        str(replaced_dir)
    ]
    assert relative(
        removable(spark, archive.table.path, 1, NO_GRACE_PERIOD), archive.table.path
    ) == [
        "_releases/0000000001.json",
        "_versions/_version=0000000001/origin_day=2021-01-02",
    ]
    assert set(tmp_path.rglob("*")) == files_before


def test_copy_without_removable_folders_is_complete_but_cannot_roll_back(
    spark, archive, tmp_path
):
    removable_paths = removable(spark, archive.table.path, 1, NO_GRACE_PERIOD)

    def ignore_removable(folder, names):
        return [
            name
            for name in names
            if f"{folder}/{name}" in removable_paths and ".json" not in name
        ]

    copy_path = str(
        shutil.copytree(archive.table.path, tmp_path / "copy", ignore=ignore_removable)
    )
    assert predictions(read_table(spark, copy_path)) == [1, 2, 5, 6, 7]
    with pytest.raises(ReleaseError, match="has been removed"):
        ReleaseStore(spark, copy_path).roll_back(1)


def test_folders_restored_by_rollback_are_not_removable(spark, archive, capsys):
    path = archive.table.path
    main(f"releases --out {path} --roll-back 1".split(), spark)
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "3",
        "2",
        "1",
    ]
    assert predictions(archive.table.read()) == [1, 2, 3, 4, 5]
    assert predictions(read_table(spark, path, 2)) == [1, 2, 5, 6, 7]
    main(f"removable --out {path} --keep 1 --grace-hours 0".split(), spark)
    assert relative(capsys.readouterr().out.splitlines(), path) == [
        "_releases/0000000001.json",
        "_releases/0000000002.json",
        "_versions/_version=0000000002",
    ]


def test_error_identifies_missing_table_or_release(spark, tmp_path):
    with pytest.raises(ReleaseError, match="has no forecast"):
        ReleaseStore(spark, tmp_path).current().path("forecast")
    with pytest.raises(ReleaseError, match="has no release 4"):
        ReleaseStore(spark, tmp_path).roll_back(4)
