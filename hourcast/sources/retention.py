"""Retention policy for stored versions. Lists expired paths and leaves deletion to the caller."""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from hourcast.sources.releases import (
    NOTES,
    VERSIONS,
    ReleaseStore,
    parse_release_number,
    manifest_file_name,
)
from hourcast.workspace import REPLACED, STAGED, Folder

# Jobs write tables to their output folder or up to two levels below it, e.g. quarantine/<feed>.
_PARTITION_GLOBS = ("", "*/", "*/*/")


def removable(
    spark: SparkSession,
    out_dir: str,
    keep: int = 2,
    grace: timedelta = timedelta(days=1),
) -> list[str]:
    """List the paths under a job's output folder that are safe to delete, in any order.

    Each dataset retains its last ``keep`` releases for rollback, plus any that were current within
    ``grace``, which must exceed the longest read or write. Folders that these releases share with
    older ones are retained. Orphaned files from interrupted runs are also listed.
    """
    if keep < 1:
        raise ValueError("the current release must be kept")
    output_folder = Folder(spark, str(out_dir).rstrip("/"))
    cutoff = datetime.now(timezone.utc) - grace
    paths = []
    for glob_prefix in _PARTITION_GLOBS:
        for name in output_folder.matching(f"{glob_prefix}{VERSIONS}"):
            store = ReleaseStore(
                spark, posixpath.dirname(f"{output_folder.path}/{name}")
            )
            paths += _find_expired_paths(store, keep, cutoff)
        for temp_dir in (REPLACED, STAGED):
            temp_paths = output_folder.matching(f"{glob_prefix}{temp_dir}/*")
            paths += [
                f"{output_folder.path}/{name}"
                for name in temp_paths
                if output_folder.changed_at(name) < cutoff
            ]
    return paths


def _find_expired_paths(
    store: ReleaseStore, keep: int, cutoff: datetime
) -> Iterator[str]:
    retained_numbers = []
    referenced_paths = defaultdict(set)
    for release in store.newest_first():
        retained_numbers.append(release.number)
        for name, versions in release.folders.items():
            for version in versions:
                referenced_paths[version].add(f"{version}/{name}")
        if len(retained_numbers) >= keep and release.published_at < cutoff:
            break

    versions_dir = Folder(store.spark, f"{store.root}/{VERSIONS}")
    for version in versions_dir.names():
        if version in referenced_paths:
            sibling_glob = version + "/[^_]*" * min(referenced_paths[version]).count(
                "/"
            )
            unreferenced_paths = [
                name
                for name in versions_dir.matching(sibling_glob)
                if name not in referenced_paths[version]
            ]
        else:
            # A draft may belong to an in-progress run until a release supersedes it.
            is_superseded = parse_release_number(version) <= max(
                retained_numbers, default=0
            )
            unreferenced_paths = (
                [version]
                if is_superseded and versions_dir.changed_at(version) < cutoff
                else []
            )
        yield from (f"{versions_dir.path}/{name}" for name in unreferenced_paths)
    expired_numbers = [
        number
        for number in store.numbers()
        if number < min(retained_numbers, default=0)
    ]
    yield from (
        f"{store.root}/{NOTES}/{manifest_file_name(number)}"
        for number in expired_numbers
    )
