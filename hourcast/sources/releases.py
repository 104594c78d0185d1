"""Atomic publishing through manifests: readers see the old release or the new one, never a mix.

New data is staged under ``_versions``, where readers do not see it. It is committed by renaming a
manifest that lists the release's folders into ``_releases`` under the next release number. The
highest-numbered manifest is the current one. Data files are never moved, modified or deleted, so
long-running reads are safe and a failure at any point leaves the last release intact.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hourcast.workspace import Folder, run_concurrently, create_small_dataframe

NOTES, VERSIONS = "_releases", "_versions"


class ReleaseError(RuntimeError):
    """Raised when a release is missing or cannot be published."""


def manifest_file_name(release_number: int) -> str:
    return f"{release_number:010}.json"


def parse_release_number(version: str) -> int:
    """Return the number of the release that a version folder was created for."""
    return int(version.removeprefix("_version=").partition("-")[0])


@dataclass(frozen=True)
class Release:
    """A published snapshot of a dataset. Release 0 is the empty initial state.

    ``folders`` maps each folder name to the versions that contain its files, oldest first.
    """

    root: str
    number: int = 0
    published_at: datetime | None = None
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    about: Mapping[str, Any] = field(default_factory=dict)

    def paths(self, name: str) -> list[str]:
        if name not in self.folders:
            raise ReleaseError(f"release {self.number} of {self.root} has no {name}")
        return [
            f"{self.root}/{VERSIONS}/{version}/{name}" for version in self.folders[name]
        ]

    def path(self, name: str) -> str:
        """Return the single path of a folder that is always fully overwritten."""
        (path,) = self.paths(name)
        return path


class ReleaseStore:
    """Manages the releases of the dataset under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._notes = Folder(spark, f"{self.root}/{NOTES}")
        self._seen = Release(self.root)

    def numbers(self) -> list[int]:
        return [
            int(name[:-5]) for name in self._notes.names() if name.endswith(".json")
        ]

    def get(self, release_number: int) -> Release:
        if not self._notes.holds(manifest_file_name(release_number)):
            raise ReleaseError(f"{self.root} has no release {release_number}")
        manifest = json.loads(self._notes.read_text(manifest_file_name(release_number)))
        published_at = datetime.fromisoformat(manifest["published_at"])
        return Release(
            self.root,
            release_number,
            published_at,
            manifest["folders"],
            manifest["about"],
        )

    def current(self) -> Release:
        """Return the latest release, listing the manifests only if the cached one is stale."""
        cached_file, next_file = (
            manifest_file_name(self._seen.number + offset) for offset in (0, 1)
        )
        if self._notes.holds(next_file) or not self._notes.holds(cached_file):
            self._seen = next(self.newest_first(), Release(self.root))
        return self._seen

    def newest_first(self) -> Iterator[Release]:
        return map(self.get, reversed(self.numbers()))

    def history(self, name: str, schema: str, min_release: int = 1) -> DataFrame:
        """Read all versions of a fully overwritten Parquet table in a single scan.

        Each version appears once, under the earliest ``release`` that references it, so rollbacks
        add no duplicates. Drafts, deleted versions and those before ``min_release`` are excluded.
        """
        first_release_by_version = {
            version: release.number
            for release in self.newest_first()
            for version in release.folders.get(name, ())
        }
        versions_dir = Folder(self.spark, f"{self.root}/{VERSIONS}")
        existing_versions = {
            path.partition("/")[0] for path in versions_dir.matching(f"*/{name}")
        }
        selected_versions = [
            pair
            for pair in first_release_by_version.items()
            if pair[0] in existing_versions and pair[1] >= min_release
        ]
        if not selected_versions:
            return create_small_dataframe(self.spark, [], f"release int, {schema}")
        paths = [
            f"{versions_dir.path}/{version}/{name}" for version, _ in selected_versions
        ]
        reader = self.spark.read.option("basePath", versions_dir.path)
        versions_df = reader.schema(f"{schema}, _version string").parquet(*paths)
        lookup_rows = [
            (version.removeprefix("_version="), number)
            for version, number in selected_versions
        ]
        release_lookup_df = create_small_dataframe(
            self.spark, lookup_rows, "_version string, release int"
        )
        return release_lookup_df.join(versions_df, "_version").drop("_version")

    def draft(self) -> DraftRelease:
        return DraftRelease(self)

    def roll_back(self, release_number: int) -> Release:
        """Republish an earlier release under a new number, without copying data."""
        target_release = self.get(release_number)
        versions_dir = Folder(self.spark, f"{self.root}/{VERSIONS}")
        for name, versions in target_release.folders.items():
            if not all(versions_dir.holds(f"{version}/{name}") for version in versions):
                raise ReleaseError(
                    f"{name} of release {release_number} has been removed from {self.root}"
                )
        return self.switch(self.current(), target_release.folders, target_release.about)

    def switch(
        self,
        base: Release,
        folders: Mapping[str, Sequence[str]],
        metadata: Mapping[str, Any],
    ) -> Release:
        """Commit ``folders`` as the next release. Raise if ``base`` is no longer current."""
        release = Release(
            self.root, base.number + 1, datetime.now(timezone.utc), folders, metadata
        )
        manifest = {
            "published_at": str(release.published_at),
            "folders": folders,
            "about": metadata,
        }
        temp_file = f"{uuid.uuid4().hex}.tmp"
        if self.current().number != base.number:
            raise ReleaseError(
                f"another run has published to {self.root} meanwhile; run again"
            )
        self._notes.write_text(temp_file, json.dumps(manifest, indent=1))
        self._notes.move(
            temp_file, f"{self._notes.path}/{manifest_file_name(release.number)}"
        )
        self._seen = release
        return release


class DraftRelease(Folder):
    """The staging folder for a new version, invisible to readers until it is published."""

    def __init__(self, store: ReleaseStore):
        self.releases, self.base = store, store.current()
        self.version = f"_version={self.base.number + 1:010}-{uuid.uuid4().hex[:12]}"
        super().__init__(store.spark, f"{store.root}/{VERSIONS}/{self.version}")

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def add_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        write_tasks = [partial(self.add, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    def publish(self, outdated: Collection[str] = ()) -> Release:
        """Publish the staged folders, replacing any of the same name. The last writer wins.

        The latest release's other folders are carried over unless they are listed in ``outdated``.
        """
        latest = self.releases.current()
        staged_folders = {name: [self.version] for name in self.names()}
        retained_folders = {
            name: versions
            for name, versions in latest.folders.items()
            if name not in outdated
        }
        return self.releases.switch(
            latest, retained_folders | staged_folders, latest.about
        )


def publish(
    spark: SparkSession, out_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Atomically replace the given Parquet tables in ``out_dir`` and read them back."""
    draft = ReleaseStore(spark, out_dir).draft()
    written_tables = draft.add_all(tables)
    draft.publish()
    return written_tables
