"""Partitioned output tables in which every write commits a new release (snapshot)."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from hourcast.functions.clock import week_start
from hourcast.operators.sets import build_bitmap_filter, union_with_label, union_all
from hourcast.operators.skew import get_block_size, get_sort_partition_count
from hourcast.operators.versions import get_latest_records
from hourcast.sources.releases import VERSIONS, DraftRelease, Release, ReleaseStore
from hourcast.workspace import COMPACT_PARQUET, Folder, is_local

BUCKETS_SETTING = "spark.hourcast.tableBuckets"
_MAX_DEFAULT_BUCKETS = 256

# A partition folder is compacted once it has this many appended deltas.
CHANGES_SETTING = "spark.hourcast.changesPerFolder"
_DEFAULT_CHANGES_PER_FOLDER = 8

_FORMAT_OPTIONS = {"parquet": COMPACT_PARQUET, "csv": {"header": True}}
_PARTITION_VALUE_PARSERS = {
    "date": date.fromisoformat,
    "int": int,
    "bigint": int,
    "string": str,
}

# Values of a table's first partition column, such as weeks.
Partitions = set[Any]


class Table:
    """A partitioned Parquet or CSV table that supports one writer at a time.

    Writes are atomic and idempotent. ``read`` returns a snapshot that later writes do not affect,
    so a write may be computed from the table itself.

    ``layout`` names a partition column in the schema, or defines derived partition columns.
    ``placed_by`` names their source columns; files are sorted by these for better compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: str | Mapping[str, Column],
        file_format: str = "parquet",
        placed_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.releases = ReleaseStore(spark, path)
        self._layout = (
            {layout: col(layout)} if isinstance(layout, str) else dict(layout)
        )
        self._partition = next(iter(self._layout))
        self._format = file_format
        self._placed_by = tuple(placed_by)
        empty_df = _empty_dataframe(spark, schema)
        self.columns = empty_df.columns
        stored_df = empty_df.withColumns(self._layout)
        self._types = dict(stored_df.dtypes)
        self._about = {
            "format": file_format,
            "schema": schema,
            "stored": stored_df.schema.toDDL(),
        }

    @classmethod
    def by_week(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str = "ts",
        key: str | None = None,
    ) -> Table:
        """Partition rows with a fixed timestamp by week, so new data touches only recent weeks.

        With a ``key``, each week is also hash-bucketed, so that reloading one key's full history
        touches one bucket per week rather than the whole table.
        """
        layout = {"week": week_start(time)}
        if key and (num_buckets := _resolve_bucket_count(spark, path)) > 1:
            layout["bucket"] = pmod(xxhash64(key), lit(num_buckets))
        return cls(
            spark, path, schema, layout, placed_by=[key, time] if key else [time]
        )

    @classmethod
    def by_key(cls, spark: SparkSession, path: str, schema: str, key: str) -> Table:
        """Hash-bucket by ``key``, for per-key state that must stay in one partition over time."""
        bucket = pmod(xxhash64(key), lit(_resolve_bucket_count(spark, path)))
        return cls(spark, path, schema, {"bucket": bucket}, placed_by=[key])

    def exists(self) -> bool:
        return self.releases.current().number > 0

    def read(
        self, partitions: Collection[Any] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to ``partitions`` and to the buckets of ``keys``."""
        filters = {} if partitions is None else {self._partition: set(partitions)}
        if keys is not None and "bucket" in self._layout:
            filters["bucket"] = _collect_partition_values(keys, self._layout["bucket"])
        return self._scan(
            lambda spec: all(spec[name] in filters[name] for name in filters)
        )

    def read_since(self, rows: DataFrame) -> DataFrame:
        """Read each bucket that ``rows`` map to, from their earliest week in that bucket onward."""
        bucket = col("bucket") if "bucket" in self._layout else lit("all")
        min_weeks = dict(
            rows.withColumns(self._layout).groupBy(bucket).agg(F.min("week")).collect()
        )
        return self._scan(
            lambda spec: spec["week"]
            >= min_weeks.get(spec.get("bucket", "all"), date.max)
        )

    def read_between(self, first: date, last: date = date.max) -> DataFrame:
        """Read the partitions dated from ``first`` to ``last``, inclusive."""
        return self._scan(lambda spec: first <= spec[self._partition] <= last)

    def read_matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the stored rows that match ``rows`` on ``keys``, using partition pruning."""
        names = self._folders_of(rows)
        keys_df = rows.select([col(key).cast(self._types[key]) for key in keys])
        stored_df = self._scan(lambda spec: _format_partition_path(spec) in names)
        candidates_df = stored_df.where(build_bitmap_filter(keys_df, keys))
        return candidates_df.join(keys_df.hint("merge"), list(keys), "semi")

    def partitions_of(self, rows: DataFrame) -> Partitions:
        return _collect_partition_values(rows, self._layout[self._partition])

    def deal(self, rows: DataFrame, key: str) -> tuple[DataFrame, tuple[str, ...]]:
        """Range-partition ``rows`` by bucket and key; return them with the partitioning columns.

        Each task holds all rows of its keys, from one or two buckets. Windows partitioned by the
        returned columns need no further shuffle, so columns can be added and the result written
        with ``is_dealt`` without moving the data again.
        """
        bucket_cols = {
            name: value for name, value in self._layout.items() if name == "bucket"
        }
        num_partitions = get_sort_partition_count(self.spark, rows.count())
        range_cols = (*bucket_cols, key)
        return (
            rows.withColumns(bucket_cols).repartitionByRange(
                num_partitions, *range_cols
            ),
            range_cols,
        )

    def create(self, rows: Callable[[], DataFrame]) -> None:
        """Write the table's initial contents, unless an earlier run has already committed them."""
        if not self.exists():
            self.overwrite(rows())

    def overwrite(self, rows: DataFrame, is_dealt: bool = False) -> None:
        """Overwrite the whole table with ``rows``."""
        draft = self.releases.draft()
        self._rewrite(draft, rows, draft.base.folders, is_dealt)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partition folders that ``rows`` map to."""
        self._rewrite(self.releases.draft(), rows)

    def update(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame, Partitions], DataFrame],
    ) -> Partitions:
        """Rewrite the folders that ``affected_df`` maps to, and return their partition values.

        ``transform`` takes the folders' stored rows and those values, and returns the new rows.
        """
        draft = self.releases.draft()
        names = self._folders_of(affected_df)
        if names:
            stored_df = self._scan(lambda spec: _format_partition_path(spec) in names)
            self._rewrite(draft, transform(stored_df, self._partitions(names)), names)
        return self._partitions(names)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        version: Sequence[str] = (),
        is_dealt: bool = False,
    ) -> Partitions:
        """Insert new keys and, for existing keys, keep the row with the higher ``version``.

        Without a version, ``rows`` must have unique keys and always replace the stored rows. They
        are appended as deltas, so no existing files are rewritten however scattered the keys are.
        Deltas are merged on read until a folder has accumulated enough of them to be compacted.

        With ``is_dealt``, keys must also be unique, and ``rows`` are written without a shuffle.
        """
        draft = self.releases.draft()
        merge_config = {"keys": list(keys), "version": list(version)}
        if any(
            draft.base.about.get(name, columns) != columns
            for name, columns in merge_config.items()
        ):
            raise ValueError(f"{self.path} has been upserted by other keys or versions")
        incoming_df = rows.selectExpr(*self.columns)
        needs_dedup = bool(version) and not is_dealt
        if needs_dedup and self._placed_by and set(self._placed_by) <= set(keys):
            # Each key maps to one folder, so deduplication and the write can share one shuffle.
            range_cols = [*self._layout, *keys]
            partitioned_df = incoming_df.withColumns(self._layout).repartitionByRange(
                *range_cols
            )
            incoming_df = get_latest_records(partitioned_df, range_cols, version)
            is_dealt = True
        elif needs_dedup:
            incoming_df = get_latest_records(incoming_df, keys, version)
        names = self._write(incoming_df, draft, is_dealt)
        updated = {
            name: [*draft.base.folders.get(name, []), draft.version] for name in names
        }
        self.releases.switch(
            draft.base, {**draft.base.folders, **updated}, self._about | merge_config
        )
        self.compact(
            int(self.spark.conf.get(CHANGES_SETTING, str(_DEFAULT_CHANGES_PER_FOLDER)))
        )
        return self._partitions(names)

    def compact(self, min_deltas: int = 1) -> None:
        """Rewrite folders with at least ``min_deltas`` deltas, dropping superseded rows."""
        draft = self.releases.draft()
        names = {
            name
            for name, versions in draft.base.folders.items()
            if len(versions) > min_deltas
        }
        if names:
            self._rewrite(draft, read_release(self.spark, draft.base, names), names)

    def replace_groups(
        self, rows: DataFrame, keys: Sequence[str], groups_df: DataFrame | None = None
    ) -> Partitions:
        """Delete the stored rows of the affected key groups and insert ``rows`` in their place.

        The groups default to those in ``rows``. ``groups_df`` may list these plus others to delete.
        """
        affected_df = rows if groups_df is None else groups_df

        def delete_and_insert(stored_df: DataFrame, _: Partitions) -> DataFrame:
            delete_keys_df = affected_df.select(*keys).distinct().hint("merge")
            retained_df = stored_df.join(delete_keys_df, list(keys), "left_anti")
            return retained_df.unionByName(rows.selectExpr(*self.columns))

        return self.update(affected_df, delete_and_insert)

    def _folders_of(self, rows: DataFrame) -> set[str]:
        specs = (
            rows.withColumns(self._layout).select(*self._layout).distinct().collect()
        )
        return {_format_partition_path(spec.asDict()) for spec in specs}

    def _values(self, name: str) -> dict[str, Any]:
        """Parse a partition path into typed partition column values."""
        raw_values = dict(segment.split("=") for segment in name.split("/"))
        return {
            name: _PARTITION_VALUE_PARSERS[self._types[name]](text)
            for name, text in raw_values.items()
        }

    def _partitions(self, names: Iterable[str]) -> Partitions:
        return {self._values(name)[self._partition] for name in names}

    def _scan(self, predicate: Callable[[dict[str, Any]], bool]) -> DataFrame:
        """Read matching folders. Pruning uses the release manifest, so others are never listed."""
        release = self.releases.current()
        names = [name for name in release.folders if predicate(self._values(name))]
        if not names:
            return _empty_dataframe(self.spark, self._about["schema"])
        return read_release(self.spark, release, names)

    def _rewrite(
        self,
        draft: DraftRelease,
        rows: DataFrame,
        dropped: Collection[str] = (),
        is_dealt: bool = False,
    ) -> None:
        retained = {
            name: versions
            for name, versions in draft.base.folders.items()
            if name not in dropped
        }
        added = {name: [draft.version] for name in self._write(rows, draft, is_dealt)}
        self.releases.switch(
            draft.base, retained | added, {**draft.base.about, **self._about}
        )

    def _write(
        self, rows: DataFrame, draft: DraftRelease, is_dealt: bool = False
    ) -> list[str]:
        """Write ``rows`` to the draft and return the partition paths written.

        Rebalancing gives a small partition one file and splits a large one across many tasks.
        """
        output_df = rows.selectExpr(*self.columns).withColumns(self._layout)
        partitioned_df = (
            output_df if is_dealt else output_df.hint("rebalance", *self._layout)
        )
        self._writer(partitioned_df).save(draft.path)
        return draft.matching("/".join(f"{name}=*" for name in self._layout))

    def _writer(self, partitioned_df: DataFrame) -> DataFrameWriter:
        sorted_df = partitioned_df.sortWithinPartitions(*self._layout, *self._placed_by)
        writer = sorted_df.write.partitionBy(*self._layout)
        return writer.format(self._format).options(**_FORMAT_OPTIONS[self._format])


def read_table(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """Read a table's current release or release ``number``, falling back to plain Parquet."""
    releases = ReleaseStore(spark, path)
    release = releases.get(number) if number else releases.current()
    return (
        read_release(spark, release)
        if release.number
        else spark.read.parquet(releases.root)
    )


def read_release(
    spark: SparkSession, release: Release, names: Iterable[str] | None = None
) -> DataFrame:
    """Read all or the named partition folders of a release, merging deltas on read.

    Only keys that appear in a delta are deduplicated. In a large table, a bitmap filter lets most
    other rows skip the shuffle. The remaining rows are merged with the deltas in one shuffle.
    """
    metadata = release.about
    folder_paths = [
        release.paths(name) for name in (release.folders if names is None else names)
    ]
    if not folder_paths:
        return _empty_dataframe(spark, metadata["schema"])
    options = {
        "basePath": f"{release.root}/{VERSIONS}",
        **_FORMAT_OPTIONS[metadata["format"]],
    }
    reader = spark.read.format(metadata["format"]).schema(
        f"{metadata['stored']}, _version string"
    )
    rows = reader.load([base_path for base_path, *_ in folder_paths], **options)
    if delta_paths := [path for _, *deltas in folder_paths for path in deltas]:
        delta_df = reader.load(delta_paths, **options)
        keys = metadata["keys"]
        needs_merge = expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
        if rows.count() > get_block_size(spark):
            needs_merge &= build_bitmap_filter(delta_df, keys)
        key_window = Window.partitionBy(*keys).orderBy(
            *map(desc, [*metadata["version"], "_version"])
        )
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_retained = (row_number().over(key_window) == 1) | ~F.max("_is_change").over(
            full_window
        )
        candidates_df = union_with_label(
            {False: rows.where(needs_merge), True: delta_df}, "_is_change"
        )
        merged_df = candidates_df.withColumn("_stays", is_retained).where("_stays")
        rows = union_all([rows.where(~needs_merge), merged_df])
    return rows.selectExpr(*StructType.fromDDL(metadata["schema"]).names)


def _empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    null_exprs = [
        f"cast(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def _format_partition_path(values: Mapping[str, Any]) -> str:
    return "/".join(f"{name}={value}" for name, value in values.items())


def _collect_partition_values(rows: DataFrame, partition_col: Column) -> set[Any]:
    """Collect distinct partition values. The result is bounded by partition count, not rows."""
    return {row[0] for row in rows.select(partition_col).distinct().collect()}


def _resolve_bucket_count(spark: SparkSession, path: str) -> int:
    """Return the table's bucket count, saving it to a sidecar file on first use.

    The count must stay fixed because existing rows are not rebucketed. Each bucket adds a file per
    week and write, so the default on a cluster is capped at its number of cores.
    """
    parent, name = path.rsplit("/", 1)
    folder = Folder(spark, parent)
    sidecar_name = f"_{name}.buckets"
    count = folder.read_text(sidecar_name) if folder.holds(sidecar_name) else ""
    if not count:
        cluster_default = min(
            spark.sparkContext.defaultParallelism, _MAX_DEFAULT_BUCKETS
        )
        count = spark.conf.get(
            BUCKETS_SETTING, str(1 if is_local(spark) else cluster_default)
        )
        folder.write_text(sidecar_name, count)
    return int(count)
