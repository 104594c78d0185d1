"""Utilities for job storage and for running independent Spark actions concurrently.

Files are stored under the shared folder set by ``spark.checkpoint.dir``, so materialized results
survive executor loss.
"""

from __future__ import annotations

import posixpath
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import datetime, timezone
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Folders for staged output and backups of replaced output. Readers skip names starting with "_".
STAGED, REPLACED = "_staged", "_replaced"

# For rows with sequential IDs: Parquet v2 delta-encodes them, and zstd compresses the rest better.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

T = TypeVar("T")


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _get_process_temp_dir().name
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="hourcast-", ignore_cleanup_errors=True)


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/hourcast-{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return the folder for a job's tables: ``out_dir`` if given, otherwise a new unique path."""
    return str(out_dir).rstrip("/") if out_dir else make_unique_path(spark, "run")


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Create or replace the folder at ``path`` using ``write_fn``, without deleting existing data.

    An existing folder stays readable until the staged write completes, so it survives a failed
    write and can be used as an input. It is then moved to the sibling ``_replaced`` folder.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    parent_folder = Folder(spark, parent or ".")
    if not parent_folder.holds(name):
        write_fn(path)
        return
    with Scratch(spark, f"{parent_folder.path}/{STAGED}") as staging:
        write_fn(f"{staging.path}/{name}")
        parent_folder.move(
            name, f"{parent_folder.path}/{REPLACED}/{uuid.uuid4().hex}/{name}"
        )
        staging.move(name, path)


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, replacing any table at ``path``, and read them back."""
    replace_folder(rows.sparkSession, path, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_session_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder for files backing lazy DataFrames. It is deleted when Spark exits."""
    folder = Folder(spark, make_unique_path(spark, label))
    folder._create_until_exit()
    return folder.path


def written(rows: DataFrame) -> DataFrame:
    """Truncate lineage by materializing ``rows`` in the shared folder until Spark exits."""
    path = f"{create_session_folder(rows.sparkSession, 'stage')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame (settings, model summaries) via Arrow, avoiding Python workers."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules by value, so that executors do not need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _create_until_exit(self) -> None:
        self.create(".")
        self._files.deleteOnExit(self._hadoop_path(self.path))

    def create(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path, name))

    def move(self, name: str, destination: str) -> None:
        """Move an entry to ``destination``, which must not already exist."""
        new_path = self._hadoop_path(destination)
        self._files.mkdirs(new_path.getParent())
        if not self._files.rename(self._hadoop_path(self.path, name), new_path):
            raise OSError(f"could not move {self.path}/{name} to {destination}")

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path, name))

    def names(self) -> list[str]:
        """List the folder's direct children, or return an empty list if it does not exist."""
        if not self.holds("."):
            return []
        statuses = self._files.listStatus(self._hadoop_path(self.path))
        return sorted(status.getPath().getName() for status in statuses)

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, which may span several levels."""
        statuses = self._files.globStatus(self._hadoop_path(self.path, pattern))
        paths = [status.getPath().toString().split("/") for status in statuses or []]
        return sorted(
            "/".join(segments[-pattern.count("/") - 1 :]) for segments in paths
        )

    def changed_at(self, name: str) -> datetime:
        status = self._files.getFileStatus(self._hadoop_path(self.path, name))
        return datetime.fromtimestamp(status.getModificationTime() / 1000, timezone.utc)

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file, or an empty marker file if ``text`` is omitted."""
        with closing(self._files.create(self._hadoop_path(self.path, name))) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._hadoop_path(self.path, name))) as stream:
            return stream.readAllBytes().decode()


class Scratch(Folder):
    """A temporary folder for intermediate tables, deleted when its ``with`` block succeeds.

    After a failure it is left in place for recovery or inspection.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        path = (
            f"{parent}/{uuid.uuid4().hex}"
            if parent
            else make_unique_path(spark, "scratch")
        )
        super().__init__(spark, path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            self._files.delete(self._hadoop_path(self.path), True)

    def keep(
        self, rows: DataFrame, name: str | None = None, **options: str
    ) -> DataFrame:
        """Materialize ``rows`` as Parquet, truncating lineage so later steps can reuse them."""
        path = f"{self.path}/{name or uuid.uuid4().hex}"
        rows.write.options(**options).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
