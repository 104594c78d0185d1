"""Parquet, JSON and CSV I/O for raw tables. Reads always apply the declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from hourcast.sources.schemas import COLUMNS, get_schema_ddl
from hourcast.workspace import replace_folder

# Deduplication orders versions by fetch time, so JSON must preserve microsecond precision.
_JSON_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Leading or trailing whitespace makes a field invalid, so CSV must not trim it.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps the exchange rate export's date header to its declared column name.
EXPORT_HEADERS = {"Date": "date_text"}


class FeedError(ValueError):
    """Raised when a raw table fails validation."""


def require_columns(table: str, actual_cols: Iterable[str]) -> None:
    """Raise if a declared column is missing, since Spark would silently read it as all null."""
    lowercase_cols = {name.lower() for name in actual_cols}
    missing_cols = [name for name in COLUMNS[table] if name not in lowercase_cols]
    if missing_cols:
        raise FeedError(f"{table} lacks the column(s) {', '.join(missing_cols)}")


def read_parquet(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(get_schema_ddl(table)).parquet(path)


def read_json(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read JSON Lines, one reply per line. Malformed lines fail the job to avoid data loss."""
    return spark.read.schema(get_schema_ddl(table)).json(path, mode="FAILFAST")


def read_csv(
    spark: SparkSession,
    table: str,
    path: str,
    headers: Mapping[str, str] = EXPORT_HEADERS,
) -> DataFrame:
    """Read CSV columns by header, ignoring order and case. Unparseable numbers become null.

    ``headers`` maps the file's headers to declared column names.
    If the input is a single file without ``line_no``, its rows are numbered in file order.
    """
    df = spark.read.options(**_CSV_OPTIONS).csv(path).withColumnsRenamed(dict(headers))
    if "line_no" not in map(str.lower, df.columns) and len(df.inputFiles()) == 1:
        df = df.withColumn("line_no", monotonically_increasing_id())
    require_columns(table, df.columns)
    return df.selectExpr(
        *[
            f"try_cast({name} AS {dtype}) AS {name}"
            for name, dtype in COLUMNS[table].items()
        ]
    )


def read_stream(
    spark: SparkSession,
    table: str,
    path: str,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read a raw table's landing directory as a file stream."""
    return spark.readStream.schema(get_schema_ddl(table)).load(
        path, file_format, **options
    )


def land_json(rows: DataFrame, path: str) -> None:
    replace_folder(
        rows.sparkSession, path, rows.write.options(**_JSON_WRITE_OPTIONS).json
    )


def land_csv(rows: DataFrame, path: str) -> None:
    replace_folder(rows.sparkSession, path, rows.write.options(**_CSV_OPTIONS).csv)


def save_log(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the tab-separated log at ``path`` and read it back."""
    tsv_options = {"sep": "\t", "header": True}
    replace_folder(rows.sparkSession, path, rows.write.options(**tsv_options).csv)
    return rows.sparkSession.read.csv(path, rows.schema, **tsv_options)
