"""Helpers for comparing job results with reference SQL queries over the same raw tables."""

from __future__ import annotations

import json
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hourcast.sources.schemas import COLUMNS
from hourcast.sql_checks import build_statement


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for table in COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                conn.read_parquet(str(path)).create_view(table)
        return conn.sql(sql).to_arrow_table()


def local(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Collect ``df`` as a pandas DataFrame sorted by ``sort_cols``."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def get_current_folders(root: Path | str) -> dict[str, list[Path]]:
    """Resolve the current release's folders from its manifest, as a non-Spark reader would."""
    manifest = json.loads(max(Path(root).glob("_releases/*.json")).read_text())
    return {
        name: [Path(root, "_versions", version, name) for version in versions]
        for name, versions in manifest["folders"].items()
    }


def get_current_files(root: Path | str) -> set[Path]:
    folders = sum(get_current_folders(root).values(), [])
    return {file for folder in folders for file in folder.glob("part-*")}


def published(root: Path | str, name: str) -> pd.DataFrame:
    (folder,) = get_current_folders(root)[name]
    return pd.read_parquet(folder, partitioning=None)


def run_named_statement(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named reference query and return its result as a pandas DataFrame."""
    return run_sql(build_statement(name), data_dir).to_pandas()


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> int:
    """Assert that ``result`` matches the named reference query, and return the row count."""
    expected = run_sql(build_statement(name), data_dir)
    assert_same_rows(result.toArrow(), expected)
    return expected.num_rows


def assert_same_rows(actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9):
    """Assert equal columns, types and rows, ignoring row order. Null and NaN are distinct."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=tolerance, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"
