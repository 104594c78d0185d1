"""Helpers for inspecting the Spark query plans of results and intermediate writes."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_plan_text(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_shuffle_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle, as one string per Exchange node."""
    nodes = [
        node.strip().splitlines()
        for node in get_plan_text(df, "formatted").split("\n\n")
    ]
    return [node[1] for node in nodes if node and node[0].endswith(") Exchange")]


def get_max_codegen_method_size(df: DataFrame) -> int:
    """Return the size in bytes of the largest generated method. AQE must be disabled."""
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", get_plan_text(df, "codegen")))
    )


def capture_writes(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Patch DataFrameWriter and return a list that records every DataFrame written afterwards."""
    original_init = DataFrameWriter.__init__
    written_dfs = []

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return written_dfs
