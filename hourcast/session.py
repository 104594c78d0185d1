"""SparkSession factories for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# HotSpot won't JIT-compile methods over 8,000 bytes, which codegen can reach at about 100 columns.
_COMMON_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_submit_session() -> SparkSession:
    """Get or create a session under ``spark-submit``, which sets the master and resources."""
    return (
        SparkSession.builder.appName("hourcast")
        .config(map=_COMMON_CONFIG)
        .getOrCreate()
    )


def get_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for a few small files."""
    local_config = {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("hourcast")
    return builder.config(
        map={**_COMMON_CONFIG, **local_config, **(settings or {})}
    ).getOrCreate()
