"""URL filtering with allow and block rules, using only built-in functions and no joins."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    instr,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

from hourcast.llm import tasks
from hourcast.llm.cascade import BloomFilterCascade


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, or two empty strings."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _candidate_rules(host: Column, path: Column, shapes: list[dict]) -> Column:
    """Return the rule keys that would match a URL, one per shape (host label count, path length)."""
    shapes = tasks.large_literal(shapes, "array<struct<labels: int, width: int>>")
    return transform(
        F.filter(shapes, lambda shape: shape.width <= length(path)),
        lambda shape: concat(
            call_function("substring_index", host, lit("."), -shape.labels),
            left(path, shape.width),
        ),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to rows with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. A leading slash is added to
    the rule's path if missing. The longest match wins, with ties broken by the longer host. A rule
    listed with both verdicts blocks, and rules with a null host or an unknown verdict are ignored.

    One Bloom filter cascade, built over all candidate keys of these pages, tests whether a key is
    a rule, and a second tests whether that rule blocks. Both are exact for these pages and embedded
    in the plan as literals, so pages are never shuffled and hot hosts cause no skew.

    A null URL, or one without ``://``, has an empty host and path. If no rule matches, ``rule`` is
    null and the verdict is ``default``. Each input row, including duplicates, produces one output
    row, and the new columns replace any with the same names. Either input may be empty.
    """
    rule_path = regexp_replace(coalesce("path", lit("")), "^/?", "/")
    rules = rules.where(
        col("host").isNotNull() & col("verdict").isin("allow", "block")
    ).select(
        concat(_ascii_lower(col("host")), rule_path).alias("key"),
        (regexp_count("host", lit(r"\.")) + 1).alias("labels"),
        length(rule_path).alias("width"),
        "verdict",
    )
    shapes = rules.select("labels", "width").distinct().toArrow().to_pylist()

    host, path = parse_host_and_path(col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    candidates = _candidate_rules(col("host"), col("path"), shapes)
    rule_filter = BloomFilterCascade.build(
        rules, pages.select(explode(candidates).alias("key"))
    )
    block_filter = BloomFilterCascade.build(
        rules.where(col("verdict") == "block"), rules
    )

    matches = transform(
        F.filter(candidates, lambda key: rule_filter.holds(key)),
        lambda key: struct(length(key), instr(key, "/"), key.alias("rule")),
    )
    verdict = (
        when(col("rule").isNull(), default)
        .when(block_filter.holds(col("rule")), "block")
        .otherwise("allow")
    )
    return pages.withColumn("rule", array_max(matches).rule).withColumn(
        "verdict", verdict
    )
