"""Detect periodic runs (back-to-back repeats of a word sequence), typical of looping LLMs and spam.

Every run contains a Lyndon word as long as its period, under either the word order or its reverse,
and that Lyndon word extends from its position to the next smaller suffix (Bannai et al.). Each
position therefore has two candidate periods. A candidate is extended right using the suffix tree of
the text, and left using the suffix tree of the reversed text, in constant time each.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    expr,
    format_string,
    lit,
    sha2,
    size,
    transform,
    when,
)

from hourcast.llm import arrays, tasks
from hourcast.llm.suffix_tree import RangeMinimumTable, SuffixTrees

_RUN_FIELDS = ("start", "length", "period")
_RUN_SCHEMA = "struct<start: long, length: long, period: long>"


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a reported run: ``min_words`` words and ``min_periods`` periods."""

    min_words: int = 24
    min_periods: int = 3

    def __post_init__(self) -> None:
        if self.min_periods < 2:
            raise ValueError("a run needs at least two periods")

    def is_met(self, length: np.ndarray, period: np.ndarray) -> np.ndarray:
        return (length >= self.min_words) & (length >= self.min_periods * period)


def _lyndon_roots(rank: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each position twice, with its distance to the next smaller and next greater suffix.

    One of the two is always the adjacent position, so only the other requires a search.
    """
    is_ascending = rank[1:] > rank[:-1]
    starts = [
        np.arange(len(is_ascending)),
        np.flatnonzero(is_ascending),
        np.flatnonzero(~is_ascending),
    ]
    ends = [
        starts[0] + 1,
        RangeMinimumTable(rank, max_length).next_smaller(starts[1]),
        RangeMinimumTable(-rank, max_length).next_smaller(starts[2]),
    ]
    root = np.concatenate(starts)
    return root, np.concatenate(ends) - root


def _extend_left(
    symbols: np.ndarray, bounds: np.ndarray, root: np.ndarray, period: np.ndarray
) -> np.ndarray:
    """Return how far each period extends left of its root. Only texts with a root are reversed."""
    if not len(root):
        return root
    text_indices, root_text = np.unique(
        np.searchsorted(bounds, root, "right") - 1, return_inverse=True
    )
    lengths = np.diff(bounds)[text_indices]
    sentinels = bounds[text_indices + 1] - 1
    reversed_bounds = arrays.lengths_to_bounds(lengths)
    source_indices = -arrays.concat_ranges(1 - sentinels, lengths)
    source_indices[reversed_bounds[1:] - 1] = sentinels
    before_root = reversed_bounds[root_text] + sentinels[root_text] - root
    reversed_trees = SuffixTrees(symbols[source_indices], reversed_bounds)
    return reversed_trees.common_lengths(before_root, before_root - period)


def find_runs_in_words(
    word_ids: np.ndarray, bounds: np.ndarray, rule: RunThresholds
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flat start offset, length and period of every run in a ragged array of word ids.

    Runs are sorted by start, then period. Each is reported once, from the root in its first period.
    """
    row_ids = np.arange(len(bounds) - 1)
    symbols = np.insert(word_ids.astype(np.int64) + len(row_ids), bounds[1:], row_ids)
    bounds = bounds + np.arange(len(bounds))
    row_indices = arrays.element_row_indices(bounds)
    trees = SuffixTrees(symbols, bounds)

    root, period = _lyndon_roots(trees.rank, int(np.diff(bounds).max()))
    in_bounds = root + (rule.min_periods - 1) * period < bounds[1:][row_indices[root]]
    root, period = root[in_bounds], period[in_bounds]
    right = trees.common_lengths(root, root + period)
    is_candidate = rule.is_met(right + 2 * period - 1, period)
    root = root[is_candidate]
    period = period[is_candidate]
    right = right[is_candidate]
    left = _extend_left(symbols, bounds, root, period)

    start = root - left - row_indices[root]
    length = left + period + right
    order = np.lexsort((period, start))
    order = order[((left < period) & rule.is_met(length, period))[order]]
    return start[order], length[order], period[order]


def _compute_run_columns(texts: pa.Array, rule: RunThresholds) -> dict[str, pa.Array]:
    data, byte_bounds = arrays.flat_bytes(texts)
    starts, ends = arrays.find_word_boundaries(data, byte_bounds)
    bounds = np.searchsorted(starts, byte_bounds)
    words = arrays.to_binary_column(
        data[~arrays.is_ascii_whitespace(data)], arrays.lengths_to_bounds(ends - starts)
    )
    start, length, period = find_runs_in_words(
        words.dictionary_encode().indices.to_numpy(), bounds, rule
    )

    run_bounds = np.searchsorted(start, bounds)
    relative_start = start - bounds[arrays.element_row_indices(run_bounds)]
    runs = pa.StructArray.from_arrays([relative_start, length, period], _RUN_FIELDS)
    repeat_starts, repeat_ends = (
        np.bincount(start + n, minlength=len(words) + 1) for n in (period, length)
    )
    is_kept = np.cumsum(repeat_starts - repeat_ends)[:-1] == 0
    kept_words = arrays.to_list_column(
        words.filter(is_kept), arrays.lengths_to_bounds(is_kept)[bounds]
    )
    return {
        "n_words": np.diff(bounds),
        "runs": arrays.to_list_column(runs, run_bounds),
        "collapsed": pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary())),
    }


def find_runs(docs: DataFrame, rule: RunThresholds = RunThresholds()) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns for each text, without a shuffle.

    Words are split on ASCII whitespace and compared bytewise. A run is a maximal periodic sequence
    of words, described by its zero-based ``start``, ``length`` and smallest ``period``. Runs may
    overlap and nest, and are sorted by start, then period. ``collapsed`` drops every word that lies
    after the first period of any run and joins the remaining words with single spaces.

    A null or empty text has no words and no runs, and collapses to an empty string. Texts are never
    truncated; the search takes O(n log n) time and about 500 bytes per word. Rows are processed
    independently, so duplicate rows are preserved and empty input gives empty output. Other columns
    pass through, except that existing columns with the three output names are replaced.
    """
    schema = f"n_words long, runs array<{_RUN_SCHEMA}>, collapsed string"
    return tasks.with_text_metrics(
        docs, partial(_compute_run_columns, rule=rule), schema, tasks.sanitized_text()
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exact length/period ratio (first on ties), or null if none."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return when(keep_best, best).otherwise(run)

    return aggregate(runs, lit(None).cast(_RUN_SCHEMA), max_by_exponent)


def build_run_report(
    docs: DataFrame, rule: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return each document's run count, most repeated run, and digests of the full results."""
    run_lines = transform(
        "runs", lambda r: format_string("%d,%d,%d\n", *map(r.getField, _RUN_FIELDS))
    )
    return (
        find_runs(docs.select("doc_id", "text"), rule)
        .withColumn("top", most_repeated_run("runs"))
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "top.*",
            expr("1000 * top.length DIV top.period").alias("exponent_milli"),
            sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
