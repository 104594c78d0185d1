"""Quality filtering: heuristic rules followed by an isolation forest over the rule statistics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, floor, lit, struct, xxhash64

from hourcast.llm import arrays, tasks
from hourcast.llm.isolation_forest import IsolationForest
from hourcast.workspace import Scratch

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
    "n_short_words",
    "n_echoed_words",
)

_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)
_RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_symbols", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_non_letters", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_echoed_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
_SHORT_WORD_BYTES = 3
_MIN_GOOD_ROWS = 10
_SCORE_BINS = 1000
_ROWS_PER_SCORING_BATCH = 256


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = arrays.flat_bytes(texts)
    starts, ends = arrays.find_word_boundaries(data, bounds)
    word_bounds = np.searchsorted(starts, bounds)
    word_hashes = arrays.hash_byte_ranges(data, starts, ends)
    word_row = arrays.element_row_indices(word_bounds)

    window_starts = np.flatnonzero(
        np.arange(len(word_hashes)) + WINDOW_WORDS <= word_bounds[word_row + 1]
    )
    window_hashes = arrays.hash_word_windows(word_hashes, word_bounds, WINDOW_WORDS)[
        window_starts
    ]
    repeat_starts = window_starts[
        np.concatenate(
            arrays.find_duplicates_in_rows(window_hashes, word_row[window_starts])
        )
    ]
    is_repeated = np.zeros(len(word_hashes), bool)
    for offset in range(WINDOW_WORDS):
        is_repeated[repeat_starts + offset] = True
    equals_previous = np.zeros(len(word_hashes), bool)
    equals_previous[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        word_row[1:] == word_row[:-1]
    )

    newlines = np.flatnonzero(data == ord("\n"))
    line_starts = np.sort(np.concatenate([bounds[:-1], newlines + 1]))
    line_ends = np.sort(np.concatenate([bounds[1:], newlines]))
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts = line_starts[has_word]
    line_ends = line_ends[has_word]
    line_bounds = np.searchsorted(line_starts, bounds)
    line_row = arrays.element_row_indices(line_bounds)
    _, duplicate_lines = arrays.find_duplicates_in_rows(
        arrays.hash_byte_ranges(data, line_starts, line_ends), line_row
    )

    is_character = ~arrays.is_ascii_whitespace(data) & ((data & 0xC0) != 0x80)
    is_letter = (arrays.ascii_lower(data) - np.uint8(ord("a")) < 26) | (data >= 0x80)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    return dict(
        n_words=np.diff(word_bounds),
        word_chars=arrays.row_sums(is_character, bounds),
        n_symbols=arrays.row_sums(is_symbol, bounds),
        n_dup_lines=np.bincount(line_row[duplicate_lines], minlength=len(texts)),
        n_repeat_words=arrays.row_sums(is_repeated, word_bounds),
        n_lines=np.diff(line_bounds),
        n_capitals=arrays.row_sums(arrays.is_ascii_upper(data), bounds),
        n_non_letters=arrays.row_sums(is_character & ~is_letter, bounds),
        n_short_words=arrays.row_sums(ends - starts <= _SHORT_WORD_BYTES, word_bounds),
        n_echoed_words=arrays.row_sums(equals_previous, word_bounds),
    )


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns and ``base_failed``, computed over the full ``text``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines``
    the non-blank lines that duplicate an earlier line, ``n_repeat_words`` the words in a five-word
    window that occurs more than once, and ``n_echoed_words`` the words equal to the previous word.
    Only ASCII characters count as capitals or non-letters. Words and lines are compared by 64-bit
    hashes.

    A text fails the base rules if it has fewer than 10 words or more than 20% of them are repeated;
    a null or empty text has no words and fails. Each input row, including duplicates, produces one
    output row, and existing columns with the output names are replaced. Long texts are not
    truncated, so memory use is proportional to text length. Empty input gives empty output.
    """
    return tasks.with_text_metrics(
        docs, _compute_statistics, _STATISTICS_SCHEMA
    ).withColumn("base_failed", _fails_base_rules())


def _fails_base_rules() -> Column:
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | too_repetitive


def _compute_ratio_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build the feature matrix. All features are ratios, so length alone is not penalized."""
    ratios = [
        np.divide(counts[numerator], np.maximum(counts[denominator], 1))
        for numerator, denominator in _RATIO_FEATURES
    ]
    return np.minimum(np.column_stack(ratios), 1)


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and its rejection threshold. Without a forest, only base rules apply."""

    forest: IsolationForest | None = None
    threshold: float = 1.0

    def anomalies(self, counts: Mapping[str, np.ndarray]) -> pa.Array:
        features = _compute_ratio_features(counts)
        if not self.forest:
            return pa.nulls(len(features), pa.float64())
        batches = np.array_split(
            features, tasks.num_chunks(len(features), _ROWS_PER_SCORING_BATCH)
        )
        return pa.array(
            np.concatenate([self.forest.anomaly(batch) for batch in batches])
        )

    def anomaly(self) -> Column:
        """Return the anomaly score as a column expression over the ``STATISTICS`` columns."""

        @arrow_udf("double")
        def anomaly(counts: pa.Array) -> pa.Array:
            return self.anomalies(pa.RecordBatch.from_struct_array(counts))

        return anomaly(struct(*STATISTICS))

    def keeps(self) -> Column:
        return ~_fails_base_rules() & coalesce(
            col("anomaly") < self.threshold, lit(True)
        )


def _select_threshold(
    good_counts: np.ndarray, bad_counts: np.ndarray, max_false_reject_rate: float
) -> float:
    """Return the threshold with the fewest errors on two score histograms, the middle one on ties."""
    false_rejects = good_counts.sum() - arrays.lengths_to_bounds(good_counts)
    false_accepts = arrays.lengths_to_bounds(bad_counts)
    errors = np.where(
        false_rejects <= max_false_reject_rate * good_counts.sum(),
        false_rejects + false_accepts,
        np.inf,
    )
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_BINS)


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    sample_rows: int = 16_384,
    max_false_reject_rate: float = 0.01,
) -> QualityModel:
    """Fit an isolation forest on good documents and calibrate its threshold on all labelled ones.

    ``stats_df`` is the output of ``with_rule_statistics``; ``labels`` has ``doc_id`` and ``quality``
    (1 for good, 0 for bad). Only documents that pass the base rules are used. The forest is trained
    on at most ``sample_rows`` good documents, sampled by hash. The threshold minimizes errors while
    rejecting at most the fraction ``max_false_reject_rate`` of good documents.

    Null labels and ids are ignored, and conflicting labels count as bad. With fewer than ten good
    documents, the returned model has no forest.
    """
    resolved_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    passing_df = stats_df.where(~col("base_failed")).select("doc_id", *STATISTICS)
    with Scratch(stats_df.sparkSession) as scratch:
        labelled_df = scratch.keep(passing_df.join(resolved_labels, "doc_id"))
        sample = labelled_df.where("good").orderBy(xxhash64("doc_id", *STATISTICS))
        sample = sample.limit(sample_rows).toArrow()
        if len(sample) < _MIN_GOOD_ROWS:
            return QualityModel()
        forest = IsolationForest.grow(_compute_ratio_features(sample))
        score_bin = floor(QualityModel(forest).anomaly() * _SCORE_BINS).alias("step")
        histogram = (
            labelled_df.select("good", score_bin)
            .groupBy("good", "step")
            .count()
            .collect()
        )
    counts = np.zeros((2, _SCORE_BINS), np.int64)
    for is_good, score_bin, count in histogram:
        counts[int(is_good), score_bin] = count
    return QualityModel(
        forest, _select_threshold(counts[1], counts[0], max_false_reject_rate)
    )


def apply_quality_model(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``anomaly`` (null without a forest) and ``kept`` to ``with_rule_statistics`` output."""
    scored_df = tasks.with_struct_fields(
        stats_df, struct(model.anomaly().alias("anomaly"))
    )
    return scored_df.withColumn("kept", model.keeps())


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the unmodified rows that pass the base rules and forest, in one shuffle-free pass."""

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
        counts = _compute_statistics(texts)
        return counts | {"anomaly": model.anomalies(counts)}

    nested_df = docs.select("text", struct("*").alias("row"))
    scored_df = tasks.with_text_metrics(
        nested_df, compute_metrics, f"{_STATISTICS_SCHEMA}, anomaly double"
    )
    return scored_df.where(model.keeps()).select("row.*")
