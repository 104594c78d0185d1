import math
import random
from collections import Counter

import numpy as np
import pytest

from hourcast.llm import count_filter, lm_scoring
from hourcast.llm.lm_scoring import Smoothing, fit_ngram_model, score_texts
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lowercase_words, generate_text

TRAINING_TEXTS = [
    *(generate_text(seed, 150) for seed in range(60)),
    *EDGE_CASE_TEXTS[:8],
    generate_text(0, 150),
]
SMOOTHING = Smoothing(half_trust_count=5)


def tokens(text):
    return [*lowercase_words(text), " end"]


def reference_interpolated_score(text, order):
    """Compute the expected score from quantized n-gram counts, using exact dictionary lookups."""
    counts = Counter()
    for padded in (
        [" start"] * (order - 1) + tokens(train_text) for train_text in TRAINING_TEXTS
    ):
        for end in range(order, len(padded) + 1):
            counts.update(tuple(padded[end - n : end]) for n in range(1, order + 1))
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    counts.update({(" start",) * n: len(TRAINING_TEXTS) for n in range(1, order)})

    def estimate_count(ngram):
        count = counts[tuple(ngram)]
        return count and 1 + (2 ** (count.bit_length() - 1) - 1) * math.log(4)

    padded, score = [" start"] * (order - 1) + tokens(text), 0
    for end in range(order, len(padded) + 1):
        probability = (estimate_count(padded[end - 1 : end]) + 1) / total
        for n in range(2, order + 1):
            if context_count := estimate_count(padded[end - n : end - 1]):
                weight = (
                    SMOOTHING.trust
                    * context_count
                    / (context_count + SMOOTHING.half_trust_count)
                )
                frequency = estimate_count(padded[end - n : end]) / context_count
                probability = weight * frequency + (1 - weight) * probability
        score += math.log10(probability)
    return score


def train_model(spark, **options):
    return fit_ngram_model(documents(spark, list(enumerate(TRAINING_TEXTS))), **options)


def test_count_filter_never_underestimates_and_rarely_overestimates():
    keys, absent_keys = np.random.default_rng(0).integers(
        0, 2**64, (2, 50_000), np.uint64
    )
    counts = np.random.default_rng(1).zipf(2, len(keys))
    segment = count_filter.build_segment(keys, counts, bits_per_entry=12)
    bounds = np.array([0, len(segment)])
    level_errors = count_filter.lookup_levels(
        segment, bounds, keys
    ) - count_filter.quantize_counts(counts)
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.015
    assert (count_filter.lookup_levels(segment, bounds, absent_keys) > 0).mean() < 0.015


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_implementation(spark, order):
    model = train_model(
        spark, order=order, bits_per_entry=2000, segment_text_bytes=5000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING_TEXTS[0],
        generate_text(99, 200),
        generate_text(98, 30, "bb"),
        TRAINING_TEXTS[0],
    ]
    docs_df = documents(spark, [(None, text) for text in texts], "row", "score")
    actual = score_texts(
        docs_df.withColumn("copy", docs_df.text), model, SMOOTHING
    ).collect()
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert Counter(row["copy"] for row in actual) == Counter(texts)
    for row in actual:
        token_counts = np.array([counts[token] for token in tokens(row["copy"])])
        assert (row.n_tokens, row.n_known, row.row) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            "row",
        )
        assert row.base_score == pytest.approx(
            np.log10((token_counts + 1) / model.add_one_total).sum()
        )
        assert row.score == pytest.approx(
            reference_interpolated_score(row["copy"], order)
        )


def test_scores_depend_on_word_order_but_not_broadcast_limits(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_PARCEL_BYTES", 50_000)
    model = train_model(spark, segment_text_bytes=5000)
    permuted_text = " ".join(random.Random(0).sample(TRAINING_TEXTS[1].split(), 150))
    docs_df = documents(
        spark,
        list(
            enumerate(
                [
                    TRAINING_TEXTS[1],
                    permuted_text,
                    generate_text(5, 50_000),
                    *EDGE_CASE_TEXTS,
                ]
            )
        ),
    )
    broadcast_rows = sorted(score_texts(docs_df, model).collect())
    non_broadcast_rows = score_texts(
        docs_df, model, max_broadcast_bytes=0, max_broadcast_tokens=50
    ).collect()
    assert np.array(sorted(non_broadcast_rows)) == pytest.approx(
        np.array(broadcast_rows), rel=1e-10
    )
    original_row, permuted_row = broadcast_rows[:2]
    assert original_row.base_score == pytest.approx(permuted_row.base_score)
    assert original_row.score > permuted_row.score + 20


@pytest.mark.parametrize("limit", [-1, 1000])
def test_empty_inputs(spark, limit):
    model = fit_ngram_model(documents(spark, []))
    for rows, expected in [([(1, "a b")], [(1, 3, 0, 0.0, 0.0)]), ([], [])]:
        assert (
            score_texts(documents(spark, rows), model, SMOOTHING, limit).collect()
            == expected
        )
