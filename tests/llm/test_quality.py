from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hourcast.llm import quality
from hourcast.llm.isolation_forest import IsolationForest
from hourcast.workspace import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words

LABEL_SCHEMA = "doc_id long, quality int"

# Synthetic corruptions whose output still passes the base rules.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
]


def base_rules(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_statistics_match_brute_force(spark):
    unique = " ".join(map(str, range(40)))
    phrase = "a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        phrase,
        phrase,
        f"{phrase} {phrase.upper()}",
    ]
    texts += [
        f"{phrase} {unique} {phrase}",
        f"{phrase} {unique[2:]} {phrase}",
        "y" * 2_000_000,
    ]
    texts += [
        generate_text(1, 120_000),
        TEXT_CORRUPTIONS[0](generate_text(2, 50)),
        "abcdefgh1\nabcdefgh2\nabcdefgh1",
    ]
    docs_df = documents(spark, [(None, text) for text in texts], "N_WORDS")
    stats_df = quality.with_rule_statistics(docs_df).select(
        *quality.STATISTICS[:5], "base_failed"
    )
    assert stats_df.collect() == list(map(base_rules, texts))


def test_forest_rejects_unseen_corruptions_and_keeps_clean_texts(spark):
    clean = {n: generate_text(n, 60 + n) for n in range(400)}
    corrupted = {
        n: TEXT_CORRUPTIONS[0 if n < 430 else n % 3](generate_text(n, 100))
        for n in range(400, 460)
    }
    docs_df = documents(
        spark, [*clean.items(), *corrupted.items(), (500, "too short")], "kept", "row"
    )
    labels = [(n, 1) for n in range(0, 400, 2)] + [(n, 0) for n in range(400, 430)]
    labels += [(1, None), (None, 0), (2, 1), (400, 1), (999, 1)]
    stats_df = quality.with_rule_statistics(docs_df)
    model = quality.fit_quality_model(
        stats_df, create_small_dataframe(spark, labels, LABEL_SCHEMA), sample_rows=150
    )
    filtered_rows = quality.filter_by_quality(docs_df, model).collect()
    assert filtered_rows == [(*row, "kept", "row") for row in clean.items()]


@pytest.mark.parametrize(
    "texts",
    [[], [None, generate_text(1, 30), TEXT_CORRUPTIONS[0](generate_text(2, 30))]],
)
def test_falls_back_to_base_rules_without_labels(spark, texts):
    stats_df = quality.with_rule_statistics(documents(spark, list(enumerate(texts))))
    model = quality.fit_quality_model(
        stats_df, create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    predictions = (
        quality.apply_quality_model(stats_df, model).select("kept", "anomaly").collect()
    )
    assert predictions == [(text is not None, None) for text in texts]
    filtered_rows = quality.filter_by_quality(
        documents(spark, list(enumerate(texts))), model
    ).collect()
    assert [row.text for row in filtered_rows] == texts[1:]


def test_anomaly_scores_match_recursive_tree_traversal():
    rng = np.random.default_rng(0)
    forest = IsolationForest.grow(rng.random((300, 3)), 5)
    rows = rng.normal(0.5, 1, (40, 3))

    def path_length(row, tree, node=1):
        idx = tree, node
        if node >= forest.cut.shape[1]:
            return 0
        value = row[forest.feature[idx]]
        low = forest.low[idx]
        high = forest.high[idx]
        continue_prob = 1
        if not low <= value <= high:
            width = max(high - low, forest.resolution)
            continue_prob = width / (width + max(low - value, value - high))
        child = 2 * node + 1 if value > forest.cut[idx] else 2 * node
        return forest.steps[idx] + continue_prob * path_length(row, tree, child)

    lengths = np.array([[path_length(row, tree) for tree in range(5)] for row in rows])
    avg_path_length = 2 * sum(1 / n for n in range(1, 256)) - 2 * 255 / 256
    np.testing.assert_allclose(
        forest.anomaly(rows), 2 ** (-lengths.mean(axis=1) / avg_path_length)
    )


@given(*[st.lists(st.integers(0, 9), min_size=1)] * 2, st.sampled_from([0, 0.2, 1]))
def test_threshold_minimizes_errors_within_false_positive_limit(
    good_scores, bad_scores, max_good_loss
):
    def count_errors(threshold):
        false_positives = sum(score >= threshold for score in good_scores)
        return (
            false_positives + sum(score < threshold for score in bad_scores)
            if false_positives <= max_good_loss * len(good_scores)
            else None
        )

    selected = quality._select_threshold(
        *(np.bincount(s, minlength=10) for s in (good_scores, bad_scores)),
        max_good_loss,
    )
    assert count_errors(round(selected * quality._SCORE_BINS)) == min(
        {*map(count_errors, range(11))} - {None}
    )
