import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.llm import arrays, viterbi
from hourcast.llm.language_id import (
    fit_language_profiles,
    identify_languages,
    filter_by_language_score,
)
from hourcast.workspace import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text

TRAINING_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [(None, "aa"), ("123", "digits"), (generate_text(1, 50), None)]
    return fit_language_profiles(create_small_dataframe(spark, rows, TRAINING_SCHEMA))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(0, 400), max_size=5), st.integers(0, 300), st.integers(0, 9)
)
def test_viterbi_path_score_matches_sequential_reference(lengths, penalty, seed):
    bounds = arrays.lengths_to_bounds(lengths)
    scores = np.random.default_rng(seed).integers(-5, 5, (3, bounds[-1]), np.int32)
    span_starts, labels = viterbi.decode_spans(scores, bounds, penalty)
    path = np.repeat(labels, np.diff(span_starts, append=bounds[-1]))
    for start, end in zip(bounds, bounds[1:]):
        best_scores = np.zeros(3)
        for word_index in range(start, end):
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty)
                + scores[:, word_index]
            )
        doc_path = path[start:end]
        n_switches = np.count_nonzero(np.diff(doc_path))
        assert (
            scores[doc_path, np.arange(start, end)].sum() - penalty * n_switches
            == best_scores.max()
        )


def test_identifies_language_of_unseen_texts(spark, model):
    cases = [
        (generate_text(100 + n, 5 + n, lang), lang)
        for lang in SYLLABLES
        for n in range(20)
    ]
    cases += [
        (generate_text(7, 100_000, "bb"), "bb"),
        (generate_text(8, 30, "cc").upper(), "cc"),
        cases[0],
    ]
    docs_df = documents(spark, [(None, text) for text, _ in cases], "lang", "score")
    actual = identify_languages(docs_df, model).collect()
    assert sorted(model.languages) == sorted(SYLLABLES)
    assert [(row.lang_pred, row.score) for row in actual] == [
        (lang, 1.0) for _, lang in cases
    ]


def test_segments_mixed_language_text_into_spans(spark, model):
    parts = [
        (generate_text(50, 40, "aa"), "aa"),
        (generate_text(51, 20, "bb"), "bb"),
        ("да", "cc"),
    ]
    parts.append(
        (f"{generate_text(52, 30, 'aa')} be {generate_text(53, 30, 'aa')}", "aa")
    )
    text = " 😀 ".join(part for part, _ in parts)
    (row,) = identify_languages(documents(spark, [(1, text)]), model).collect()
    spans = [(text[span.start : span.end], span.lang) for span in row.spans]
    assert spans == [(part.rstrip(".,"), lang) for part, lang in parts]
    assert row.lang_pred == "aa" and 0.7 < row.score < 0.9


def test_rejects_texts_without_letters_or_in_unknown_scripts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "\u0301", "漢字 かな"]
    docs_df = documents(spark, list(enumerate(texts)), "row", "lang_pred")
    for text, row in zip(
        texts, identify_languages(docs_df, model).collect(), strict=True
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter
    filtered_rows = filter_by_language_score(docs_df, model).collect()
    assert (4, "one two three four", "row", "lang_pred") in filtered_rows
    assert not {None, "", "12 34 !! ??", "漢字 かな"} & {
        row.text for row in filtered_rows
    }


def test_empty_inputs_and_too_many_languages(spark, model):
    empty_model = fit_language_profiles(
        create_small_dataframe(spark, [], TRAINING_SCHEMA)
    )
    (row,) = identify_languages(documents(spark, [(1, "words")]), empty_model).collect()
    assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert filter_by_language_score(
        documents(spark, [(1, "ü"), (2, "42")]), empty_model
    ).collect() == [(1, "ü")]
    assert identify_languages(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_profiles(
            create_small_dataframe(spark, [("a", "aa"), ("b", "bb")], TRAINING_SCHEMA),
            1,
        )


def test_predictions_match_exhaustive_search_with_exact_counts(spark, model):
    def char_ngrams(word):
        padded = f"   {word} "
        return [
            padded[end - n : end]
            for end in range(4, len(padded) + 1)
            for n in (1, 2, 3, 4)
        ]

    def split_words(text):
        return re.findall(r"\w+", text.lower())

    latin_languages = ["aa", "bb"]
    texts = [
        " ".join(generate_text(seed, 80, lang) for seed in range(20))
        for lang in SYLLABLES
    ]
    counts = [
        Counter(g for word in split_words(text) for g in char_ngrams(word) if g != " ")
        for text in texts
    ]
    totals = np.array([lang_counts.total() for lang_counts in counts])

    def log_odds(ngram):
        freqs = np.array([lang_counts[ngram] for lang_counts in counts]) / totals
        floor = 0.5 / totals.min()
        return np.log(
            (0.95 * freqs + 0.05 * freqs.mean() + floor) / (freqs.mean() + floor)
        )

    mixed_texts = [
        f"{generate_text(n, 1 + n % 7, 'aa')} {generate_text(n, 1 + n % 4, 'bb')}"
        for n in range(200, 228)
    ]
    actual = identify_languages(
        documents(spark, list(enumerate(mixed_texts))), model
    ).collect()
    for text, row in zip(mixed_texts, actual, strict=True):
        scores = [
            sum(map(log_odds, char_ngrams(word))) / 4 for word in split_words(text)
        ]
        best_path = max(
            product(range(2), repeat=len(scores)),
            key=lambda path: sum(map(np.take, scores, path))
            - 16 * np.count_nonzero(np.diff(path)),
        )
        letter_counts = np.bincount(
            best_path, list(map(len, split_words(text))), minlength=2
        )
        assert row.score == letter_counts.max() / letter_counts.sum()
        assert (
            letter_counts[latin_languages.index(row.lang_pred)] == letter_counts.max()
        )
    assert {len(row.spans) for row in actual} == {1, 2}
