import random
from hashlib import sha256
from itertools import combinations, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.llm import arrays
from hourcast.llm.periodic_runs import (
    RunThresholds,
    find_runs,
    build_run_report,
    find_runs_in_words,
)
from hourcast.llm.suffix_tree import SuffixTrees
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    words,
)

small_alphabet_sequences = st.lists(
    st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4
)


def brute_force_periodic_runs(tokens, rule=RunThresholds()):
    """Return maximal runs as (start, length, period), keeping the smallest period of each."""
    runs = {}
    for period in range(1, len(tokens) // rule.min_periods + 1):
        mismatches = [
            i for i in range(len(tokens) - period) if tokens[i] != tokens[i + period]
        ]
        for left, right in pairwise([-1, *mismatches, len(tokens) - period]):
            length = right - left - 1 + period
            if length >= max(rule.min_words, rule.min_periods * period):
                runs.setdefault((left + 1, length), period)
    return sorted(
        [(*run, period) for run, period in runs.items()], key=lambda run: run[::2]
    )


def collapsed(tokens, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(tokens) if i not in dropped)


def to_ragged_array(rows):
    return np.array(sum(rows, []), np.int64), arrays.lengths_to_bounds(
        list(map(len, rows))
    )


def fibonacci_word(n_steps):
    previous, current = ["a"], ["a", "b"]
    for _ in range(n_steps):
        previous, current = current, current + previous
    return " ".join(current)


@given(small_alphabet_sequences)
@settings(deadline=None)
def test_suffix_ranks_and_lcp_lengths_match_brute_force(rows):
    symbols, bounds = to_ragged_array([[*row, 3 + i] for i, row in enumerate(rows)])
    trees = SuffixTrees(symbols, bounds)
    for start, end in pairwise(bounds):
        suffixes = {
            offset: symbols[offset:end].tolist() for offset in range(start, end)
        }
        assert sorted(suffixes, key=trees.rank.__getitem__) == sorted(
            suffixes, key=suffixes.get
        )
        pairs = np.array(list(combinations(suffixes, 2)), int).reshape(-1, 2)
        expected = [len(commonprefix([suffixes[a], suffixes[b]])) for a, b in pairs]
        assert trees.common_lengths(*pairs.T).tolist() == expected


@given(small_alphabet_sequences, st.integers(0, 8), st.integers(2, 3))
@settings(deadline=None, max_examples=500)
def test_finds_each_run_exactly_once(rows, min_words, min_periods):
    thresholds, (symbols, bounds) = RunThresholds(
        min_words, min_periods
    ), to_ragged_array(rows)
    expected = [
        (offset + start, length, period)
        for offset, row in zip(bounds, rows)
        for start, length, period in brute_force_periodic_runs(row, thresholds)
    ]
    assert list(zip(*find_runs_in_words(symbols, bounds, thresholds))) == expected


def test_find_runs_matches_brute_force_without_shuffle(spark):
    randint = random.Random(0).randint
    repetitive_texts = [
        "".join(
            f"{generate_text(n + k, randint(1, 12))}\n" * randint(1, 9)
            for k in range(6)
        )
        for n in range(40)
    ]
    nested = ("go " * 25 + "stop ") * 3
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        nested,
        fibonacci_word(12),
        generate_text(0, 300),
    ]
    texts += ["Ha ha " * 12, "ha " * 23]
    rows = [*enumerate(texts), (None, nested), (3, nested), (3, nested)]
    runs_df = find_runs(documents(spark, rows, "runs", "collapsed", "start", "a.b"))
    assert "Exchange" not in get_executed_plan(runs_df)
    for row, (doc_id, text) in zip(runs_df.collect(), rows, strict=True):
        runs = brute_force_periodic_runs(words(text))
        assert (row.doc_id, row.text, row.start, row["a.b"]) == (
            doc_id,
            text,
            "start",
            "a.b",
        )
        assert (row.n_words, row.runs) == (len(words(text)), runs)
        assert row.collapsed == collapsed(words(text), runs)


def test_long_texts_are_searched_without_truncation(spark):
    passage = " ".join(f"w{n}" for n in range(50_000))
    rows = [
        (1, "start " + "on " * 200_000 + "end"),
        (2, f"{passage} " * 3),
        (3, f"{passage} " * 2),
    ]
    actual = find_runs(documents(spark, rows)).collect()
    assert [row.runs for row in actual] == [
        [(1, 200_000, 1)],
        [(0, 150_000, 50_000)],
        [],
    ]
    assert [row.collapsed for row in actual] == [
        "start on end",
        passage,
        f"{passage} {passage}",
    ]


def test_report_selects_earliest_run_when_repeat_counts_tie(spark):
    def hash_texts(*texts):
        return [sha256(text.encode()).hexdigest() for text in texts]

    tied_text = "a b c " * 8 + "a " + "d e " * 13 + "f g h i " * 13
    report = build_run_report(
        documents(spark, [(1, tied_text), (2, None)], "top", "n_runs")
    ).collect()
    assert report == [
        (
            1,
            3,
            25,
            26,
            2,
            13_000,
            *hash_texts("0,25,3\n25,26,2\n51,52,4\n", "a b c d e f g h i"),
        ),
        (2, 0, None, None, None, None, *hash_texts("", "")),
    ]


def test_empty_input_returns_empty_report(spark):
    assert build_run_report(documents(spark, [])).collect() == []


def test_rejects_min_periods_below_two():
    with pytest.raises(ValueError, match="two periods"):
        RunThresholds(min_periods=1)
