import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.llm import suffix_array
from hourcast.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    get_executed_plan,
    generate_text,
)

BYTE_FRAGMENTS = [b"\0", b"a", b"\xff", b"ab" * 30, b"\0" * 70]


def brute_force_repeats(rows, length):
    """Return the removed spans and remaining bytes per document ID by tracking every seen window."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            duplicate_mask[start : start + length] |= window in seen
            seen.add(window)
        span_bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id] = list(zip(span_bounds[::2], span_bounds[1::2])), kept_bytes
    return results


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1, max_size=30),
    st.integers(1, 200),
)
def test_suffixes_are_sorted_and_lcp_array_is_exact(fragments, min_depth):
    text = b"".join(fragments)
    data = np.frombuffer(text, np.uint8)
    suffixes = suffix_array.sort_suffixes(data, min_depth)
    prefixes = [text[offset : offset + suffixes.depth] for offset in suffixes.order]
    assert suffixes.depth >= min_depth and sorted(suffixes.order) == list(
        range(len(text))
    )
    assert prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert suffix_array.compute_lcp_array(data, suffixes).tolist() == expected


def test_merge_keeps_window_from_earliest_run_per_group():
    runs = [(0, 0, b"ac"), (0, 1, b"bc"), (0, 2, b"abd"), (1, 0, b"a"), (1, 1, b"\0a")]
    rows = np.array([(group, run, byte) for group, run, text in runs for byte in text])
    retained_indices = suffix_array.merge_sorted_runs(
        rows[:, 2:].astype(np.uint8), rows[:, 0], rows[:, 1]
    )
    assert retained_indices.tolist() == [0, 2, 1, 6, 8, 7]


def corpus():
    passage = generate_text(1, 60)
    boilerplate = generate_text(2, 9)[:60]
    long_text = generate_text(3, 9000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 40),
        "a" * 5000,
        "ab" * 300,
        "я" * 51,
        "\0" * 150,
    ]
    texts += [
        passage[:99],
        passage[:100],
        passage[:101],
        passage[50:120],
        passage[120:190],
    ]
    texts += [
        f"{generate_text(seed, seed % 30)} {passage} {generate_text(-seed, 5)}"
        for seed in range(10, 90)
    ]
    texts += [
        f"{generate_text(seed, 20)} {boilerplate} {generate_text(seed % 7, 20)}"
        for seed in range(100, 500)
    ]
    rows = [((i * 7919) % 1009 - 20, text) for i, text in enumerate(texts)]
    return [*rows, rows[20], rows[40], (None, passage + " and more")]


@pytest.mark.parametrize(
    "length, tuning",
    [
        (100, {}),
        (100, {"shard_bytes": 150, "slices_per_key": 16}),
        (9, {"shard_bytes": 3000}),
        (300, {"shard_bytes": 5000}),
    ],
)
def test_removal_matches_brute_force_for_any_sharding(spark, length, tuning):
    rows = corpus()
    docs_df = documents(spark, rows, "bundle", "row", "n_removed")
    actual = find_repeats(docs_df, length, **tuning).collect()
    expected = brute_force_repeats(rows, length)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        assert (row.removed, row.kept_bytes) == expected[row.doc_id]
        assert row.n_bytes - row.n_removed == len(row.kept_bytes)
        assert (row.bundle, row.row) == ("bundle", "row")


def test_texts_are_shuffled_once(spark, sample_dir):
    repeats_df = find_repeats(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    repeats_df.collect()
    assert get_executed_plan(repeats_df).split("Initial Plan")[0].count("FileScan") == 1


def test_removal_preserves_valid_utf8_and_keeps_one_copy_for_duplicate_ids(spark):
    passage = generate_text(1, 40)
    other_passage = generate_text(2, 40)
    # The two accented letters share their first UTF-8 byte, so the repeat ends mid-character.
    rows = [(1, passage + "é"), (2, f"new{passage}è end"), (3, passage), (4, None)]
    rows += [(5, f"<{other_passage}>"), (5, f"[{other_passage}]")]
    deduplicated_df = remove_repeats(documents(spark, rows, "n_bytes", "others"))
    assert deduplicated_df.columns == ["doc_id", "text", "n_bytes", "others"]
    texts = sorted((row.doc_id, row.text) for row in deduplicated_df.collect())
    assert texts[:3] == [(1, passage + "é"), (2, "new end"), (4, "")]
    assert sorted(len(text) for _, text in texts[3:]) == [2, len(other_passage) + 2]


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_merge_keeps_single_run_after_empty_run():
    windows = np.array([[1], [2]], np.uint8)
    retained_indices = suffix_array.merge_sorted_runs(
        windows, np.zeros(2, int), np.ones(2, int)
    )
    assert retained_indices.tolist() == [0, 1]
