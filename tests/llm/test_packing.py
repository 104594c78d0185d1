import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourcast.llm import bins, packing
from hourcast.llm.tokenizer import Encoder, read_definition, resolve_tokenizer_path
from hourcast.workspace import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

EDGE_CASE_CHARS = "aAjJiIkKsStT'1.,<=|> \t\n\x1c\x85\u00a0\u0301\u0307\u030c\u0338\u212aéΣ\u1100\u1161"


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return Encoder(read_definition(resolve_tokenizer_path(request.param)))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS[1:]) | st.text(EDGE_CASE_CHARS) | st.text(),
        min_size=1,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


@pytest.mark.parametrize(
    "lengths, capacity",
    [
        ([3, 3, 2, 2, 2, 2], 7),
        ([5, 4, 4, 3, 2, 2], 10),
        ([51, 27, 26, 23, 23] * 6, 100),
    ],
)
def test_local_search_uses_fewer_bins_than_best_fit(lengths, capacity):
    greedy = bins.best_fit_decreasing(lengths, capacity)
    assert len(bins.improve_packing(greedy, lengths, capacity)) < len(greedy)


def test_local_search_swaps_two_items_for_one():
    lengths = [60, 39, 20, 20, 58]
    improved = bins.improve_packing([[0, 1], [2, 3, 4], []], lengths, 100)
    assert sorted(map(sorted, improved)) == [[0, 2, 3], [1, 4]]


@given(st.lists(st.integers(0, 50), max_size=60))
def test_local_search_preserves_items_and_never_worsens_packing(lengths):
    greedy = bins.best_fit_decreasing(lengths, 50)
    improved = bins.improve_packing(greedy, lengths, 50)
    before, after = (
        [sum(lengths[i] for i in items) for items in solution]
        for solution in (greedy, improved)
    )
    assert (
        sorted(sum(improved, [])) == list(range(len(lengths)))
        and max(after, default=0) <= 50
    )
    assert len(after) <= len(before) and np.dot(after, after) >= np.dot(before, before)


def get_sequence_fill_levels(packed_rows, capacity):
    fill_levels = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == fill_levels[row.sequence_id]
        fill_levels[row.sequence_id] += row.length or 0
    assert max(fill_levels.values()) <= capacity
    return fill_levels


def test_packed_sequences_preserve_all_tokens(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, rows, "piece", "offset"), path, 64, end_id=1
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    packed_rows = packed_df.collect()
    fill_levels = get_sequence_fill_levels(packed_rows, 64)
    assert len(fill_levels) <= -(-sum(fill_levels.values()) // 64) + 1

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    sequences = {
        row.sequence_id: row.ids for row in packing.build_sequences(packed_df).collect()
    }
    assert expected == Counter(
        (row.doc_id, row.piece, row.start)
        + tuple(
            np.frombuffer(sequences[row.sequence_id], "<u4", row.length, 4 * row.offset)
        )
        for row in packed_rows
    )


def test_grouped_packing_has_low_overhead_and_splits_hot_key(spark):
    rng = random.Random(0)
    rows = [(7 if n % 3 == 0 else n, 0, rng.randint(1, 60), "x") for n in range(6000)]
    schema = "doc_id long, piece int, length long, sequence_id string"
    pieces_df = create_small_dataframe(spark, [*rows, (1, 1, None, "x")], schema)
    packed_rows = packing.pack_pieces(pieces_df, 100, pieces_per_group=500).collect()
    fill_levels = get_sequence_fill_levels(packed_rows, 100)
    group_sizes = Counter(row.sequence_id >> 32 for row in packed_rows)
    assert len(packed_rows) == 6001 and max(group_sizes.values()) < 1000
    assert len(fill_levels) <= sum(fill_levels.values()) / 100 + len(group_sizes) + 1


def test_empty_input_returns_no_pieces(spark):
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 64, 1
    )
    assert packing.pack_pieces(pieces_df, 64).collect() == []


def test_packing_is_almost_always_optimal_on_small_inputs():
    def brute_force_min_bins(remaining, loads):
        if not remaining:
            return len(loads)
        options = [[*loads, remaining[0]]]
        options += [
            [*loads[:n], load + remaining[0], *loads[n + 1 :]]
            for n, load in enumerate(loads)
        ]
        return min(
            brute_force_min_bins(remaining[1:], option)
            for option in options
            if max(option) <= 100
        )

    rng, gap_counts = random.Random(0), Counter()
    for _ in range(300):
        lengths = [rng.randint(15, 60) for _ in range(8)]
        solution = bins.improve_packing(
            bins.best_fit_decreasing(lengths, 100), lengths, 100
        )
        gap_counts[len(solution) - brute_force_min_bins(lengths, [])] += 1
    assert set(gap_counts) <= {0, 1} and gap_counts[0] >= 294
