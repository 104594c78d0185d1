"""Check corpus job digest columns against Python references on sample and edge-case texts."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from hourcast.llm import queries
from hourcast.llm.byte_bpe import read_ranks
from hourcast.llm.tokenizer import resolve_tokenizer_path
from hourcast.llm.word_split import SPLIT_PATTERN
from tests.llm import test_packing, test_quality, test_repeats
from tests.llm.corpora import lowercase_words, word_ids, write_edge_case_corpus


@pytest.fixture(scope="module")
def corpus(sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return str(corpus_dir), write_edge_case_corpus(sample_dir, corpus_dir)


@pytest.fixture
def texts(corpus):
    return corpus[1]


@pytest.fixture
def run(spark, corpus):
    return lambda job: sorted(job(spark, corpus[0]).collect())


def test_repeated_passages_match_brute_force(run, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, (spans, deduplicated) in test_repeats.brute_force_repeats(
            texts.items(), 100
        ).items()
        for size in [len(texts[doc_id].encode())]
    ]
    assert run(queries.repeated_passages) == expected


def test_packing_is_within_one_sequence_of_lower_bound(run, texts):
    actual = run(queries.packed_documents)
    expected = []
    for doc_id, ids in word_ids(texts).items():
        for start in range(0, len(ids) + 1, 4096):
            piece = np.array([*ids, 1][start : start + 4096], "<u4")
            expected.append(
                (doc_id, start // 4096, start, len(piece), zlib.crc32(piece))
            )
    assert [row[:5] for row in actual] == expected
    fill_levels = test_packing.get_sequence_fill_levels(actual, 4096)
    assert len(fill_levels) <= -(-sum(fill_levels.values()) // 4096) + 1


def test_base_scores_match_unigram_reference(run, texts):
    tokens = {
        doc_id: [*lowercase_words(text), " end"] for doc_id, text in texts.items()
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token for doc_id in texts if not held_out[doc_id] for token in tokens[doc_id]
    )
    total = counts.total()
    for row, doc_id in zip(run(queries.language_model_scores), texts, strict=True):
        token_counts = np.array([counts[token] for token in tokens[doc_id]])
        assert row[:5] == (
            doc_id,
            held_out[doc_id],
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        expected_score = np.log10((token_counts + 1) / (total + len(counts) + 1)).sum()
        assert row.base_score == pytest.approx(expected_score, rel=1e-10)


def test_bpe_round_trip_matches_tiktoken(run, texts):
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row, (doc_id, text) in zip(
        run(queries.byte_pair_round_trip), texts.items(), strict=True
    ):
        ids = reference.encode_ordinary(text)
        digests = [
            sha256(data.encode()).hexdigest()
            for data in (" ".join(map(str, ids)), text)
        ]
        assert row == (doc_id, len(ids), *digests)


def test_base_quality_rules_match_reference(run, texts):
    expected = [
        (doc_id, *test_quality.base_rules(text)) for doc_id, text in texts.items()
    ]
    assert [row[:7] for row in run(queries.quality_verdicts)] == expected
