import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from hourcast.llm import queries
from hourcast.llm.sharding import assign_shards, build_shard_manifest
from hourcast.workspace import Scratch, create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, get_executed_plan


def validate_and_get_shards(rows, n_shards):
    """Assert that shards are balanced and slots are contiguous, then return each document's shard."""
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    counts = list(map(len, slots))
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.shard for row in rows}


def run_shard_assignment(spark, doc_ids, edges, n_shards, passes=12, partitions=1):
    docs_df = documents(spark, [(doc_id, None) for doc_id in doc_ids], "shard", "salt")
    edges = create_small_dataframe(spark, edges, "shard long, doc_id long").repartition(
        partitions
    )
    assignments_df = assign_shards(
        docs_df.repartition(partitions), edges, n_shards, passes
    )
    return validate_and_get_shards(assignments_df.collect(), n_shards)


def cut(edges, shards):
    return sum(shards[a] != shards[b] for a, b in edges)


def test_two_clique_cut_matches_minimum_bisection(spark):
    edges = [*combinations(range(5), 2), *combinations(range(5, 10), 2), (4, 5)]
    bisections = [
        {n: n in half for n in range(12)} for half in combinations(range(12), 6)
    ]
    assert cut(edges, run_shard_assignment(spark, range(12), edges, 2)) == min(
        cut(edges, b) for b in bisections
    )


def test_full_shards_swap_documents_and_more_passes_reduce_edge_cut(spark):
    rng = random.Random(0)
    pairs = combinations(range(120), 2)
    edges = [
        (a, b) for a, b in pairs if rng.random() < (0.5 if a % 4 == b % 4 else 0.004)
    ]
    cuts = [
        cut(edges, run_shard_assignment(spark, range(120), edges, 4, passes))
        for passes in (0, 1, 12)
    ]
    assert cuts[0] > cuts[1] > cuts[2] and cuts[2] < cuts[0] / 2


def test_assignment_is_unaffected_by_invalid_edges_and_partitioning(spark):
    edges = [(n, n + 20) for n in range(10)]
    invalid_edges = [
        (None, 1),
        (None, None),
        (2, 2),
        (3, 999),
        (-5, 4),
        (20, 0),
        (0, 20),
    ]
    baseline = run_shard_assignment(spark, [None, *range(60)], edges, 3)
    assert cut(edges, baseline) == 0
    assert (
        run_shard_assignment(
            spark, [*range(60), None, None, 7], invalid_edges + edges, 3, partitions=5
        )
        == baseline
    )


def test_duplicates_are_colocated_and_oversized_group_spans_few_shards(
    spark, monkeypatch
):
    original_keep, plans = Scratch.keep, []
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda self, df: plans.append(get_executed_plan(df)) or original_keep(self, df),
    )
    texts = [*EDGE_CASE_TEXTS, *["long " * 400_000] * 2, *["common"] * 200]
    texts += [f"copy {n % 20}" for n in range(70)] + [f"single {n}" for n in range(320)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    manifest = build_shard_manifest(
        documents(spark, rows, "size", "digest", "id"), 8
    ).collect()
    shards = validate_and_get_shards(manifest, 8)

    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in manifest} == expected
    shard_counts_by_text = defaultdict(Counter)
    for doc_id, text in encoded_texts.items():
        shard_counts_by_text[text][shards[doc_id]] += 1
    assert (
        sum(count for _, count in shard_counts_by_text.pop(b"common").most_common(3))
        > 150
    )
    assert {len(shard_counts) for shard_counts in shard_counts_by_text.values()} == {1}
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "Arrow", "Cartesian")
    )


@pytest.mark.parametrize("n_docs, n_shards", [(0, 3), (2, 5), (3, 1)])
def test_manifest_handles_empty_and_small_inputs(spark, n_docs, n_shards):
    docs_df = documents(spark, [(n, "same") for n in range(n_docs)])
    assert (
        len(
            validate_and_get_shards(
                build_shard_manifest(docs_df, n_shards).collect(), n_shards
            )
        )
        == n_docs
    )


def test_sample_corpus_duplicates_are_colocated(spark, sample_dir):
    rows = queries.document_shards(spark, sample_dir).collect()
    assert {(row.law, row.grown_shard) for row in rows} == {("rows", None)}
    shards = validate_and_get_shards(rows, 24)
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    assert len({(doc.text, shards[doc.doc_id]) for doc in docs}) == len(
        {doc.text for doc in docs}
    )
