import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hourcast.llm import near_duplicates as module
from hourcast.llm.components import connected_components
from hourcast.llm.minhash import MultiIndex
from hourcast.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicates,
    remove_near_duplicates,
)
from hourcast.llm.tasks import BROADCAST_SETTING
from hourcast.workspace import Scratch, create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    lowercase_words,
    get_executed_plan,
    generate_text,
)


def shingles(text):
    words = lowercase_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if components[i] is not components[j] and shingle_sets[i]:
            if 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
                shingle_sets[i] | shingle_sets[j]
            ):
                merged = components[i] | components[j]
                for index in merged:
                    components[index] = merged
    root_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), root_id, row[0] == root_id)
        for row, shingle_set, root_id in zip(rows, shingle_sets, root_ids)
    ]


@given(
    st.sampled_from([MultiIndex(), MultiIndex(9, 3, 0, 1), MultiIndex(4, 8, 2, 2)]),
    st.data(),
)
def test_signatures_within_max_distance_always_share_a_key(index, data):
    positions = data.draw(st.permutations(range(index.length)))[: index.max_distance]
    pair = np.tile(
        np.random.default_rng(0).integers(0, 2**index.bits, index.length, "u2"), (2, 1)
    )
    pair[1, positions] ^= 1
    assert index.distances(*pair) == index.max_distance
    assert len(np.intersect1d(*index.keys(pair)))


def test_false_negative_rate_is_bounded_and_low_recall_config_raises():
    assert (
        MultiIndex().miss_chance(0.75) < 3e-5 and MultiIndex().miss_chance(0.8) < 1e-8
    )
    with pytest.raises(ValueError, match="miss"):
        SimilarityConfig(min_percent=50)


def test_connected_components_resolves_long_chains_and_cycles(spark):
    chain = random.Random(0).sample(range(1, 41), 40)
    edges = [*zip(chain, chain[1:]), (50, 51), (51, 52), (52, 50), (51, 50), (60, 60)]
    with Scratch(spark) as scratch:
        roots_df = connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), scratch
        )
        assert dict(roots_df.collect()) == dict.fromkeys(range(2, 41), 1) | {
            51: 50,
            52: 50,
        }


def test_components_match_brute_force_with_small_blocks_and_no_broadcast(
    spark, configure
):
    configure(BROADCAST_SETTING, 0)
    unique_words = [f"w{n}" for n in range(400)]
    base_text = generate_text(1, 200)
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE two\nthree  four",
        "",
        long_text,
        replace_random_words(long_text, 0, 100),
        base_text,
        base_text.upper(),
    ]
    # The first pair has a Jaccard similarity of exactly 75%; the second is one shingle short.
    texts += [" ".join(unique_words[:size]) for size in (104, 79)]
    texts += [" ".join(unique_words[200 : 200 + size]) for size in (104, 78)]
    # Near-threshold variants that match at most their original, and a chain of sliding windows.
    texts += [replace_random_words(base_text, seed, 4 + seed % 5) for seed in range(40)]
    texts += [
        " ".join(generate_text(3, 300).split()[start : start + 100])
        for start in range(0, 80, 10)
    ]
    texts += [
        f"{generate_text(4, 100)} {generate_text(seed, 14 + seed % 9)}"
        for seed in range(50, 80)
    ]
    rows = [((index * 389) % 1009, text) for index, text in enumerate(texts)]
    rows += [
        rows[3],
        rows[18],
        (None, base_text),
        (None, "only here"),
        (rows[4][0], generate_text(9, 20)),
    ]
    docs_df = documents(spark, rows, "node", "signature", "kept")
    actual = find_near_duplicates(docs_df, block_size=8).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_near_duplicates(rows))


def test_large_near_duplicate_cluster_keeps_one_row(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    base_text = generate_text(1, 150)
    rows = [
        (n + 10, replace_random_words(base_text, n, 1) if n % 4 else base_text)
        for n in range(3000)
    ]
    rows += [
        (1, None),
        (2, None),
        (3, "alone"),
        (3, "alone"),
        (4, replace_random_words(base_text, 0, 12)),
    ]
    deduplicated_df = remove_near_duplicates(documents(spark, rows, "identity", "row"))
    assert get_executed_plan(deduplicated_df).count("hashpartitioning(id_hash") == 2
    actual = deduplicated_df.collect()
    assert sorted(actual) == sorted(
        (*row, "identity", "row") for row in {rows[0], *rows[-5:]}
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    # All pairs have 69% Jaccard similarity, except for three near-duplicates of the previous page.
    template = generate_text(1, 100)
    original_in_tiles = module._ComponentFinder._in_tiles
    leaders = set()
    suffixes = [" ".join(f"p{page}w{n}" for n in range(22)) for page in range(3000)]
    for page in (10, 500, 501):
        suffixes[page] = f"{suffixes[page - 1]} more"

    def spy_in_tiles(finder, members_df, *args):
        leaders.update(members_df.where("leads").select("hub", "node").collect())
        return original_in_tiles(finder, members_df, *args)

    monkeypatch.setattr(module._ComponentFinder, "_in_tiles", spy_in_tiles)
    pages_df = documents(
        spark, [(page, f"{template} {suffix}") for page, suffix in enumerate(suffixes)]
    )
    duplicates_df = (
        find_near_duplicates(pages_df)
        .where("NOT kept")
        .select("doc_id", "component_id")
    )
    assert sorted(duplicates_df.collect()) == [(10, 9), (500, 499), (501, 499)]
    assert max(Counter(hub for hub, _ in leaders).values()) < 300


def test_counts_unique_shingles_across_tasks_and_ranges(spark, monkeypatch):
    monkeypatch.setattr(module, "_SHINGLES_PER_RANGE", 100)
    pages = [
        (node, f"{generate_text(node % 7, 30)} {generate_text(100 + node, node % 9)}")
        for node in range(60)
    ]
    words_by_node = {node: text.encode().lower().split() for node, text in pages}
    shingle_sets = {
        node: set(zip(*(words[offset:] for offset in range(5))))
        for node, words in words_by_node.items()
    }
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )
    expected = Counter(
        node
        for node, shingle_set in shingle_sets.items()
        for shingle in shingle_set
        if doc_freq[shingle] == 1
    )
    texts_df = spark.createDataFrame([*pages, *pages[:9]], "node long, text string")
    counts_df = module._count_unique_shingles(
        texts_df, module.SimilarityConfig(), sum(doc_freq.values())
    )
    assert dict(counts_df.collect()) == expected and 0 < len(expected) < len(pages)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
