import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from hourcast.llm.bit_codes import BinaryCodes, QuantizedQueries, normalize_and_rotate
from hourcast.llm.hard_negatives import BandSearch, MiningConfig, mine_hard_negatives
from hourcast.llm.vectors import HIGHEST, LOWEST
from hourcast.workspace import create_small_dataframe

SCHEMA = (
    "vec_id long, label {}, embedding array<double>, bands string, is_anchor string"
)


def brute_force_hard_negatives(rows, config=MiningConfig()):
    valid_rows = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for anchor in [vec_id for vec_id in valid_rows if vec_id % 5 == 0]:
        anchor_label, anchor_vector = valid_rows[anchor]
        scores = {
            n: sum(map(int.__mul__, anchor_vector, valid_rows[n][1]))
            for n in valid_rows
            if n != anchor
        }
        ranked = sorted(scores, key=lambda n: (-scores[n], n))
        negatives = [n for n in ranked if valid_rows[n][0] != anchor_label]
        for positive in [n for n in ranked if valid_rows[n][0] == anchor_label][
            : config.positives
        ]:
            low, high = (
                p * scores[positive] for p in (config.low_percent, config.high_percent)
            )
            hard_negatives = [n for n in negatives if low <= 100 * scores[n] <= high]
            for rank, negative in enumerate(
                hard_negatives[: config.negatives], start=1
            ):
                results.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(results)


def collect_hard_negatives(spark, rows, label_type="int", **options):
    df = create_small_dataframe(
        spark, [(*row, "x", "y") for row in rows], SCHEMA.format(label_type)
    )
    return sorted(mine_hard_negatives(df, col("vec_id") % 5 == 0, **options).collect())


def make_skewed_rows():
    """Build rows where half share a label, a quarter share a vector, and some are invalid or duplicated."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 12)) * rng.uniform(0.1, 3, (400, 1))
    vectors[::4] = vectors[0]
    labels = np.where(rng.random(400) < 0.5, 0, rng.integers(1, 6, 400))
    rows = list(zip(range(400), labels.tolist(), vectors.tolist()))
    edge_cases = [
        (400, None, [1.0]),
        (405, 1, None),
        (410, 1, [None]),
        (None, 1, [9.0]),
    ]
    edge_cases += [
        (415, 1, [math.nan]),
        (416, 0, [math.inf]),
        (420, 1, []),
        (425, 99, [1.0]),
    ]
    return [*rows, *edge_cases, *rows[:3], (430, 50, [1.0] * 13), (431, 50, [-1.0])]


@pytest.mark.parametrize("width", [1, 2, 64, 100, 768])
def test_dot_products_are_within_estimated_bounds(width):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-99, 100, (150, width)) * rng.integers(0, 10**4, (150, 1))
    rotation, _ = normalize_and_rotate(np.eye(width))
    np.testing.assert_allclose(rotation @ rotation.T, np.eye(width), atol=1e-12)
    code_aligned = np.rint(
        1e6 * rng.choice([-1, 1], (20, rotation.shape[1])) @ rotation.T
    )
    vectors = np.vstack(
        [vectors, -vectors[:20], 0 * vectors[:1], np.eye(width)[:20], code_aligned]
    ).astype(int)
    lower, upper = QuantizedQueries(vectors).intervals(BinaryCodes.of(vectors))
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()


def test_bounds_prune_most_pairs_of_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 100, (100, 64))
    vectors = (
        centroids[np.arange(20_000) % 100] + rng.normal(0, 10, (20_000, 64))
    ).astype(int)
    anchors = vectors[:100]
    codes = BinaryCodes.of(vectors)
    search = BandSearch(
        anchors, np.arange(100), np.full(100, LOWEST), np.full(100, HIGHEST), 3
    )
    for start in range(0, len(vectors), 100):
        batch = slice(start, start + 100)
        search.offer(
            start, vectors[batch], codes.take(batch), np.ones((100, 100), bool)
        )
    assert (
        search.row == np.argsort(-anchors @ vectors.T, kind="stable")[:, :3].ravel()
    ).all()
    assert search.n_scored < 0.05 * len(anchors) * len(vectors)


@pytest.mark.parametrize("tile_rows", [30, 10_000])
def test_mining_matches_brute_force_for_any_tile_size(spark, tile_rows):
    expected = brute_force_hard_negatives(make_skewed_rows())
    assert (
        len(expected) > 1000
        and collect_hard_negatives(spark, make_skewed_rows(), tile_rows=tile_rows)
        == expected
    )


def test_score_band_is_inclusive_and_string_labels_are_supported(spark):
    scores = {1: 49, 2: 50, 3: 95, 4: 96, 6: 95}
    rows = [(0, "cat", [1 / 256]), (9, "cat", [100 / 256])]
    rows += [(vec_id, "dog", [score / 256]) for vec_id, score in scores.items()]
    actual = collect_hard_negatives(
        spark, rows, "string", mining=MiningConfig(negatives=9)
    )
    assert actual == [
        (0, 9, 1, 3, 100, 95),
        (0, 9, 2, 6, 100, 95),
        (0, 9, 3, 2, 100, 50),
    ]


def test_scores_near_int64_limit_are_exact_and_overflow_raises(spark):
    rows = [(n, n % 2, [1.1e7 - 2e6 * (n % 2), n / 256]) for n in range(1, 12)]
    assert collect_hard_negatives(spark, rows) == brute_force_hard_negatives(rows) != []
    with pytest.raises(Exception, match="overflows 64 bits"):
        collect_hard_negatives(spark, [(0, 1, [1e8]), (1, 1, [1e8])])


@pytest.mark.parametrize("rows", [[], [(1, 1, [1.0])], [(0, 1, [1.0]), (5, 1, [1.0])]])
def test_returns_no_rows_without_anchors_or_negatives(spark, rows):
    assert collect_hard_negatives(spark, rows) == []
