import math

import numpy as np
import pytest

from hourcast.llm.nearest import VoronoiJoin, quantize_embeddings, top_k
from hourcast.workspace import create_small_dataframe

SCHEMA = "vec_id long, vector array<long>, cell string"


def brute_force_knn(queries, data, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), id_)
            for id_, vector in data
            if id_ != query_id
        ]
        neighbors = enumerate(sorted(scores)[:k], start=1)
        results += [(query_id, rank, id_, -score) for rank, (score, id_) in neighbors]
    return sorted(results)


def table(spark, rows):
    return create_small_dataframe(spark, [(*row, "clash") for row in rows], SCHEMA)


def make_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = 1000 * np.eye(8, dtype=int)[rng.integers(8, size=800)]
    return list(enumerate((centroids + rng.integers(-5, 6, centroids.shape)).tolist()))


def make_edge_case_vectors():
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-3, 4, (600, 3)) * rng.integers(1, 40, (600, 1))).tolist()
    return list(
        enumerate([[0, 0, 0], *vectors, *[[90, 90, 90]] * 300, [], [120], [1, 2, 3, 4]])
    )


def make_large_magnitude_vectors():
    return list(enumerate([[2**30, n] for n in range(30)]))


@pytest.mark.parametrize(
    "rows",
    [
        make_clustered_vectors(),
        make_edge_case_vectors(),
        make_large_magnitude_vectors(),
        [(0, [1]), (5, [-1])],
    ],
)
def test_top_k_matches_brute_force(spark, rows):
    actual = top_k(
        table(spark, rows[::7]), table(spark, rows), k=5, tile_rows=50
    ).collect()
    assert sorted(actual) == brute_force_knn(rows[::7], rows, 5)


def test_vectors_are_not_replicated_to_distant_clusters(spark):
    rows = make_clustered_vectors()
    assert (
        VoronoiJoin(table(spark, rows[::7]), table(spark, rows), 5, 1000).data.count()
        <= 800
    )


def test_search_prunes_most_pairs_with_many_clusters(spark):
    rng = np.random.default_rng(2)
    centroids = rng.integers(-100, 100, (100, 64))[rng.integers(100, size=20_000)]
    matrix = centroids + rng.integers(-3, 4, centroids.shape)
    rows = list(enumerate(matrix.tolist()))
    candidates_df = VoronoiJoin(
        table(spark, rows[::50]), table(spark, rows), 5, 8192
    ).tile_winners()
    actual = candidates_df.toPandas().sort_values(
        ["query_id", "score", "vec_id"], ascending=[1, 0, 1]
    )
    assert actual.n_scored.sum() < 0.05 * 400 * 20_000
    scores = matrix[::50].astype(float) @ matrix.T
    scores[np.arange(400), 50 * np.arange(400)] = -np.inf
    expected = np.argsort(-scores, kind="stable")[:, :5].ravel()
    assert list(actual.groupby("query_id").head(5).vec_id) == list(expected)


def test_large_magnitude_vectors_are_supported_unless_score_overflows(spark):
    def search(*embeddings):
        df = create_small_dataframe(
            spark, list(enumerate(embeddings)), "vec_id int, embedding array<float>"
        )
        return sorted(
            top_k(
                quantize_embeddings(df).where("vec_id = 0"), quantize_embeddings(df)
            ).collect()
        )

    assert search([1, 0], [1e7, 0], [0.5, 0.5]) == [
        (0, 1, 1, 655_360_000_000),
        (0, 2, 2, 32_768),
    ]
    assert search([2.0**40, 1], [0, 2.0**40], [-1, 0]) == [
        (0, 1, 1, 2**56),
        (0, 2, 2, -(2**56)),
    ]
    for magnitude in (2.0**40, 1e30):
        with pytest.raises(Exception, match="overflows 64 bits"):
            search([2.0**40], [magnitude])


def test_quantization_drops_invalid_and_duplicate_rows(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None, 1.0]),
        (None, [1.0]),
    ]
    rows += [(4, [math.nan]), (5, [-math.inf]), (6, [1e7]), (7, [])]
    vectors_df = quantize_embeddings(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<float>")
    )
    assert sorted(vectors_df.collect()) == [(1, [128, -1]), (6, [256 * 10**7]), (7, [])]


def test_empty_input_or_single_vector_returns_no_neighbors(spark):
    single_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert [
        top_k(*inputs).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]
