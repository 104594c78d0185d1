"""The linear model's moments are accumulated as samples are read, without sorting."""

import numpy as np

from hourcast.operators.moments import compute_imputed_covariances


def test_interleaved_folds_are_aggregated_without_sorting_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    df = spark.range(200, numPartitions=2).selectExpr(
        "id % 3 AS part", "sin(id) a", "id / 7 b"
    )
    monkeypatch.setattr(type(df), "sortWithinPartitions", None)
    ids = np.arange(200)
    for fold, moments in enumerate(
        compute_imputed_covariances(df, ["a", "b"], "part", [0, 1, 2])
    ):
        values = np.array([np.sin(ids), ids / 7])[:, ids % 3 <= fold]
        np.testing.assert_allclose(moments[0], values.mean(axis=1))
        np.testing.assert_allclose(moments[1], np.cov(values, bias=True))
