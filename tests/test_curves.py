"""Tests that per-iteration errors match MLlib and are computed in one pass over the samples."""

from dataclasses import replace

import numpy as np
from pyspark.ml.functions import array_to_vector

from hourcast.models.shared import SharedModel
from tests.samples import INPUTS, BOOSTING, make_observations


def test_staged_mape_and_rmse_are_computed_in_one_pass(spark):
    samples_df = make_observations(spark)
    rows_read = spark.sparkContext.accumulator(0)
    model = SharedModel.fit_one(samples_df, INPUTS, replace(BOOSTING, depth=4))

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    errors = model.staged_errors(
        samples_df.mapInArrow(count_rows, samples_df.schema), INPUTS
    )
    assert rows_read.value == samples_df.count()
    labelled_df = INPUTS.labelled(samples_df).withColumn(
        "features", array_to_vector("features")
    )
    rmse = np.sqrt(model.trees.evaluateEachIteration(labelled_df, "squared"))
    np.testing.assert_allclose([metrics[1] for metrics in errors], rmse, rtol=1e-9)
    mape_df = model.trees.transform(labelled_df).selectExpr(
        "avg(abs(y - prediction) / greatest(abs(y), 1))"
    )
    np.testing.assert_allclose(errors[-1][0], mape_df.first()[0], rtol=1e-9)
