"""Ridge regression fits all folds in a single pass over the samples."""

import numpy as np
import pytest

from hourcast import Ridge
from hourcast.models.inputs import Inputs
from hourcast.models.pipelines import SharedPipeline
from tests.compare import local

INPUTS = Inputs((1,), ("x",))


def test_all_folds_fit_in_one_pass_and_match_closed_form_solution(spark):
    samples_df = spark.range(60).selectExpr(
        "0L AS series_id",
        "id AS row_idx",
        "timestamp_ntz'2021-01-01' AS ts",
        "1 + id DIV 40 AS first_fold",
        "if(id % 7 = 0, NULL, 1e6 + sin(id)) AS lag_1_y",
        "if(id % 4 = 0, NULL, double(id)) AS x",
        "id + 5 * sin(id) AS y",
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = samples_df.mapInArrow(count_rows, samples_df.schema)
    models = SharedPipeline.fit(instrumented_df, INPUTS, range(3), Ridge(0.5), None)
    assert rows_read.value == 60 and models[0].pipeline is None
    for fold in (1, 2):
        scored = local(
            models[fold].scored(INPUTS, samples_df.where(f"first_fold <= {fold}")),
            "row_idx",
        )
        x = scored[list(INPUTS.names)]
        x = (x - x.mean()).fillna(0).to_numpy()
        weights = np.linalg.solve(x.T @ x + 0.5 * len(x) * np.eye(2), x.T @ scored.y)
        assert list(scored.prediction) == pytest.approx(
            scored.y.mean() + x @ weights, abs=1e-7
        )
