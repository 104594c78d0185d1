"""Model studies are consistent with their stored backtests, and training reduces model error."""

import numpy as np
import pandas as pd
import pytest

from hourcast.config import TRIAL_SETTINGS
from hourcast.plans.forecasts import skill
from tests.compare import local, run_named_statement

FIVE_TREE_CONFIG = TRIAL_SETTINGS.with_boosting(trees=5)


def read_backtests_with_errors(path):
    backtests_pdf = pd.read_parquet(path)
    abs_error = (backtests_pdf.y - backtests_pdf.prediction).abs()
    return backtests_pdf.assign(
        miss=abs_error, relative=abs_error / backtests_pdf.y.abs().clip(lower=2.0**-52)
    )


@pytest.fixture(scope="module")
def error_of_the_mean(odd_dir):
    """Return the validation MAE of a baseline that predicts each series' mean."""
    train_pdf = run_named_statement("frame_rows", odd_dir).query(
        "split == 'train' and n > 1096"
    )
    abs_error = (train_pdf.y - train_pdf.groupby("series_id").y.transform("mean")).abs()
    return abs_error[train_pdf.row_idx >= train_pdf.n - 72].mean()


def test_each_fold_model_has_training_curve_for_its_own_samples(
    spark, odd_dir, tmp_path
):
    model_keys = ["series_id", "fold"]
    curves_pdf = local(
        skill.fold_training_curves(spark, odd_dir, tmp_path, FIVE_TREE_CONFIG),
        *model_keys,
        "iter"
    )
    train_pdf = run_named_statement("expanding_folds", odd_dir).query(
        "fold_role == 'train'"
    )
    labels = (
        train_pdf.merge(run_named_statement("lagged_design_matrix", odd_dir))
        .groupby(model_keys)
        .y
    )
    by_model = curves_pdf.groupby(model_keys)
    assert by_model.n_samples.first().to_dict() == labels.count().to_dict()
    assert set(by_model.iter.agg(tuple)) == {(0, 1, 2, 3, 4)}
    assert (by_model.rmse.last() <= labels.std() / 2 + 1e-9).all()
    assert (by_model.rmse.diff().dropna() < 1e-9).all()
    assert (by_model.fold_mape.nunique() == 1).all()
    logs = [
        pd.read_csv(log_path, sep="\t")
        for log_path in tmp_path.glob("fold_training_curves/*.csv")
    ]
    assert pd.concat(logs).shape == curves_pdf.shape
