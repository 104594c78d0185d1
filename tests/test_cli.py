import pandas as pd
import pytest

from hourcast.cli import main
from tests import markets
from tests.compare import get_current_folders, published


def test_runs_job_by_name(spark, odd_dir, tmp_path):
    main(["run", "load_gas_prices", "--data", odd_dir, "--out", str(tmp_path)], spark)
    result = pd.read_parquet(tmp_path / "results/load_gas_prices")
    assert len(result) == len(pd.read_parquet(tmp_path / "gas_prices")) > 0


def test_forecast_applies_cli_options(spark, odd_dir, tmp_path):
    options = "--horizon 6 --lags 24 48 --trees 2 --folds 2 --history-end 2021-01-31"
    feature_options = "--with consumption --without holidays splines"
    main(
        f"forecast --data {odd_dir} --out {tmp_path} {options} {feature_options}".split(),
        spark,
    )
    forecast = published(tmp_path, "forecast").query("series_id == 1")
    assert sorted(forecast.ts) == list(pd.date_range("2021-02-01", periods=6, freq="h"))
    assert list(forecast.filter(like="fold")) == ["pred_fold_0", "pred_fold_1"]
    assert (tmp_path / "quarantine/consumption_replies").exists()


def test_forecast_reads_stored_history_and_csv_files(spark, tmp_path):
    # Synthetic files with the same headers as the real exports.
    days = pd.date_range("2021-01-01", periods=12)
    hours = pd.date_range("2021-01-01", periods=240, freq="h", unit="us")
    history = pd.DataFrame({"series_id": 1, "ts": hours, "y": 100.0 + hours.hour})
    history.to_parquet(tmp_path / "history")
    pd.DataFrame({"Date": days.strftime("%m/%d/%Y"), "Price": 7.5}).to_csv(
        tmp_path / "fx"
    )
    yes_no_flags = dict.fromkeys(
        ["WEEKEND_FLAG", "RAMADAN_FLAG", "PUBLIC_HOLIDAY_FLAG"], "N"
    )
    codes = {"RELIGIOUS_DAY_FLAG_SK": 100, "NATIONAL_DAY_FLAG_SK": 200}
    pd.DataFrame({"CALENDAR_DATE": days, **yes_no_flags, **codes}).to_csv(
        tmp_path / "calendar"
    )

    dir_options = f"--data {markets.write(tmp_path / 'empty', {})} --out {tmp_path}"
    csv_options = f"--fx-csv {tmp_path}/fx --calendar-csv {tmp_path}/calendar"
    options = f"--history {tmp_path}/history --lags 24 --trees 200"
    main(f"forecast {dir_options} {csv_options} {options}".split(), spark)
    forecast = published(tmp_path, "forecast")
    assert len(forecast) == 24
    assert (forecast.prediction - 100 - forecast.ts.dt.hour).abs().max() < 2


def test_forecast_selects_estimator_by_name(spark, odd_dir, tmp_path, capsys):
    options = (
        '--folds 1 --estimator linear --estimator-options {"penalty":7} --keep-models'
    )
    main(f"forecast --data {odd_dir} --out {tmp_path} {options}".split(), spark)
    assert "too_short" in capsys.readouterr().out
    (models_dir,) = get_current_folders(tmp_path)["models"]
    assert '"penalty": "7.0"' in (models_dir / "fold-0/manifest.json").read_text()


def test_rejects_conflicting_options_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main("forecast --data in --out out --horizon 120 --with generation".split())
    assert "known only 24 hours ahead" in capsys.readouterr().err
