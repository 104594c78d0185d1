"""Streaming jobs converge to the batch result despite out-of-order data or a failed micro-batch."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from hourcast import Market
from hourcast.config import TRIAL_SETTINGS
from hourcast.sources.files import read_stream
from hourcast.sources.tables import BUCKETS_SETTING, Table
from hourcast.streaming import covariates, forecasts
from tests import markets
from tests.compare import local
from tests.markets import at, text


def ingest_batch(job, file_id, **tables):
    """Write one Parquet file per feed and run the job until all available data is processed."""
    for feed, arrow_table in tables.items():
        Path(job.out, feed).mkdir(exist_ok=True)
        pq.write_table(arrow_table, Path(job.out, feed, f"{file_id}.parquet"))
    streams = [read_stream(job.spark, feed, f"{job.out}/{feed}") for feed in job.feeds]
    job.start(*streams).awaitTermination()


def ingest_ticks(job, file_id, ticks):
    ingest_batch(job, file_id, price_ticks=markets.to_arrow_table("price_ticks", ticks))


@pytest.fixture
def table_traffic(monkeypatch):
    """Return a function that starts recording buckets read and the table name of every write."""
    original_scan = Table._scan
    original_writer = Table._writer
    io_log = SimpleNamespace(read=set(), written=[])

    def scan_spy(self, partition_filter):
        df = original_scan(self, partition_filter)
        buckets = [Path(file).parent.name for file in df.inputFiles()]
        io_log.read.update((Path(self.path).name, bucket) for bucket in buckets)
        return df

    def writer_spy(self, df):
        io_log.written.append(Path(self.path).name)
        return original_writer(self, df)

    def start_recording():
        monkeypatch.setattr(Table, "_scan", scan_spy)
        monkeypatch.setattr(Table, "_writer", writer_spy)
        return io_log

    return start_recording


def process_micro_batch(job, batch_id, rows):
    (feed,) = job.feeds
    job.on_batch(
        job.events(job.spark.createDataFrame(markets.to_arrow_table(feed, rows))),
        batch_id,
    )


@pytest.mark.parametrize(
    "kind",
    [forecasts.ModelRetraining, covariates.WeatherWide],
)
def test_small_batch_reads_one_bucket_and_writes_once_per_table(
    spark, tmp_path, configure, table_traffic, kind
):
    configure(BUCKETS_SETTING, 4)
    cities = [(zone, 1, "Köy", float(zone), 29.0) for zone in range(12)]
    job = kind(
        Market(spark, markets.write(tmp_path, {"zone_cities": cities})),
        tmp_path / "out",
    )

    def make_row(key, hour):
        if kind is covariates.WeatherWide:
            return hour, float(key), 29.0, at(hour), 5.0, None, at(hour)
        return hour, key, text(hour), 5.0, at(hour)

    process_micro_batch(
        job, 0, [make_row(key, hour) for key in range(12) for hour in range(0, 400, 2)]
    )
    data_file_glob = "out/*/_versions/*/*=*/*=*/part-*"
    files_before = set(tmp_path.glob(data_file_glob))
    io_log = table_traffic()
    process_micro_batch(job, 1, [make_row(7, 301), make_row(7, 325)])
    tables_read = [table for table, _ in io_log.read]
    assert tables_read and len(tables_read) == len(set(tables_read))
    tables_with_new_files = [
        file.parents[4].name
        for file in set(tmp_path.glob(data_file_glob)) - files_before
    ]
    assert (
        sorted(tables_with_new_files)
        == sorted(io_log.written)
        == sorted(set(io_log.written))
    )


def test_each_series_keeps_champion_models_until_outperformed(spark, tmp_path):
    def make_ramp_ticks(series_id, start_day, end_day):
        """Build hourly ticks with a daily price ramp and a level shift of 50 on day 20."""
        hours = range(24 * start_day, 24 * end_day)
        return markets.make_ticks(
            series_id, {h: 100.0 + h % 24 + h // 480 * 50 for h in hours}
        )

    def run_retraining_batch(batch_id, settings, ticks):
        job = forecasts.ModelRetraining(
            Market(spark, data_dir), tmp_path / "out", settings
        )
        process_micro_batch(job, batch_id, ticks)
        issued_pdf = local(job.issued.read([batch_id]), "series_id", "step")
        return issued_pdf.groupby("series_id").first()

    data_dir = markets.write(tmp_path, {})
    base_settings = replace(TRIAL_SETTINGS.with_features(holidays=False), lags=(24,))
    first = run_retraining_batch(
        0,
        base_settings,
        make_ramp_ticks(1, 0, 12)
        + make_ramp_ticks(2, 0, 12)
        + make_ramp_ticks(3, 0, 3),
    )
    assert first.model_version.to_dict() == {1: 0, 2: 0}

    underfit_settings = base_settings.with_boosting(trees=1, learning_rate=0.01)
    second = run_retraining_batch(
        1, underfit_settings, make_ramp_ticks(1, 12, 13) + make_ramp_ticks(3, 3, 13)
    )
    assert second.model_version.to_dict() == {1: 0, 3: 1}
    assert second.challenger_mae[1] > second.champion_mae[1]

    ticks = make_ramp_ticks(1, 13, 30) + make_ramp_ticks(2, 5, 6)
    third = run_retraining_batch(2, base_settings, ticks)
    assert third.model_version.to_dict() == {1: 2, 2: 0} and set(third.n_models) == {3}
    assert np.isnan(third.challenger_mae[2])
    assert list(third.prediction) == pytest.approx([150, 100], abs=4)
    assert run_retraining_batch(2, underfit_settings, ticks).equals(third)


def test_archive_replay_produces_accurate_final_forecast(spark, odd_dir):
    issued_df = forecasts.stream_model_retraining(
        spark, odd_dir, settings=TRIAL_SETTINGS
    )
    latest_by_series = local(issued_df.where("batch_id = 2"), "step").groupby(
        "series_id"
    )
    true_prices = [markets.true_price(1, markets.HOURS + hour) for hour in range(24)]
    assert np.abs(latest_by_series.get_group(1).prediction - true_prices).mean() < 15
    assert latest_by_series.n_models.max().to_dict() == {
        1: 3,
        2: 3,
        3: 3,
        markets.UNPRICED_SERIES: 0,
    }
