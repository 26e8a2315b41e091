"""Reports on forecasts and stores, the monthly update and prepared traffic panels."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blockcast.plans import electricity, ingest, reports, traffic
from blockcast.session import dataset_store
from blockcast.sources.csv_files import read_traffic_panel
from tests.test_loads import write_tables


def test_reconciliation_shows_missing_and_altered_rows(spark, scratch):
    lines = [(1, "A", "x", "20240219", 0), (2, "A", "x", "20240219", 1), (3, "B", "moved", "20240219", 0),
             (4, "A", "x", "20240220", 0)]
    d = write_tables(spark, scratch, lines, [(1, "A", "moved", dt.datetime(2023, 1, 1))])

    def by_day():
        return {r.day.day: tuple(r)[1:] for r in reports.store_reconciliation(spark, d).collect()}

    assert by_day() == {19: (3, 2, 2, 1, 0, 0), 20: (1, 1, 1, 0, 0, 0)}
    store = dataset_store(spark, d, "curated_population")
    first = spark.read.parquet(store).filter("day = 20240220").drop("month", "day").checkpoint()
    ingest.write_by_day(first.withColumn("xpop_total", F.col("xpop_total") + 1), store)
    ingest.write_by_day(first.withColumn("time", F.expr("time + interval 1 day")), store)
    assert by_day() == {19: (3, 2, 2, 1, 0, 0), 20: (1, 1, 1, 0, 0, 1), 21: (1, 0, 0, 0, 1, 0)}
    differences = spark.read.parquet(dataset_store(spark, d, "reports", "store_differences"))
    assert differences.count() == 2


def test_monthly_update_loads_each_month_once(spark, sf001):
    first = {r.month: r for r in ingest.monthly_update_run(spark, sf001).collect()}
    loaded = {m for m, r in first.items() if r.status == "loaded"}
    store = f"{dataset_store(spark, sf001, 'monthly_update')}/curated"
    rows = spark.read.parquet(store).count()
    assert loaded and rows == sum(r.rows_written for r in first.values())
    assert first["202401"].status == "stored" and "202401" not in loaded
    again = {r.month: r for r in ingest.monthly_update_run(spark, sf001).collect()}
    assert {m for m, r in again.items() if r.status == "stored"} == loaded | {"202401"}
    assert not any(r.rows_written for r in again.values()) and spark.read.parquet(store).count() == rows


def test_traffic_panel_csv(spark, scratch):
    path = tempfile.mkdtemp(dir=scratch)
    with open(os.path.join(path, "panel.csv"), "w", encoding="utf-8-sig") as file:
        file.write("time_idx,교통량,note,날짜,지점번호\n7,12.1,x,2013-07-01,001\n")
    assert [tuple(r) for r in read_traffic_panel(spark, path).collect()] == [("001", dt.date(2013, 7, 1), 12.1, 7)]
    with open(os.path.join(path, "panel.csv"), "w", encoding="utf-8") as file:
        file.write("time_idx,날짜,지점번호\n7,2013-07-01,001\n")
    with pytest.raises(ValueError, match="교통량"):
        read_traffic_panel(spark, path)


def test_backtest_beats_the_last_value(spark, sf001):
    rows = reports.traffic_station_backtest(spark, sf001).collect()
    stations = traffic.full_history_series(spark, sf001).count()
    assert sorted((r.step, r.n) for r in rows) == [(step, 60 * stations) for step in range(1, 13)]
    assert sum(r.mae for r in rows) < sum(r.baseline_mae for r in rows)


def test_unseen_meters_and_report(spark, sf001):
    found = reports.electricity_unseen_meter_forecast(spark, sf001).toPandas()
    bands = found.pivot(index=["series_id", "step"], columns="quantile", values="value")
    assert len(bands) and (bands.diff(axis=1).iloc[:, 1:] >= 0).all(axis=None) and (bands >= 0).all(axis=None)
    errors = spark.read.parquet(dataset_store(spark, sf001, "reports", "unseen_meters")).toPandas()
    assert (errors.mae * errors.n).sum() < (errors.mae_last_value * errors.n).sum()
    report = reports.electricity_forecast_report(spark, sf001).toPandas()
    panel = electricity.electricity_panel(spark, sf001).toPandas().set_index(["consumer_id", "hours_from_start"]).power_usage
    known = report[report.actual.notna()].set_index(["series_id", "time_idx"]).actual
    assert (known == panel.loc[known.index]).all()
    ahead = report[report.q50.notna()]
    assert (ahead.groupby("series_id").size() == 24).all() and ahead.loss[ahead.actual.notna()].gt(0).all()
