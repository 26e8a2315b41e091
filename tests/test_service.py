"""Forecasts in service and block profiles, on counts made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockcast.functions import bands
from blockcast.plans import forecasting, profiles
from tests.test_operators import RAW_SCHEMA


@pytest.fixture(scope="module")
def city(spark, scratch):
    """Two weeks of hourly counts of twelve seasonal blocks in three districts; one block starts late and one is
    never complete, so neither is trained on."""
    rng, rows = random.Random(4), []
    for b in range(12):
        for t in range(14 * 24):
            if (b == 10 and t < 100) or (b == 11 and t % 24 == 3):
                continue
            y = (40 + 10 * b) * (1 + 0.5 * math.sin(2 * math.pi * t / 24) + 0.1 * (t // 24 % 7 >= 5)) + rng.gauss(0, 1 + b / 4)
            day = 19 + t // 24
            date = f"202402{day:02}" if day <= 29 else f"202403{day - 29:02}"
            rows.append((len(rows), f"{date}.csv", date, t % 24, f"D{b % 3}", f"b{b:02}", round(y, 4), *[1.0] * (len(bands.RAW_COUNT_COLUMNS) - 1)))
    d = tempfile.mkdtemp(dir=scratch)
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(d, "pop_hourly_raw.parquet"))
    return d


def panel(spark, city):
    return forecasting._panel(spark, city).toPandas().set_index(["series_id", "hours_from_start"]).y


def check_forecasts(rows, y, better_than_last=True):
    """The laws of every table of forecasts; returns the median's mean absolute error."""
    rows = rows.sort_values(["series_id", "step", "quantile"])
    assert (rows.value >= 0).all() and (rows.groupby(["series_id", "step"]).value.diff().dropna() >= 0).all()
    assert (rows.time_idx == rows.origin + rows.step).all()
    assert [y.get((r.series_id, r.time_idx)) for r in rows.itertuples()] == [None if np.isnan(a) else a for a in rows.actual]
    median = rows[(rows["quantile"] == 0.5) & rows.actual.notna()]
    last = np.array([y[r.series_id, r.origin] for r in median.itertuples()])
    error = (median.actual - median.value).abs().mean()
    assert not better_than_last or error < np.abs(median.actual - last).mean()
    return error


def test_forecasts_of_known_and_unknown_blocks(spark, city):
    y = panel(spark, city)
    known = forecasting.population_quantile_forecast(spark, city).toPandas()
    assert set(known.series_id) == {f"b{b:02}" for b in range(10)} and set(known.origin) == {311} and len(known) == 10 * 24 * 7
    error = check_forecasts(known, y)
    unseen = forecasting.unseen_block_forecast(spark, city).toPandas()
    assert set(unseen.series_id) == {"b10", "b11"}
    check_forecasts(unseen, y)
    again = forecasting.predict_quantiles(spark, city).toPandas()
    assert check_forecasts(again, y) == pytest.approx(error) and len(again) == len(known)
    one = forecasting.predict_at_origin(spark, city).toPandas()
    assert set(one.series_id) == {"b00"} and set(one.origin) == {200} and len(one) == 24 * 7
    check_forecasts(one, y)
    errors = forecasting.forecast_mae_by_series(spark, city).toPandas().set_index("series_id")
    median = known[known["quantile"] == 0.5]
    for block, rows in median.groupby("series_id"):
        assert errors.loc[block].n == 24
        assert errors.loc[block].mae_model == pytest.approx((rows.actual - rows.value).abs().mean(), rel=1e-6)
        assert errors.loc[block].mae_last_value == pytest.approx((rows.actual - y[block, 311]).abs().mean())


def test_importance_starts_from_the_error_of_the_stored_model(spark, city):
    found = forecasting.feature_importance(spark, city).toPandas()
    ahead = forecasting.predict_quantiles(spark, city).filter("quantile = 0.5").toPandas()
    assert len(found) == 5 + 168 and found.mae.to_numpy() == pytest.approx((ahead.actual - ahead.value).abs().mean())
    assert (found.increase == found.masked_mae - found.mae).all() and found.set_index("name").increase["hour"] > 0


def test_early_stopping_keeps_the_best_round(spark, city):
    rounds = forecasting.early_stopped_fit(spark, city, max_rounds=8).toPandas().sort_values("round")
    assert list(rounds["round"]) == list(range(1, len(rounds) + 1))
    assert list(rounds.best) == [i == rounds.val_loss.argmin() for i in range(len(rounds))]
    trials = forecasting.forecaster_tuning(spark, city, ridges=(0.01, 1.0)).toPandas()
    assert len(trials) == 6 and list(trials.best) == [i == trials.val_loss.argmin() for i in range(6)]


def test_block_profiles(spark):
    hours = spark.range(24).withColumn("time", F.timestamp_add("HOUR", "id", F.lit("2024-02-19").cast("timestamp_ntz")))
    rng = np.random.default_rng(2)
    shapes = np.abs(np.sin(np.arange(24)[None] / 24 * np.pi * np.array([1, 2, 3])[:, None])) + 0.2
    rows = [(f"b{i}", h, float(shapes[i % 3 if i < 24 else 0][h] * (i + 1) * rng.uniform(0.95, 1.05))) for i in range(30) for h in range(24)]
    counts = spark.createDataFrame(rows + [("part", 3, 1.0)] + [("zero", h, 0.0) for h in range(24)], "census_id string, id long, xpop_total double")
    found = profiles.day_profiles(counts.join(hours, "id")).cache()
    assert found.count() == 30 and all(sum(r.profile) == pytest.approx(1) for r in found.collect())
    placed, centers = profiles.group_profiles(found, 3)
    groups = placed.toPandas()
    members = sorted(sorted(int(b[1:]) for b in g.census_id) for _, g in groups.groupby("place"))
    assert members == sorted([[i for i in range(30) if (i % 3 if i < 24 else 0) == k] for k in range(3)])
    for place, g in groups.groupby("place"):
        mean = np.mean(np.stack(g.profile), axis=0)
        assert np.allclose(mean, centers[place])
        assert np.allclose(g.distance, np.linalg.norm(np.stack(g.profile) - mean, axis=1))
    few, _ = profiles.group_profiles(found.limit(2), 3)
    assert [r.distance for r in few.collect()] == [0.0, 0.0]
    assert profiles.group_profiles(found.limit(0), 3)[0].count() == 0
