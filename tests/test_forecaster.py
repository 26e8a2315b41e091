"""Quantile regression against known answers, and the forecaster on a made-up seasonal panel: ordered, positive quantiles that beat
the last-value forecast, identical forecasts after a save and load, and unseen series scored
from their own history."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockcast.operators import quantile_regression as qr
from blockcast.operators.forecaster import POPULATION, QuantileForecaster, TrainingWindows, feature_rows, fit_stats, training_feature_rows
from blockcast.operators.importance import masked_maes
from blockcast.operators.windows import cut_windows, windows_at
from blockcast.plans.forecasting import masked_errors


@pytest.fixture(scope="module")
def seasonal(spark):
    rng = np.random.default_rng(7)
    rows = []
    for s in range(8):
        level = 50.0 * (s + 1)
        for t in range(24 * 30):
            daily = math.sin(2 * math.pi * (t % 24) / 24)
            weekly = 0.3 if (t // 24) % 7 >= 5 else 0.0
            y = level * (1 + 0.4 * daily + weekly) + rng.normal(0, level * 0.03)
            if s == 6:
                y = 100.0  # a flat series
            if s == 7 and t % 50 == 0:
                y = 0.0  # a series containing zeros
            rows.append((f"s{s}", t, float(max(y, 0.0))))
    return spark.createDataFrame(rows, "series_id string, hours_from_start long, y double")


@pytest.fixture(scope="module")
def sloped(spark):
    """Rows whose spread grows with ``x``; ``same`` never varies and ``noise`` has no bearing on ``y``."""
    rng = np.random.default_rng(3)
    x, noise, error = rng.uniform(0, 10, 20_000), rng.normal(size=20_000), rng.uniform(-1, 1, 20_000)
    rows = [(float(a), 5.0, float(b), float(2 * a + 1 + a * e), i % 4) for i, (a, b, e) in enumerate(zip(x, noise, error))]
    return spark.createDataFrame([*rows, (None, 5.0, 0.0, 1.0, 0)], "x double, same double, noise double, y double, part int").cache()


def test_quantile_regression_finds_the_quantiles(sloped):
    rounds = qr.fit_rounds(sloped, ["x", "same", "noise"], "y", (0.1, 0.5, 0.9), ridge=0.0, rounds=40, tol=1e-6)
    model = rounds[qr.best_round(rounds)].model
    # y = 2x + 1 + xe with e uniform on (-1, 1): the q-quantile is 2x + 1 + x(2q - 1)
    for q, (x, same, noise, constant) in zip(model.quantiles, model.weights):
        assert x == pytest.approx(2 + 2 * q - 1, abs=0.05) and constant == pytest.approx(1, abs=0.1)
        assert same == 0.0 and abs(noise) < 0.05
    loss, rows = 0.0, sloped.dropna().toPandas()
    for q, (x, _, noise, constant) in zip(model.quantiles, model.weights):
        e = rows.y - (x * rows.x + noise * rows.noise + constant)
        loss += np.maximum(q * e, (q - 1) * e).mean() / 3
    last = rounds[qr.best_round(rounds)]
    assert last.train_loss == pytest.approx(loss) and last.val_loss is None
    with pytest.raises(qr.EmptyTrainingSet):
        qr.fit_rounds(sloped.limit(0), ["x"], "y", (0.5,))


def test_tuning_equals_fitting_each_setting_alone(sloped):
    settings = [qr.Setting(("x",), 0.0), qr.Setting(("noise", "same"), 0.0), qr.Setting(("x", "noise"), 0.5)]
    found = qr.try_settings(sloped, settings, "y", "part", [(1, 2), (2, 3)], (0.5,))
    rows = sloped.dropna().toPandas()
    for setting, loss in zip(settings, found):
        expected = []
        for before, judged in ((1, 2), (2, 3)):
            train, test = rows[rows.part < before], rows[rows.part == judged]
            cols = [c for c in setting.inputs if c != "same"]
            x, sd = train[cols] - train[cols].mean(), train[cols].std(ddof=0)
            a = (x / sd).T @ (x / sd) / len(x) + setting.ridge * np.eye(len(cols))
            w = np.linalg.solve(a, (x / sd).T @ (train.y - train.y.mean()) / len(x)) / sd
            at = (test[cols] - train[cols].mean()) @ w + train.y.mean()
            expected.append((test.y - at).abs().mean() / 2)
        assert loss == pytest.approx(np.mean(expected), rel=1e-6)
    assert found[0] < found[1]


def test_masking_shows_what_the_model_relies_on(spark, seasonal):
    cutoff = seasonal.agg(F.max("hours_from_start")).first()[0] - 24
    model = QuantileForecaster.fit(seasonal, cutoff, POPULATION)
    origins = seasonal.select("series_id").distinct().withColumn("origin", F.lit(cutoff))
    found = {(r.kind, r.name): r for r in masked_errors(model, seasonal, origins, model.stats).collect()}
    assert len(found) == 5 + 168
    assert found["known", "month"].increase == pytest.approx(0, abs=1.0)
    assert found["known", "hour"].increase > max(found["history", str(k)].increase for k in range(30, 120))
    ahead = model.predict_at(seasonal, origins, model.stats).filter("quantile = 0.5").join(
        seasonal.withColumnRenamed("hours_from_start", "time_idx"), ["series_id", "time_idx"])
    mae = ahead.agg(F.avg(F.abs(F.col("y") - F.col("value")))).first()[0]
    assert all(r.mae == pytest.approx(mae) for r in found.values())


def test_masked_hours_equal_forecasts_from_masked_histories(spark, seasonal):
    panel = seasonal.filter("series_id <> 's2' OR hours_from_start > 595")  # s2 has less than a week of history
    cutoff = 24 * 29 - 1
    model = QuantileForecaster.fit(panel, cutoff, POPULATION)
    origins = panel.select("series_id").distinct().withColumn("origin", F.lit(cutoff))
    found = masked_maes(model, panel, origins, model.stats)
    actual = panel.withColumnRenamed("hours_from_start", "time_idx")
    windows = windows_at(panel, origins, POPULATION.history, POPULATION.horizon).cache()
    for ago in (0, 5, 120):
        mean = F.aggregate("history", F.lit(0.0), lambda a, v: a + v) / F.size("history")
        masked = windows.withColumn("history", F.transform("history", lambda v, i: F.when(i == F.size("history") - 1 - ago, mean).otherwise(v)))
        mae = model.predict_windows(masked, model.stats).filter("quantile = 0.5").join(actual, ["series_id", "time_idx"]).agg(
            F.avg(F.abs(F.col("y") - F.col("value")))).first()[0]
        assert found["history", str(ago)] == pytest.approx(mae)


def test_training_windows_are_made_from_one_row_a_series(spark, seasonal):
    stats = fit_stats(seasonal, 700, POPULATION)
    windows = TrainingWindows(seasonal, 700, stats, POPULATION)
    assert windows.series.count() == 8
    sums = [F.count("*"), *(F.sum(c) for c in ("origin", "label", "last", "lag_season", "lag_long", "mean_season", "mean_history", "dow_sin"))]
    whole = feature_rows(cut_windows(seasonal.filter("hours_from_start <= 700"), 168, 24, 84), stats, POPULATION).agg(*sums).first()
    assert whole[0] == 8 * 24 * (701 - 24 - 83)
    assert training_feature_rows(seasonal, 700, stats, POPULATION).agg(*sums).first() == pytest.approx(whole)


def test_forecaster_laws(spark, seasonal, scratch):
    last = seasonal.agg(F.max("hours_from_start")).first()[0]
    cutoff = last - 24
    train = seasonal.filter(F.col("series_id") != "s5")  # s5 is held out of training
    model = QuantileForecaster.fit(train, cutoff, POPULATION)
    origins = train.filter(F.col("hours_from_start") <= cutoff).groupBy("series_id").agg(
        F.max("hours_from_start").alias("origin"))
    f = model.predict_at(train, origins, model.stats).cache()
    assert f.count() == 7 * 24 * 7
    assert f.filter("value < 0").count() == 0
    per = f.groupBy("series_id", "step").agg(F.array_sort(F.collect_list(F.struct("quantile", "value"))).alias("a")).collect()
    for r in per:
        vals = [x["value"] for x in r["a"]]
        assert vals == sorted(vals)
    actual = seasonal.select("series_id", F.col("hours_from_start").alias("time_idx"), F.col("y").alias("actual"))
    lastv = seasonal.filter(F.col("hours_from_start") == cutoff).select("series_id", F.col("y").alias("last"))
    med = f.filter("quantile = 0.5").join(actual, ["series_id", "time_idx"]).join(lastv, "series_id")
    m = med.agg(F.avg(F.abs(F.col("actual") - F.col("value"))).alias("model"),
                F.avg(F.abs(F.col("actual") - F.col("last"))).alias("naive")).first()
    assert m["model"] < m["naive"]

    path = os.path.join(scratch, "model-seasonal")
    model.save(path)
    loaded = QuantileForecaster.load(spark, path)
    g = loaded.predict_at(train, origins, loaded.stats)
    diff = f.join(g.withColumnRenamed("value", "v2"), ["series_id", "step", "quantile"]).filter("value <> v2").count()
    assert diff == 0

    held = seasonal.filter(F.col("series_id") == "s5")
    at = held.filter(F.col("hours_from_start") <= cutoff).groupBy("series_id").agg(F.max("hours_from_start").alias("origin"))
    h = loaded.predict_at(held, at, loaded.stats_for(held, at))
    assert h.count() == 24 * 7
    assert loaded.codes.filter("series_id = 's5'").count() == 0
    own = loaded.stats_for(held, at)
    assert own.filter("series_id = 's5'").first()["effect"] == loaded.spec.unknown_effect
    assert own.filter("series_id <> 's5'").select("effect").distinct().count() > 1
    error = h.filter("quantile = 0.5").join(actual, ["series_id", "time_idx"]).join(
        seasonal.filter(F.col("hours_from_start") == cutoff).select("series_id", F.col("y").alias("last")), "series_id").agg(
        F.avg(F.abs(F.col("actual") - F.col("value"))), F.avg(F.abs(F.col("actual") - F.col("last")))).first()
    assert error[0] < error[1]


@pytest.mark.parametrize("shape", [(72, 12, 30, 24, 48), (168, 24, 84, 24, 168), (24, 12, 24, 12, 24)])
def test_training_features_match_window_features(spark, shape):
    from blockcast.operators.forecaster import PanelSpec, feature_names, feature_rows, fit_stats, training_feature_rows
    from blockcast.operators.windows import cut_windows, gap_filled
    rng = np.random.default_rng(11)
    rows = []
    for s in range(4):
        start = int(rng.integers(0, 30))
        for t in range(start, 24 * 14):
            if rng.random() < 0.1 and t not in (start, 24 * 14 - 1):
                continue  # gaps
            rows.append((f"s{s}", t, float(abs(rng.normal(50, 10)))))
    panel = spark.createDataFrame(rows, "series_id string, hours_from_start long, y double")
    history, horizon, min_history, season, long_season = shape
    spec = PanelSpec(history=history, horizon=horizon, min_history=min_history, season=season,
                     long_season=long_season)
    cutoff = 24 * 14 - 1
    stats = fit_stats(panel, cutoff, spec)
    brute = feature_rows(cut_windows(gap_filled(panel), spec.history, spec.horizon, spec.min_history), stats, spec)
    fast = training_feature_rows(panel, cutoff, stats, spec)
    cols = ["series_id", "origin", "step", "label", *feature_names(spec)]
    a = {(r["series_id"], r["origin"], r["step"]): r for r in brute.select(*cols).collect()}
    b = {(r["series_id"], r["origin"], r["step"]): r for r in fast.select(*cols).collect()}
    assert len(a) > 500 and set(a) == set(b)
    for k, r in a.items():
        for c in cols[3:]:
            assert r[c] == pytest.approx(b[k][c], rel=1e-9, abs=1e-9), (k, c)
