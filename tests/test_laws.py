"""Properties the jobs promise, checked on the sf0.1 tables: approximation error bounds,
subset relations, shares that add up, invertible normalisers and exact sample sizes."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from blockcast.functions import bands
from blockcast.functions.numeric import softplus
from blockcast.plans import forecasting, population, traffic
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_root(), "sf0.1")


def test_approx_distinct_blocks_error(spark, sf01):
    approx = population.approx_distinct_blocks(spark, sf01)
    exact = population._raw(spark, sf01).groupBy("adm_code", F.col("base_date").alias("date")).agg(
        F.count_distinct("block_code").alias("exact"))
    rows = approx.join(exact, ["adm_code", "date"]).collect()
    assert len(rows) == exact.count()
    rel = [(r["blocks"] - r["exact"]) / r["exact"] for r in rows]
    assert math.sqrt(sum(x * x for x in rel) / len(rel)) <= 0.05
    assert max(abs(x) for x in rel) <= 0.20


def test_approx_hourly_quantiles_rank(spark, sf01):
    approx = population.approx_hourly_quantiles(spark, sf01).collect()
    panel = population.load_panel(spark, sf01).select("adm_code", F.hour("time").alias("hour"), "y")
    groups = panel.groupBy("adm_code", "hour").agg(F.sort_array(F.collect_list("y")).alias("ys")).collect()
    by = {(g["adm_code"], g["hour"]): g["ys"] for g in groups}
    for r in approx:
        ys = by[(r["adm_code"], r["hour"])]
        n = len(ys)
        assert r["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for y in ys if y < v)
            hi = sum(1 for y in ys if y <= v)
            target = q * n
            assert lo - tol <= target <= hi + tol


def test_strict_subset_of_eligible(spark, sf01):
    strict = {r[0] for r in population.eligible_series_strict(spark, sf01).collect()}
    marked = population.population_eligibility_sample(spark, sf01).collect()
    elig = {r["census_id"] for r in marked}
    assert strict <= elig
    assert sum(r["sampled"] for r in marked) == round(len(elig) * 0.05)


def test_district_shares_add_to_one(spark, sf01):
    sums = population.district_age_shares(spark, sf01).groupBy("adm_id").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_line_level_laws(spark, sf01):
    raw = population._raw(spark, sf01)
    merged = population.merge_age_bands(spark, sf01)
    no_null = raw.filter(" AND ".join(f"{c} IS NOT NULL" for c in bands.RAW_COUNT_COLUMNS[1:]))
    j = no_null.join(merged, "line_id")
    src = sum((F.col(c) for c in bands.RAW_COUNT_COLUMNS[1:]), F.lit(0.0))
    out = sum((F.col(c) for c in bands.merged_band_names()), F.lit(0.0))
    assert j.filter(F.abs(src - out) > 1e-3).count() == 0
    trunc = population.impute_zero_truncate(spark, sf01).select("line_id", F.col("total_pop").alias("t"))
    k = raw.join(trunc, "line_id").withColumn("v", F.coalesce("total_pop", F.lit(0.0)))
    assert k.filter((F.col("t") > F.col("v")) | (F.col("t") <= F.col("v") - 1)).count() == 0


def test_softplus_normalize_inverts(spark, sf01):
    z = population.softplus_normalize(spark, sf01)
    panel = population.load_panel(spark, sf01)
    cutoff = population.panel_cutoff(panel)
    from blockcast.functions.numeric import inverse_softplus, safe_scale
    st = panel.filter(F.col("hours_from_start") <= cutoff).withColumn("t", inverse_softplus("y")).groupBy("series_id").agg(
        F.avg("t").alias("c"), safe_scale(F.stddev_samp("t")).alias("s"))
    back = z.join(st, "series_id").select("y", softplus(F.col("z") * F.col("s") + F.col("c")).alias("b"))
    assert back.filter(F.abs(F.col("b") - F.greatest("y", F.lit(1e-6))) > 1e-6 * F.greatest(F.lit(1.0), F.col("y"))).count() == 0


def test_traffic_laws(spark, sf01):
    cov = [r["stations"] for r in traffic.coverage_by_start_year(spark, sf01).orderBy("start_year").collect()]
    assert cov == sorted(cov) and len(cov) == 17
    norm = traffic.group_normalize(spark, sf01)
    p = traffic.monthly_panel(spark, sf01).join(norm, "station_no")
    inv = p.select(((F.col("volume") - F.col("center")) / F.col("scale") * F.col("scale") + F.col("center") - F.col("volume")).alias("d"))
    assert inv.filter(F.abs("d") > 1e-6).count() == 0
    z = traffic.zscore_by_series(spark, sf01).join(
        traffic.monthly_panel(spark, sf01).select("station_no", "month", "time_idx"), ["station_no", "month"])
    means = z.filter("time_idx <= 120 AND z IS NOT NULL").groupBy("station_no").agg(F.avg("z").alias("m")).collect()
    assert means and all(abs(r["m"]) < 1e-9 for r in means)


def test_subsample_half(spark, sf01):
    w = forecasting.training_windows(spark, sf01).count()
    kept = forecasting.subsample_windows(spark, sf01).count()
    assert w >= 1000 and 0.45 * w <= kept <= 0.55 * w


def _check_forecast(df, panel, idx, nonneg=True):
    df = df.cache()
    assert df.count() > 0
    per = df.groupBy("series_id", "step").agg(
        F.array_sort(F.collect_list(F.struct("quantile", "value"))).alias("a")).collect()
    for r in per:
        vals = [x["value"] for x in r["a"]]
        assert len(vals) == 7 and vals == sorted(vals)
    if nonneg:
        assert df.filter("value < 0").count() == 0
    last = panel.select("series_id", F.col(idx).alias("origin"), F.col("y").alias("last"))
    m = df.filter("quantile = 0.5 AND actual IS NOT NULL").join(last, ["series_id", "origin"]).agg(
        F.avg(F.abs(F.col("actual") - F.col("value"))).alias("model"),
        F.avg(F.abs(F.col("actual") - F.col("last"))).alias("naive")).first()
    assert m["model"] < m["naive"]


def test_forecasts_beat_last_value(spark, sf01):
    panel = forecasting._panel(spark, sf01, eligible=True)
    _check_forecast(forecasting.population_quantile_forecast(spark, sf01), panel, "hours_from_start")
    e, _ = forecasting._electricity(spark, sf01)
    _check_forecast(forecasting.electricity_quantile_forecast(spark, sf01), e, "hours_from_start")
    t = forecasting._traffic(spark, sf01)
    _check_forecast(forecasting.traffic_quantile_forecast(spark, sf01), t, "time_idx", nonneg=False)
    saved = forecasting.save_load_model(spark, sf01)
    assert saved.count() > 0 and saved.filter("value_before <> value_after OR value_after IS NULL").count() == 0
