"""Hand-computed cases for the column functions and operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockcast.functions import bands
from blockcast.functions.time import compose_time, days_since, hours_since
from blockcast.operators import forecast as fc
from blockcast.operators import panels, population, sampling
from blockcast.operators.quantile_regression import settled

RAW_SCHEMA = ("line_id bigint, src_file string, base_date string, time_slot int, adm_code string, "
              "block_code string, " + ", ".join(f"{c} double" for c in bands.RAW_COUNT_COLUMNS))


def raw_rows(spark, rows):
    """Raw population lines from (line_id, date, slot, block, total, {band: value}) tuples; every
    band not given is 1.0.  The lines are made up for the tests."""
    out = []
    for line_id, date, slot, block, total, given in rows:
        counts = [total] + [given.get(c, 1.0) for c in bands.RAW_COUNT_COLUMNS[1:]]
        out.append((line_id, f"LOCAL_PEOPLE_{date}.csv", date, slot, "11000001", block, *counts))
    return spark.createDataFrame(out, RAW_SCHEMA)


def test_merge_bands_masked_as_two(spark):
    df = raw_rows(spark, [
        (1, "20240219", 0, "b1", 10.0, {"m_10_14": 1.25, "m_15_19": 3.5}),
        (2, "20240219", 1, "b1", None, {"m_10_14": None, "m_15_19": 3.5, "m_00_09": None}),
        (3, "20240219", 2, "b1", 5.0, {"m_10_14": None, "m_15_19": None, "f_70_up": 0.00015}),
    ])
    got = {r["line_id"]: r for r in df.select("line_id", *bands.merged_bands()).collect()}
    assert got[1]["xpop_m_10to19"] == 4.75
    assert got[2]["xpop_m_10to19"] == 5.5 and got[2]["xpop_m_0to9"] == 2.0
    assert got[3]["xpop_m_10to19"] == 4.0
    assert got[3]["xpop_f_70over"] == 0.0002  # half up


def test_regroup_with_decade_map_equals_merge(spark):
    df = raw_rows(spark, [(1, "20240219", 0, "b1", 10.0, {"m_20_24": 2.5, "f_45_49": None})])
    merged = df.select(*bands.merged_bands()).first().asDict()
    regrouped = df.select(*bands.regroup(bands.DECADE_MAP, "xpop_{sex}_{group}")).first().asDict()
    assert merged == regrouped


def test_band_arrays_use_own_sex(spark):
    df = raw_rows(spark, [(1, "20240219", 0, "b1", 10.0, {"m_00_09": 7.0, "f_00_09": 3.0})])
    r = df.select(bands.band_array("m").alias("m"), bands.band_array("f").alias("f")).first()
    assert len(r["m"]) == 8 and len(r["f"]) == 8 and r["m"][0] == 7.0 and r["f"][0] == 3.0


def test_first_line_per_block_hour_wins(spark):
    df = raw_rows(spark, [
        (5, "20240219", 3, "b1", 9.0, {}),
        (2, "20240219", 3, "b1", None, {}),  # the earlier line has a masked total
        (7, "20240219", 4, "b1", 1.0, {}),
    ])
    got = {(r["time_slot"]): r for r in population.first_line_per_block_hour(df).collect()}
    assert got[3]["line_id"] == 2 and got[3]["total_pop"] is None
    cur = population.curated_block_hours(df).filter(F.hour("time") == 3).first()
    assert cur["xpop_total"] == 2.0


def test_compose_time_and_floors(spark):
    df = spark.createDataFrame([("20240229", 7), ("20240218", 23)], "d string, h int")
    rows = df.select(compose_time("d", "h").alias("t")).select(
        "t", hours_since("t").alias("hs"), days_since("t").alias("ds")).collect()
    assert rows[0]["t"] == dt.datetime(2024, 2, 29, 7)
    assert rows[1]["hs"] == -1 and rows[1]["ds"] == -1


def test_fill_missing_steps(spark):
    df = spark.createDataFrame([("a", 0, 1.0), ("a", 1, 2.0), ("a", 4, 5.0), ("b", 3, 9.0)],
                               "series_id string, hours_from_start long, y double")
    got = sorted((r[0], r[1], r[2], r[3]) for r in panels.fill_missing_steps(df).collect())
    assert got == [("a", 0, 1.0, False), ("a", 1, 2.0, False), ("a", 2, 2.0, True), ("a", 3, 2.0, True),
                   ("a", 4, 5.0, False), ("b", 3, 9.0, False)]


def test_trim_active_range(spark):
    means = [0.0, 0.0, 5.0, 0.0, 7.0, 0.0]
    rows = [("m", i, v) for i, v in enumerate(means)] + [("z", i, 0.0) for i in range(4)]
    df = spark.createDataFrame(rows, "s string, i long, v double").withColumn("v", F.nullif("v", F.lit(0.0)))
    got = panels.trim_active_range(df, "s", "i", "v").orderBy("s", "i").collect()
    assert [(r["s"], r["v"]) for r in got] == [("m", 5.0), ("m", 0.0), ("m", 7.0)]


def test_naive_scores_toy_panel(spark):
    # three groups, indexes 0-5, cutoff 2: last value at 2, scored on 3, 4, 5
    rows = [(g, i, float(base + i)) for g, base in (("a", 0), ("b", 20), ("c", 40)) for i in range(6)]
    df = spark.createDataFrame(rows, "series_id string, hours_from_start long, y double")
    got = {r["series_id"]: (r["n"], r["mae"]) for r in fc.naive_scores(df, 2).collect()}
    assert got == {"a": (3, 2.0), "b": (3, 2.0), "c": (3, 2.0)}


def test_seasonal_profile_matches_numpy(spark):
    rng = np.random.default_rng(1)
    ys = rng.normal(100, 10, 24 * 5)
    df = spark.createDataFrame([("s", i, float(y)) for i, y in enumerate(ys)],
                               "series_id string, hours_from_start long, y double")
    f = fc.seasonal_profile_forecast(df, 24 * 4 - 1, 24, 24).collect()
    assert len(f) == 24 * 7
    for r in f:
        hist = ys[: 24 * 4][(np.arange(96) % 24) == (r["time_idx"] % 24)]
        assert r["value"] == pytest.approx(np.quantile(hist, r["quantile"]))
        assert r["actual"] == pytest.approx(ys[r["time_idx"]])


def test_exact_sample_is_exact_and_partition_free(spark):
    ids = spark.range(1000).select(F.format_string("blk%05d", "id").alias("census_id"))
    a = {r[0] for r in sampling.exact_sample(ids.repartition(1), 50).collect()}
    b = {r[0] for r in sampling.exact_sample(ids.repartition(7), 50).collect()}
    assert len(a) == 50 and a == b
    held = {r[0] for r in sampling.holdout_sample(ids, spark.createDataFrame([(x,) for x in a], "census_id string"),
                                                  0.003).collect()}
    assert len(held) == 3 and not held & a
    assert sampling.sample_size(90, 0.05) == 4 and sampling.sample_size(30, 0.05) == 2


def test_keep_half(spark):
    w = spark.range(4000).select(F.lit("s").alias("series_id"), F.col("id").alias("origin"))
    n = sampling.keep_half(w, ["series_id", "origin"]).count()
    assert 0.45 * 4000 <= n <= 0.55 * 4000
    assert n == sampling.keep_half(w.repartition(5), ["series_id", "origin"]).count()


def test_training_stops_at_the_first_settled_round():
    def first_stop(losses):
        return next((r for r in range(1, len(losses) + 1) if settled(losses[:r])), None)

    assert first_stop([5, 4, 3, 3, 3, 3, 3, 3, 3]) == 8
    assert first_stop([5, 4, 3, 2, 1]) is None
    assert first_stop([1.0, 1.00005, 0.99995, 1.0, 1.0, 1.0]) == 6


def test_windows_at_equals_full_cut(spark):
    from blockcast.operators.windows import cut_windows, gap_filled, windows_at
    rng = np.random.default_rng(3)
    rows = []
    for s in ("a", "b", "c"):
        start = int(rng.integers(0, 5))
        for i in range(start, 60):
            if rng.random() < 0.15 and i not in (start, 59):
                continue  # gaps, also at window edges
            rows.append((s, i, float(rng.normal())))
    panel = spark.createDataFrame(rows, "series_id string, hours_from_start long, y double")
    full = cut_windows(gap_filled(panel), 12, 4, 6)
    origins = full.select("series_id", "origin")
    fast = windows_at(panel, origins, 12, 4, with_future=True, min_history=6)
    key = ["series_id", "origin"]
    a = sorted(tuple(r) for r in full.orderBy(*key).collect())
    b = sorted(tuple(r) for r in fast.orderBy(*key).collect())
    assert len(a) > 50 and a == b
    # origins in gaps and short histories agree too
    some = spark.createDataFrame([("a", 30), ("b", 7), ("c", 59)], "series_id string, origin long")
    brute = cut_windows(gap_filled(panel), 12, 4, 1, need_future=False).join(some, key, "left_semi")
    got = windows_at(panel, some, 12, 4)
    assert sorted((r[0], r[1], tuple(r[3])) for r in brute.collect()) == sorted((r[0], r[1], tuple(r[3])) for r in got.collect())


def test_windows_at_sorts_a_series_once_for_all_origins(spark):
    from blockcast.operators.windows import windows_at
    panel = spark.range(60).select(F.lit("a").alias("series_id"), F.col("id").alias("hours_from_start"), F.rand(1).alias("y"))
    found = windows_at(panel, panel.select("series_id", F.col("hours_from_start").alias("origin")), 12, 4)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("windowspecdefinition(") == 1 and plan.count("Aggregate [") == 1 and found.count() == 60


def test_meter_outages_against_python(spark, sf001):
    from blockcast.plans import electricity
    panel = electricity.trim_active_range(spark, sf001).toPandas()
    zero = electricity.zero_to_null(spark, sf001).toPandas()
    out = {r["consumer_id"]: r for r in electricity.meter_outages(spark, sf001).collect()}
    assert set(out) == set(panel["consumer_id"])
    for cid, g in panel.groupby("consumer_id"):
        g = g.sort_values("time")
        z = zero[zero["consumer_id"] == cid].set_index("time")["mean"]
        flags = [bool(np.isnan(z.loc[t])) if z.loc[t] is not None else True for t in g["time"]]
        longest, cur = 0, 0
        for f in flags:
            cur = cur + 1 if f else 0
            longest = max(longest, cur)
        r = out[cid]
        assert (r["hours"], r["outage_hours"], r["longest_outage"]) == (len(g), sum(flags), longest)
