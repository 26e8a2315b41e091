"""Reference forecasts: last value and per-hour seasonal profile quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The seven quantile levels every forecast reports.
QUANTILES = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)


def global_max(df: DataFrame, col: str) -> int | None:
    """Largest value of ``col``: one scalar brought to the driver."""
    return df.agg(F.max(col)).first()[0]


def steps_column(horizon: int) -> object:
    return F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")


def last_before(panel: DataFrame, cutoff: int, series: str = "series_id",
                idx: str = "hours_from_start", y: str = "y") -> DataFrame:
    """Per series, ``y`` at its largest index not above ``cutoff``."""
    return (panel.filter(F.col(idx) <= cutoff).groupBy(series)
            .agg(F.max_by(F.col(y), F.col(idx)).alias("last"), F.max(idx).alias("last_idx")))


def naive_forecast(panel: DataFrame, cutoff: int, horizon: int = 24, series: str = "series_id",
                   idx: str = "hours_from_start", y: str = "y") -> DataFrame:
    """Repeat each series' last value at or before ``cutoff`` over steps 1..horizon."""
    last = last_before(panel, cutoff, series, idx, y)
    return last.select(
        F.col(series).alias("series_id"), F.lit(cutoff).cast("bigint").alias("origin"),
        steps_column(horizon), F.col("last").alias("value")).select(
        "series_id", "origin", F.col("step").cast("int"),
        (F.col("origin") + F.col("step")).cast("bigint").alias("time_idx"), "value")


def naive_scores(panel: DataFrame, cutoff: int, series: str = "series_id",
                 idx: str = "hours_from_start", y: str = "y") -> DataFrame:
    """Per series with rows on both sides of ``cutoff``: rows after it and the mean absolute
    error of the last value before it.  One shuffle: the rows after the cutoff (at most the
    horizon per series) travel in the aggregate buffer."""
    agg = panel.groupBy(series).agg(
        F.max_by(F.when(F.col(idx) <= cutoff, F.col(y)), F.when(F.col(idx) <= cutoff, F.col(idx))).alias("last"),
        F.count_if(F.col(idx) <= cutoff).alias("_hist"),
        F.collect_list(F.when(F.col(idx) > cutoff, F.col(y))).alias("_test"))
    return (agg.filter((F.col("_hist") > 0) & (F.size("_test") > 0))
            .select(F.col(series).alias("series_id"), F.size("_test").cast("bigint").alias("n"),
                    (F.aggregate("_test", F.lit(0.0), lambda acc, v: acc + F.abs(v - F.col("last")))
                     / F.size("_test")).alias("mae")))


def align(forecast: DataFrame, panel: DataFrame, series: str = "series_id",
          idx: str = "hours_from_start", y: str = "y") -> DataFrame:
    """Pair forecasts with actuals at the same series and index (inner join)."""
    actual = panel.select(F.col(series).alias("series_id"), F.col(idx).alias("time_idx"),
                          F.col(y).alias("actual"))
    return forecast.join(actual, ["series_id", "time_idx"], "inner")


def seasonal_profile(panel: DataFrame, cutoff: int, season: int = 24,
                     quantiles: Sequence[float] = QUANTILES, series: str = "series_id",
                     idx: str = "hours_from_start", y: str = "y") -> DataFrame:
    """Per series and position in the season, exact quantiles (linear interpolation at
    (n-1)q) of the training values.  Groups hold one value per past season, so they stay small."""
    train = panel.filter(F.col(idx) <= cutoff).withColumn("_pos", F.pmod(F.col(idx), F.lit(season)))
    return (train.groupBy(series, "_pos")
            .agg(F.percentile(F.col(y), F.array(*[F.lit(q) for q in quantiles])).alias("_qs")))


def seasonal_profile_forecast(panel: DataFrame, cutoff: int, horizon: int = 24, season: int = 24,
                              quantiles: Sequence[float] = QUANTILES, series: str = "series_id",
                              idx: str = "hours_from_start", y: str = "y") -> DataFrame:
    """Quantile forecasts for steps 1..horizon after ``cutoff`` from the seasonal profile,
    with the actual value where one exists."""
    prof = seasonal_profile(panel, cutoff, season, quantiles, series, idx, y)
    qarr = F.array(*[F.lit(q) for q in quantiles])
    # steps s in 1..horizon whose index cutoff + s falls on this position of the season
    first = F.pmod(F.col("_pos") - F.lit(cutoff) - 1, F.lit(season)) + 1
    steps = (prof.select(F.col(series).alias("series_id"), "_qs", first.alias("_first"))
             .filter(F.col("_first") <= horizon)
             .withColumn("step", F.explode(F.sequence(F.col("_first"), F.lit(horizon), F.lit(season))))
             .withColumn("time_idx", (F.lit(cutoff) + F.col("step")).cast("bigint")))
    rows = steps.select("series_id", F.col("step").cast("int"), "time_idx",
                        F.explode(F.arrays_zip(qarr.alias("quantile"), F.col("_qs").alias("value"))).alias("_z"))
    actual = panel.filter(F.col(idx) > cutoff).select(
        F.col(series).alias("series_id"), F.col(idx).alias("time_idx"), F.col(y).alias("actual"))
    return (rows.select("series_id", "step", "time_idx", F.col("_z.quantile").alias("quantile"),
                        F.col("_z.value").alias("value"))
            .join(actual, ["series_id", "time_idx"], "left")
            .select("series_id", "step", "time_idx", "quantile", "value", "actual"))


def pinball(actual, value, q):
    e = actual - value
    return F.greatest(q * e, (q - F.lit(1.0)) * e)
