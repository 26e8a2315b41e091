"""Panel operators: hourly resampling, active-range trimming, gap filling and month indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def hour_bin(ts: str) -> F.Column:
    """Index of the hour bin [h, h+1) holding ``ts`` (hours since 1970, floored)."""
    return F.floor(F.timestamp_diff("SECOND", _epoch(), F.col(ts)) / F.lit(3600)).cast("bigint")


def bin_time(idx: str) -> F.Column:
    return F.timestamp_add("HOUR", F.col(idx), _epoch())


def hourly_means(readings: DataFrame, series: str = "consumer_id", value: str = "reading",
                 ts: str = "stamp") -> DataFrame:
    """Hourly mean of each series over every hour bin from its first to its last stamp.
    Empty bins are present with a NULL mean; ``n`` counts the non-null readings used.

    Readings are shuffled once, by series: the per-bin aggregate, the gap filling and any
    later per-series window reuse that partitioning.  (Every meter of a sheet has a row at
    every stamp of the sheet, so a meter's span is its sheet's span.)"""
    r = readings.withColumn("_bin", hour_bin(ts)).repartition(series)
    means = r.groupBy(series, "_bin").agg(F.avg(value).alias("mean"), F.count(value).alias("n"))
    w = Window.partitionBy(series).orderBy("_bin")
    marked = means.withColumn("_next", F.lead("_bin").over(w))
    filled = marked.select(series, "_bin", "mean", "n",
                           F.explode(F.sequence(F.col("_bin"), F.coalesce(F.col("_next") - 1, F.col("_bin")))).alias("_b"))
    present = F.col("_b") == F.col("_bin")
    return filled.select(series, F.col("_b").alias("_bin"), bin_time("_b").alias("time"),
                         F.when(present, F.col("mean")).alias("mean"),
                         F.when(present, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("n"))


def trim_active_range(df: DataFrame, series: str, order: str, value: str) -> DataFrame:
    """Keep each series from its first to its last non-null ``value``; NULLs inside become 0.
    A series without a non-null value has no rows."""
    w = Window.partitionBy(series)
    active = F.when(F.col(value).isNotNull(), F.col(order))
    return (df.withColumn("_first", F.min(active).over(w)).withColumn("_last", F.max(active).over(w))
            .filter((F.col(order) >= F.col("_first")) & (F.col(order) <= F.col("_last")))
            .withColumn(value, F.coalesce(F.col(value), F.lit(0.0))).drop("_first", "_last"))


def fill_missing_steps(panel: DataFrame, series: str = "series_id", idx: str = "hours_from_start",
                       value: str = "y") -> DataFrame:
    """Every index from each series' first to last row; a missing index takes the value of
    the nearest earlier present one and is marked ``filled``.

    Each present row emits the indexes up to (not including) the next present row, so the
    work stays one shuffle by series and one sort, with no join."""
    w = Window.partitionBy(series).orderBy(idx)
    nxt = F.lead(F.col(idx)).over(w)
    return (panel.select(series, idx, value).withColumn("_next", nxt)
            .select(series, value, F.col(idx).alias("_at"),
                    F.explode(F.sequence(F.col(idx), F.coalesce(F.col("_next") - 1, F.col(idx)))).alias(idx))
            .select(series, idx, value, (F.col(idx) != F.col("_at")).alias("filled")))
