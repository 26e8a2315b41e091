"""Completeness and profiling of delivered series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hours_per_day(raw: DataFrame, series: str = "block_code", day: str = "base_date",
                  hour: str = "time_slot") -> DataFrame:
    """Distinct hours and line count per series and day."""
    # distinct (series, day, hour) first: a two-level aggregate that combines map-side
    per_hour = raw.groupBy(series, day, hour).agg(F.count(F.lit(1)).alias("_n"))
    return per_hour.groupBy(series, day).agg(F.count(F.lit(1)).alias("hours"),
                                              F.sum("_n").alias("lines"))


def incomplete_days(hpd: DataFrame, expected: int = 24) -> DataFrame:
    """Series-days whose distinct hour count is not ``expected``."""
    return hpd.filter(F.col("hours") != expected)


def eligible_series(raw: DataFrame, anchor_date: str = "20240219", expected: int = 24,
                    series: str = "block_code", day: str = "base_date",
                    hour: str = "time_slot") -> DataFrame:
    """Series present on the anchor day with exactly ``expected`` distinct hours on every day
    they appear (absent days do not count).  Returns one column, ``census_id``."""
    hpd = hours_per_day(raw, series, day, hour)
    per_series = hpd.groupBy(series).agg(
        F.max(F.when(F.col(day) == anchor_date, 1).otherwise(0)).alias("_anchor"),
        F.min(F.when(F.col("hours") == expected, 1).otherwise(0)).alias("_complete"))
    return (per_series.filter((F.col("_anchor") == 1) & (F.col("_complete") == 1))
            .select(F.col(series).alias("census_id")))


def span_days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every calendar date from ``first`` to ``last`` as ``yyyyMMdd`` text."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("d")).select(
        F.date_format("d", "yyyyMMdd").alias("base_date"))


def strict_eligible_series(raw: DataFrame, days: DataFrame, expected: int = 24,
                           series: str = "block_code") -> DataFrame:
    """Series with ``expected`` distinct hours on every day of ``days`` (absent days fail)."""
    hpd = hours_per_day(raw.join(F.broadcast(days), "base_date", "left_semi"), series)
    n_days = days.count()  # a handful of calendar days, bounded by the span
    return (hpd.filter(F.col("hours") == expected).groupBy(series)
            .agg(F.count(F.lit(1)).alias("_days"))
            .filter(F.col("_days") == n_days).select(F.col(series).alias("census_id")))


def profile_columns(df: DataFrame) -> DataFrame:
    """Rows, nulls and non-nulls of every column, from one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    stats = df.agg(*aggs)
    stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
    return stats.selectExpr("_rows", f"stack({len(df.columns)}, {stack}) as (`column`, nulls)").select(
        "column", F.col("_rows").alias("rows"), "nulls", (F.col("_rows") - F.col("nulls")).alias("non_nulls"))
