"""Time bounds of the three panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockcast.plans import electricity, population, traffic


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First time, last time and largest index of the population, electricity and traffic panels."""
    p = population.load_panel(spark, data_dir).agg(
        F.lit("population").alias("panel"), F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.max("hours_from_start").alias("max_index"))
    e = electricity.electricity_panel(spark, data_dir).agg(
        F.lit("electricity").alias("panel"), F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.max("hours_from_start").alias("max_index"))
    t = traffic.monthly_panel(spark, data_dir).agg(
        F.lit("traffic").alias("panel"), F.min("month").cast("timestamp_ntz").alias("first_time"),
        F.max("month").cast("timestamp_ntz").alias("last_time"), F.max("time_idx").cast("bigint").alias("max_index"))
    return p.unionByName(e).unionByName(t)
