"""Jobs over the wide monthly traffic table: melting, month indexes, coverage and the
per-station normaliser."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockcast.functions.numeric import safe_scale
from blockcast.functions.time import epoch_seconds as epoch_seconds_expr
from blockcast.session import dataset_store
from blockcast.sources import traffic
from blockcast.sources.tables import TRAFFIC_WIDE, read_table

FIRST_YEAR, LAST_YEAR = 2013, 2023
TRAIN_LAST_IDX = 120


def _wide(spark, data_dir):
    return traffic.unique_stations(read_table(spark, data_dir, TRAFFIC_WIDE))


def long_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.melt_months(_wide(spark, data_dir))


def melt_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-month rows of every month column, NULL volumes kept, station attributes carried."""
    return long_months(spark, data_dir)


def month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted station-months numbered from 1 at January of the first year with any count."""
    m = long_months(spark, data_dir).filter(F.col("volume").isNotNull())
    min_year = m.agg(F.min(F.year("month"))).first()[0]
    return m.select("station_no", "month",
                    ((F.year("month") - F.lit(min_year)) * 12 + F.month("month")).cast("int").alias("time_idx"))


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month column as Unix seconds of its first instant (no zone offset)."""
    cols = traffic.month_columns(read_table(spark, data_dir, TRAFFIC_WIDE))
    months = spark.createDataFrame([(c,) for c in cols], "col string")
    return months.select(F.to_date(F.substring("col", 3, 6), "yyyyMM").alias("month")).select(
        "month", epoch_seconds_expr("month").cast("bigint").alias("epoch_seconds"))


def monthly_panel(spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR,
                  last_year: int = LAST_YEAR) -> DataFrame:
    """Stations counted in every month of ``first_year``..``last_year`` with a 1-based index.

    Completeness is a row-wise test on the wide table, before melting, so only complete
    stations are unpivoted and no aggregate or join is needed."""
    wide = _wide(spark, data_dir)
    cols = [c for c in traffic.month_columns(wide) if first_year <= int(c[2:6]) <= last_year]
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    kept = wide.filter(complete).select(*traffic.STATION_ATTRS, *cols)
    m = traffic.melt_months(kept)
    return m.select(
        "station_no", "month", "volume",
        ((F.year("month") - first_year) * 12 + F.month("month")).cast("int").alias("time_idx"),
        "route", "section_name", "lanes", "address")


def traffic_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long panel of stations counted every month from 2013 to 2023."""
    return monthly_panel(spark, data_dir)


def full_history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with all 132 months of 2013-2023 counted, with first and last volume."""
    p = monthly_panel(spark, data_dir)
    return p.groupBy("station_no").agg(F.min_by("volume", "time_idx").alias("first_volume"),
                                       F.max_by("volume", "time_idx").alias("last_volume"))


def coverage_by_start_year(spark: SparkSession, data_dir: str, first_year: int = 2007,
                           last_year: int = LAST_YEAR) -> DataFrame:
    """For each start year, stations with no gap from its January through the last December."""
    m = long_months(spark, data_dir).filter(F.year("month") <= last_year)
    per_station = m.groupBy("station_no").agg(
        F.max(F.when(F.col("volume").isNull(), F.year("month"))).alias("_gap_year"))
    starts = per_station.select(F.coalesce(F.col("_gap_year") + 1, F.lit(first_year)).alias("start_year"))
    counts = starts.groupBy("start_year").agg(F.count(F.lit(1)).alias("_n"))
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("start_year"))
    w = Window.orderBy("start_year").rowsBetween(Window.unboundedPreceding, 0)  # 17 rows
    return years.join(counts, "start_year", "left").select(
        "start_year", F.sum(F.coalesce("_n", F.lit(0))).over(w).cast("bigint").alias("stations"))


def station_stats(panel: DataFrame, train_last: int = TRAIN_LAST_IDX) -> DataFrame:
    return panel.filter(F.col("time_idx") <= train_last).groupBy("station_no").agg(
        F.avg("volume").alias("center"), F.stddev_samp("volume").alias("_sd"))


def group_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station centre and scale of volume fitted on training months; stored for scoring."""
    st = station_stats(monthly_panel(spark, data_dir)).select(
        "station_no", "center", safe_scale("_sd").alias("scale"))
    st.write.mode("overwrite").parquet(dataset_store(spark, data_dir, "models", "traffic_normalizer"))
    return st


def zscore_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume standardised per station with training-month mean and sample deviation."""
    p = monthly_panel(spark, data_dir)
    st = station_stats(p)
    return p.join(st, "station_no", "left").select(
        "station_no", "month",
        F.when((F.col("_sd") == 0) | F.col("_sd").isNull(), F.lit(None).cast("double"))
        .otherwise((F.col("volume") - F.col("center")) / F.col("_sd")).alias("z"))
