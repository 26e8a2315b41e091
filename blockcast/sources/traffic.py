"""Wide monthly traffic table: station attributes then one ``v_yyyyMM`` column per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATION_ATTRS = ["station_no", "route", "section_name", "lanes", "address"]


def month_columns(wide: DataFrame, prefix: str = "v_") -> list[str]:
    return [c for c in wide.columns if c.startswith(prefix)]


def unique_stations(wide: DataFrame) -> DataFrame:
    """Stations once: rows equal in station_no are identical copies."""
    return wide.dropDuplicates(["station_no"])


def melt_months(wide: DataFrame, prefix: str = "v_") -> DataFrame:
    """Station-month rows with ``month`` the first day of ``yyyyMM``; NULL volumes kept."""
    cols = month_columns(wide, prefix)
    long = wide.unpivot(STATION_ATTRS, cols, "_col", "volume")
    return long.select(*STATION_ATTRS, F.to_date(F.substring("_col", len(prefix) + 1, 6), "yyyyMM").alias("month"),
                       F.col("volume").cast("double").alias("volume"))
