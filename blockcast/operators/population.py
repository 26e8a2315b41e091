"""Cleaning raw population lines: first line per block-hour, curated layout and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockcast.functions import bands
from blockcast.functions.time import POPULATION_ORIGIN, calendar_columns, compose_time, days_since, hours_since

BLOCK_HOUR = ("block_code", "base_date", "time_slot")


def first_line_per_block_hour(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One line per (block_code, base_date, time_slot): the one with the smallest line_id.

    Implemented as an aggregate of ``min(struct(line_id, ...))`` rather than a ranking window,
    so Spark combines map-side before the shuffle and never sorts whole groups; a block-hour
    delivered many times costs one buffer, not one sorted run.
    """
    cols = keep if keep is not None else [c for c in raw.columns if c not in BLOCK_HOUR]
    cols = [c for c in cols if c != "line_id"]
    packed = F.struct(F.col("line_id"), *[F.col(c) for c in cols]).alias("_first")
    return (raw.groupBy(*BLOCK_HOUR).agg(F.min(packed).alias("_first"))
            .select(*BLOCK_HOUR, "_first.line_id", *[F.col(f"_first.{c}") for c in cols]))


def curated_rows(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The 20-column curated layout: time, district, block, total (masked as 2) and the 16
    merged decade bands (masked counts as 2, rounded half up to 4 places)."""
    return lines.select(
        compose_time("base_date", "time_slot").alias("time"),
        F.col("adm_code").alias("adm_id"),
        F.col("block_code").alias("census_id"),
        bands.filled("total_pop").alias("xpop_total"),
        *bands.merged_bands(),
        *[F.col(c) for c in (extra or [])],
    )


CURATED_COLUMNS = (["time", "adm_id", "census_id", "xpop_total"] + bands.merged_band_names())


def curated_block_hours(raw: DataFrame) -> DataFrame:
    """Curated rows of the first line of every block-hour."""
    return curated_rows(first_line_per_block_hour(raw))


def population_panel(raw: DataFrame, origin=POPULATION_ORIGIN) -> DataFrame:
    """The long population panel: one row per block-hour, ``series_id``, ``time``, ``y``
    (total, masked as 2), ``hours_from_start``, plus the line's district.

    Repeats of a block-hour carry equal counts, so the first line stands for all of them.
    """
    # min_by per column hash-aggregates (a struct buffer would force a sort-based aggregate);
    # Catalyst drops the district when a caller does not use it
    first = raw.groupBy(*BLOCK_HOUR).agg(F.min_by("total_pop", "line_id").alias("total_pop"),
                                         F.min_by("adm_code", "line_id").alias("adm_code"))
    t = compose_time("base_date", "time_slot")
    return first.select(
        F.col("block_code").alias("series_id"),
        t.alias("time"),
        bands.filled("total_pop").alias("y"),
        hours_since(t, origin).alias("hours_from_start"),
        F.col("adm_code"),
    )


def feature_panel(panel: DataFrame, origin=POPULATION_ORIGIN) -> DataFrame:
    """Model inputs of each panel row: elapsed indexes and calendar features."""
    cal = calendar_columns("time")
    return panel.select(
        F.col("y").alias("xpop"),
        F.col("series_id").alias("census_id"),
        F.col("hours_from_start"),
        days_since("time", origin).alias("days_from_start"),
        F.col("time").alias("date"),
        cal["hour"].alias("hour"), cal["day"].alias("day"),
        cal["day_of_week"].alias("day_of_week"), cal["month"].alias("month"),
    )
