"""History / horizon windows cut from gap-filled panels.

A panel is first gap-filled (one row per index between a series' first and last row), so a
rows frame equals an index frame.  Windows then come from one shuffle by series and one sort:
``collect_list`` over a trailing frame gives the history, over a leading frame the future.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockcast.functions.numeric import safe_scale
from blockcast.operators.panels import fill_missing_steps


def cut_windows(filled: DataFrame, history: int, horizon: int, min_history: int,
                series: str = "series_id", idx: str = "hours_from_start", y: str = "y",
                need_future: bool = True) -> DataFrame:
    """One row per origin with at least ``min_history`` rows at or before it (counted from
    the series' first row) and, when ``need_future``, ``horizon`` rows after it:
    series_id, origin, history_length, history (oldest first), future."""
    w = Window.partitionBy(series).orderBy(idx)
    out = filled.select(
        F.col(series).alias("series_id"), F.col(idx).alias("origin"),
        F.row_number().over(w).alias("_n"),
        F.collect_list(y).over(w.rowsBetween(-(history - 1), 0)).alias("history"),
        F.collect_list(y).over(w.rowsBetween(1, horizon)).alias("future"))
    out = out.filter(F.col("_n") >= min_history)
    if need_future:
        out = out.filter(F.size("future") == horizon)
    return out.select("series_id", F.col("origin").cast("bigint"), F.size("history").cast("int").alias("history_length"),
                      "history", "future")


def windows_at(panel: DataFrame, origins: DataFrame, history: int, horizon: int,
               with_future: bool = False, min_history: int = 1, series: str = "series_id",
               idx: str = "hours_from_start", y: str = "y") -> DataFrame:
    """Windows of chosen (series_id, origin) pairs only.

    Each series is gap-filled and put into one row once, however many origins it has, so histories equal those of
    ``cut_windows``; every origin then only copies its own ``history`` values, and the next ``horizon`` when ``with_future``."""
    o = origins.select(F.col("series_id"), F.col("origin").cast("bigint").alias("origin"))
    rows = fill_missing_steps(panel, series, idx, y).groupBy(F.col(series).alias("series_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(idx).cast("bigint").alias("at"), F.col(y).alias("v")))).alias("_rows"))
    rows = rows.select("series_id", F.col("_rows")[0]["at"].alias("_first"), F.transform("_rows", lambda r: r["v"]).alias("_y"))
    n = (F.col("origin") - F.col("_first") + 1).cast("int")  # rows up to the origin
    begin = F.greatest(n - history + 1, F.lit(1))
    found = rows.join(o, "series_id").filter((n >= max(min_history, 1)) & (n <= F.size("_y")))
    if with_future:
        found = found.filter(n + horizon <= F.size("_y"))
    out = found.select("series_id", "origin", F.slice("_y", begin, n - begin + 1).alias("history"),
                       F.slice("_y", n + 1, F.lit(horizon if with_future else 0)).alias("future"))
    return out.select("series_id", "origin", F.size("history").cast("int").alias("history_length"), "history", "future")


def window_origins(panel: DataFrame, cutoff: int, horizon: int, min_history: int, series: str = "series_id",
                   idx: str = "hours_from_start") -> DataFrame:
    """The (series_id, origin) pairs that ``cut_windows`` gives for the gap-filled rows up to ``cutoff``, from each series' bounds."""
    bounds = panel.groupBy(F.col(series).alias("series_id")).agg(F.min(idx).alias("first"), F.least(F.max(idx), F.lit(cutoff)).alias("last"))
    first, last = F.col("first") + min_history - 1, F.col("last") - horizon
    return bounds.filter(first <= last).select("series_id", F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"))).alias("origin"))


def series_stats(panel: DataFrame, cutoff: int | None, value: str = "y", series: str = "series_id",
                 idx: str = "hours_from_start") -> DataFrame:
    """Per series mean and sample deviation of ``value`` over rows up to ``cutoff``,
    or over all rows without one (scale 1 when the deviation is 0 or undefined)."""
    rows = panel if cutoff is None else panel.filter(F.col(idx) <= cutoff)
    return rows.groupBy(F.col(series).alias("series_id")).agg(
        F.avg(value).alias("center"), safe_scale(F.stddev_samp(value)).alias("scale"))


def window_features(windows: DataFrame, stats: DataFrame, horizon: int) -> DataFrame:
    """Per window: encoder length, the series' centre and scale, and relative positions
    from ``1 - encoder_length`` to ``horizon``."""
    return windows.join(stats, "series_id", "left").select(
        "series_id", "origin", F.col("history_length").alias("encoder_length"), "center", "scale",
        F.sequence(F.lit(1) - F.col("history_length"), F.lit(horizon)).alias("relative_idx"))


def gap_filled(panel: DataFrame, series: str = "series_id", idx: str = "hours_from_start",
               y: str = "y") -> DataFrame:
    return fill_missing_steps(panel, series, idx, y)
