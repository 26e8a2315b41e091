"""Wide electricity sheets: one line per 15-minute step, one text column per meter with a
decimal comma."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockcast.functions.numeric import decimal_comma
from blockcast.functions.time import parse_stamp


def meter_columns(sheets: DataFrame, prefix: str = "mt_") -> list[str]:
    return [c for c in sheets.columns if c.startswith(prefix)]


def unique_lines(sheets: DataFrame) -> DataFrame:
    """One line per (sheet_id, stamp_text): repeated lines of a sheet are copies, the one
    with the smallest line_id stands for them (aggregated map-side)."""
    cols = [c for c in sheets.columns if c not in ("sheet_id", "stamp_text", "line_id")]
    first = F.min(F.struct("line_id", *cols)).alias("_f")
    return sheets.groupBy("sheet_id", "stamp_text").agg(first).select(
        "sheet_id", "stamp_text", "_f.line_id", *[F.col(f"_f.{c}") for c in cols])


def valid_sheets(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of sheets whose stamps all parse, and the rejected sheets with their bad lines."""
    stamped = sheets.withColumn("stamp", parse_stamp("stamp_text"))
    bad = stamped.groupBy("sheet_id").agg(F.count_if(F.col("stamp").isNull()).alias("bad_stamps"))
    bad = bad.filter(F.col("bad_stamps") > 0)
    good = stamped.join(bad.select("sheet_id"), "sheet_id", "left_anti")
    return good, bad


def readings_long(lines: DataFrame, prefix: str = "mt_") -> DataFrame:
    """One row per line and meter column: consumer_id = sheet_id ':' column, the parsed
    stamp and the reading (decimal comma as point, NULL stays NULL)."""
    meters = meter_columns(lines, prefix)
    long = lines.unpivot(["line_id", "sheet_id", "stamp"], meters, "meter", "text")
    return long.select("line_id", "sheet_id",
                       F.concat(F.col("sheet_id").cast("string"), F.lit(":"), F.col("meter")).alias("consumer_id"),
                       "stamp", decimal_comma("text").alias("reading"))
