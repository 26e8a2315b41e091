"""Star-schema loading: a block dimension with surrogate keys and fact rows that reference it.

Dimension work touches one row per block, never one per fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_codes(ids: DataFrame, id_col: str, code_col: str, offset: int | None = 0) -> DataFrame:
    """Number distinct ids 1, 2, ... in ascending id order (plus ``offset``).

    Ids are dealt out by range and numbered inside each range; the numbers of ids in the ranges
    before are added. Only those numbers, one a range, come together."""
    dealt = ids.select(id_col).distinct().repartitionByRange(id_col)
    dealt = dealt.withColumn("_range", F.spark_partition_id()).checkpoint()
    before, start = [], offset or 0
    for row in dealt.groupBy("_range").count().orderBy("_range").collect():
        before.append((row["_range"], start))
        start += row["count"]
    starts = dealt.sparkSession.createDataFrame(before, "_range int, _start bigint")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(id_col))
    return dealt.join(F.broadcast(starts), "_range").select(id_col, (place + F.col("_start")).alias(code_col))


def first_district(lines: DataFrame, block: str = "block_code", district: str = "adm_code") -> DataFrame:
    """Per block, the district of its line with the smallest line_id (combined map-side)."""
    return lines.groupBy(block).agg(F.min_by(F.col(district), F.col("line_id")).alias("first_adm"),
                                    F.min("line_id").alias("first_line"))


def new_dimension_rows(dim: DataFrame, lines: DataFrame, keys_after: int) -> DataFrame:
    """Dimension rows for blocks of ``lines`` that ``dim`` lacks: the first district seen and
    fresh keys above ``keys_after``."""
    fresh = first_district(lines).select(F.col("block_code").alias("census_id"), F.col("first_adm").alias("adm_id")).join(
        dim.select("census_id"), "census_id", "left_anti").checkpoint()
    keyed = dense_codes(fresh, "census_id", "pop_id", offset=keys_after)
    return keyed.join(fresh, "census_id").select(F.col("pop_id").cast("bigint"), "adm_id", "census_id")


def attach_keys(block_hours: DataFrame, dim: DataFrame) -> DataFrame:
    """Left join of block-hours to dimension keys on (adm_id, census_id)."""
    return block_hours.join(dim.select("pop_id", "adm_id", "census_id"), ["adm_id", "census_id"], "left")


def split_moved(block_hours: DataFrame, dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts joined to their dimension row, and rejects: block-hours whose block is held
    under another district."""
    d = dim.select(F.col("pop_id").alias("pop_info_id"), F.col("adm_id").alias("_home"), "census_id")
    j = block_hours.join(d, "census_id", "left")
    facts = j.filter(F.col("_home") == F.col("adm_id")).drop("_home")
    rejects = j.filter(F.col("_home").isNull() | (F.col("_home") != F.col("adm_id"))).withColumn(
        "reason", F.when(F.col("_home").isNull(), "unknown block").otherwise(
            F.concat(F.lit("block registered under district "), F.col("_home"))))
    return facts, rejects.drop("pop_info_id")


def district_periods(block_hours: DataFrame, registry: DataFrame) -> DataFrame:
    """``block_hours`` with the number of the period of one district that each belongs to, and a row without a
    time for each registered block, which opens period 1. A block's rows are bounded by the time span."""
    first = registry.groupBy("census_id").agg(F.min_by("adm_id", "pop_id").alias("adm_id"), F.min("pop_id").alias("pop_id"))
    rows = block_hours.unionByName(first, allowMissingColumns=True)
    order = Window.partitionBy("census_id").orderBy(F.col("time").asc_nulls_first())
    opens = (~F.col("adm_id").eqNullSafe(F.lag("adm_id").over(order)) | (F.row_number().over(order) == 1)).cast("int")
    return rows.withColumn("opens", opens).withColumn("period", F.sum("opens").over(order).cast("int")).drop("opens")
