"""Star-schema loads of hourly population: a block dimension (``pop_info``) with surrogate
keys, flat and array fact tables (``pop_detail``) and a reject table for moved blocks.

Loads are idempotent: the dimension only gains blocks it lacks, facts are appended only for
(pop_info_id, pop_time) pairs not yet stored, so a rerun adds nothing.  A load computes its input
once, writes dimension rows before any fact references them, and commits all its tables together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockcast.functions import bands
from blockcast.operators import population as pop
from blockcast.operators import star
from blockcast.plans.ingest import archive_lines
from blockcast.session import dataset_store
from blockcast.sources.batches import BatchTables
from blockcast.sources.tables import BLOCK_REGISTRY, POP_HOURLY_RAW, read_table

DIM_COLUMNS = ["pop_id", "adm_id", "census_id"]


def _raw(spark, data_dir):
    return read_table(spark, data_dir, POP_HOURLY_RAW)


def _registry(spark, data_dir):
    return read_table(spark, data_dir, BLOCK_REGISTRY)


def fact_band_columns() -> list[str]:
    return [c.replace("xpop_", "pop_").replace("70over", "over70") for c in bands.merged_band_names()]


def star_tables(spark: SparkSession, data_dir: str, namespace: str = "star") -> BatchTables:
    """The stored dimension, facts and rejects."""
    bands_ddl = ", ".join(f"{c} double" for c in fact_band_columns())
    fact = "pop_info_id bigint, pop_time timestamp_ntz, pop_total double"
    moved = "census_id string, adm_id string, time timestamp_ntz, xpop_total double, reason string"
    return BatchTables(
        spark, dataset_store(spark, data_dir, namespace),
        {"pop_info": "pop_id bigint, adm_id string, census_id string", "pop_detail_flat": f"{fact}, {bands_ddl}",
         "pop_detail_arrays": f"{fact}, pop_m array<double>, pop_f array<double>", "rejects": moved, "rejects_moved": moved},
        {"pop_detail_flat": "pop_time", "pop_detail_arrays": "pop_time", "rejects": "time", "rejects_moved": "time"})


def load_dimension(tables: BatchTables, registry: DataFrame, lines: DataFrame) -> tuple[int, DataFrame]:
    """Get-or-create, in a new batch left open: add the blocks of ``registry`` that the stored dimension lacks,
    with their own keys, then one row per block of ``lines`` that neither has (first district seen, a key from
    the batch's own range). Stored keys never change. Returns the batch and the whole dimension."""
    dim = tables.read("pop_info")
    largest = registry.select("pop_id").unionByName(dim.select("pop_id")).agg(F.max("pop_id")).first()[0]
    batch = tables.begin(above=largest or 0)
    added = registry.select(*DIM_COLUMNS).join(dim, "census_id", "left_anti").select(*DIM_COLUMNS)
    known = dim.unionByName(added)
    fresh = star.new_dimension_rows(known, lines, tables.keys_after(batch))
    return batch, dim.unionByName(tables.append(batch, "pop_info", added.unionByName(fresh)))


def append_new(tables: BatchTables, batch: int, table: str, rows: DataFrame, keys: list[str], months: list[str]) -> None:
    """Append the rows whose ``keys`` aren't stored yet. ``months`` are those of ``rows``; only these are read."""
    stored = tables.read(table, months)
    tables.append(batch, table, rows.join(stored.select(*keys), keys, "left_anti").select(rows.columns))


def months_of(rows: DataFrame, time_col: str = "time") -> list[str]:
    """The months (``yyyyMM``) that one load touches."""
    return [r[0] for r in rows.select(F.date_format(time_col, "yyyyMM")).distinct().collect()]


def upsert_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows unchanged plus one new row per unregistered block, stored idempotently."""
    reg = _registry(spark, data_dir)
    tables = star_tables(spark, data_dir)
    batch, dim = load_dimension(tables, reg, _raw(spark, data_dir))
    tables.commit(batch)
    known = reg.select("census_id", F.lit(False).alias("is_new"))
    return dim.join(known, "census_id", "left").select(
        "pop_id", "adm_id", "census_id", F.coalesce("is_new", F.lit(True)).alias("is_new"))


def new_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-block pairs of the lines that the registry does not hold."""
    raw, reg = _raw(spark, data_dir), _registry(spark, data_dir)
    pairs = raw.groupBy(F.col("adm_code").alias("adm_id"), F.col("block_code").alias("census_id")).agg(
        F.min("line_id").alias("first_line"))
    missing = pairs.join(reg.select("adm_id", "census_id"), ["adm_id", "census_id"], "left_anti")
    blocks = reg.select("census_id").distinct().withColumn("known_block", F.lit(True))
    return missing.join(blocks, "census_id", "left").select(
        "adm_id", "census_id", F.coalesce("known_block", F.lit(False)).alias("known_block"), "first_line")


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows whose district-block pair occurs in the lines (semi-join)."""
    raw, reg = _raw(spark, data_dir), _registry(spark, data_dir)
    pairs = raw.select(F.col("adm_code").alias("adm_id"), F.col("block_code").alias("census_id"))
    return reg.join(pairs, ["adm_id", "census_id"], "left_semi").select(
        "pop_id", "adm_id", "census_id", "registered_at")


def attach_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry keys attached to block-hours by (district, block); NULL when unregistered."""
    cur = pop.curated_block_hours(_raw(spark, data_dir)).select("census_id", "adm_id", "time")
    return star.attach_keys(cur, _registry(spark, data_dir)).select("census_id", "adm_id", "time", "pop_id")


def reject_moved_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block-hours filed under a district other than the block's home district (registry,
    else first line), grouped per block and district; the lines go to a reject table."""
    raw, reg = _raw(spark, data_dir), _registry(spark, data_dir)
    first = star.first_district(raw)
    home = first.join(reg.select(F.col("census_id").alias("block_code"), F.col("adm_id").alias("_reg")),
                      "block_code", "left").select(
        F.col("block_code").alias("census_id"), F.coalesce("_reg", "first_adm").alias("home_adm_id"))
    cur = pop.curated_block_hours(raw)
    moved = cur.join(home, "census_id").filter(F.col("adm_id") != F.col("home_adm_id"))
    moved = moved.withColumn("reason", F.concat(F.lit("block home district is "), F.col("home_adm_id"))).checkpoint()
    tables = star_tables(spark, data_dir)
    batch = tables.begin()
    append_new(tables, batch, "rejects_moved", moved.select("census_id", "adm_id", "time", "xpop_total", "reason"),
               ["census_id", "time", "adm_id"], months_of(moved))
    tables.commit(batch)
    return moved.groupBy("census_id", F.col("adm_id").alias("adm_code"), "home_adm_id").agg(
        F.count(F.lit(1)).alias("hours"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))


def _star_load(spark: SparkSession, data_dir: str, first_lines: DataFrame, arrays: bool, namespace: str = "star") -> DataFrame:
    """Loads the first line of every block-hour; returns the facts among them."""
    tables = star_tables(spark, data_dir, namespace)
    lines = pop.curated_rows(first_lines, extra=["line_id"]).checkpoint()
    months = months_of(lines)
    batch, dim = load_dimension(tables, _registry(spark, data_dir), lines.select(
        F.col("census_id").alias("block_code"), F.col("adm_id").alias("adm_code"), "line_id"))
    facts, rejects = star.split_moved(lines, dim)
    append_new(tables, batch, "rejects", rejects.select("census_id", "adm_id", "time", "xpop_total", "reason"),
               ["census_id", "time"], months)
    if arrays:
        counts = [F.array(*bands.merged_band_names()[:8]).alias("pop_m"), F.array(*bands.merged_band_names()[8:]).alias("pop_f")]
    else:
        counts = [F.col(a).alias(b) for a, b in zip(bands.merged_band_names(), fact_band_columns())]
    out = facts.select("pop_info_id", "census_id", F.col("time").alias("pop_time"), F.col("xpop_total").alias("pop_total"), *counts)
    append_new(tables, batch, "pop_detail_arrays" if arrays else "pop_detail_flat", out.drop("census_id"),
               ["pop_info_id", "pop_time"], months)
    tables.commit(batch)
    return out


def star_load_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension get-or-create, rejects, and flat facts appended idempotently; returns this
    batch's facts."""
    return _star_load(spark, data_dir, pop.first_line_per_block_hour(_raw(spark, data_dir)), arrays=False)


def star_load_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the flat load, with the eight bands of each sex packed into ``pop_m`` and ``pop_f``."""
    return _star_load(spark, data_dir, pop.first_line_per_block_hour(_raw(spark, data_dir)), arrays=True)


def archive_to_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived CSVs loaded straight into the dimension and the flat fact table.  The first
    line of a block-hour (by archive, member path, line position) wins."""
    lines = archive_lines(spark, data_dir).withColumn(
        "line_id", F.struct("archive_id", "path", "line_no"))
    first = pop.first_line_per_block_hour(lines, keep=["adm_code", *bands.RAW_COUNT_COLUMNS])
    return _star_load(spark, data_dir, first, arrays=False, namespace="star_archives")


def star_load_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """A star whose dimension keeps every district that a block has belonged to, so that no count of a moved block
    is turned away: one row per block and period of one district, with its facts' number and sum.

    A registered block begins in its registered district, under its registered key."""
    fact = "pop_info_id bigint, pop_time timestamp_ntz, pop_total double"
    tables = BatchTables(spark, dataset_store(spark, data_dir, "star_moves"),
                         {"periods": "pop_id bigint, adm_id string, census_id string, valid_from timestamp_ntz", "facts": fact},
                         {"facts": "pop_time"})
    registry, stored = _registry(spark, data_dir), tables.read("periods")
    hours = pop.curated_block_hours(_raw(spark, data_dir)).select("census_id", "time", "adm_id", "xpop_total")
    rows = star.district_periods(hours, registry).checkpoint()
    opened = F.max(F.col("pop_id").isNotNull())
    periods = rows.groupBy("census_id", "period").agg(
        F.min("adm_id").alias("adm_id"), F.max("pop_id").alias("registered_id"), F.when(~opened, F.min("time")).alias("valid_from"),
        F.count("time").alias("facts"), F.coalesce(F.sum("xpop_total"), F.lit(0.0)).alias("total"))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("census_id", "adm_id", "valid_from")]
    periods = (periods.alias("p").join(stored.alias("s"), same[0] & same[1] & same[2], "left")
               .select("p.*", F.col("s.pop_id").alias("stored_id"))).checkpoint()
    largest = periods.agg(F.max(F.greatest("registered_id", "stored_id"))).first()[0]
    batch = tables.begin(above=max(largest or 0, registry.agg(F.max("pop_id")).first()[0] or 0))
    new = periods.filter("stored_id IS NULL AND registered_id IS NULL").select(
        F.struct("census_id", "period").alias("opening"))
    keyed = star.dense_codes(new, "opening", "new_id", offset=tables.keys_after(batch)).select("opening.*", "new_id")
    periods = periods.join(keyed, ["census_id", "period"], "left").withColumn(
        "pop_id", F.coalesce("stored_id", "registered_id", "new_id")).checkpoint()
    tables.append(batch, "periods", periods.filter("stored_id IS NULL").select("pop_id", "adm_id", "census_id", "valid_from"))
    facts = rows.filter("time IS NOT NULL").drop("pop_id").join(periods.select("census_id", "period", "pop_id"), ["census_id", "period"]).select(
        F.col("pop_id").alias("pop_info_id"), F.col("time").alias("pop_time"), F.col("xpop_total").alias("pop_total"))
    append_new(tables, batch, "facts", facts, ["pop_info_id", "pop_time"], months_of(facts, "pop_time"))
    tables.commit(batch)
    following = Window.partitionBy("census_id").orderBy("period")
    return periods.select("census_id", "period", "pop_id", "adm_id", "valid_from",
                          F.lead("valid_from").over(following).alias("valid_to"), "facts", "total")
