"""File jobs: the archive catalog from listing pages, archive expansion and CSV decoding,
and the curated Parquet, monthly Parquet and CSV stores of hourly population."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from blockcast.functions import bands
from blockcast.functions.headers import EXPECTED_HEADER, normalize_name
from blockcast.functions.time import compose_time
from blockcast.operators import population as pop
from blockcast.session import dataset_store, list_dir, write_marker
from blockcast.sources import archives, listing
from blockcast.sources.tables import LISTING_PAGES, POP_ARCHIVES, POP_HOURLY_RAW, read_table

DOWNLOAD_BASE = "https://opendata.example.net/download?seq="
DEFAULT_STORED_MONTHS = ("202401", "202402")


# ---------------------------------------------------------------- catalog

def _catalog(spark, data_dir):
    return listing.parse_listing(read_table(spark, data_dir, LISTING_PAGES))


def parse_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows (date and sequence digits) of every fetched listing page."""
    return _catalog(spark, data_dir)


def monthly_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of whole months; daily files are dropped, repeated months kept."""
    return listing.monthly_rows(_catalog(spark, data_dir)).select("page_id", "row_pos", "date", "seq_no")


def resolve_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the first listed sequence number, its download address and archive name."""
    first = listing.first_listing_per_month(_catalog(spark, data_dir))
    return first.select("month", "seq_no", listing.download_url(DOWNLOAD_BASE, F.col("seq_no"), F.col("inf_seq")).alias("url"),
                        F.concat(F.lit("local-"), F.col("month"), F.lit(".zip")).alias("archive_name"))


def stored_archive_months(spark: SparkSession, data_dir: str) -> DataFrame:
    arch = read_table(spark, data_dir, POP_ARCHIVES).select("archive_name")
    return arch.select(F.regexp_extract("archive_name", r"local-(\d{6})", 1).alias("month")).filter(
        F.col("month") != "").distinct()


def unprocessed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed months with no fetched archive, oldest first with their rank."""
    listed = listing.monthly_rows(_catalog(spark, data_dir)).select(F.col("date").alias("month")).distinct()
    pending = listed.join(stored_archive_months(spark, data_dir), "month", "left_anti")
    w = Window.orderBy("month")  # one row per listed month: a small, bounded table
    return pending.select("month", F.row_number().over(w).cast("int").alias("rank"))


def catalog_refresh(spark: SparkSession, data_dir: str,
                    stored_months: tuple[str, ...] = DEFAULT_STORED_MONTHS) -> DataFrame:
    """The archive catalog of monthly datasets with download links and a pending flag,
    written as a table that replaces the previous catalog."""
    first = listing.first_listing_per_month(_catalog(spark, data_dir))
    cat = first.select("month", "seq_no", "inf_seq",
                       listing.download_url(DOWNLOAD_BASE, F.col("seq_no"), F.col("inf_seq")).alias("url"),
                       (~F.col("month").isin(list(stored_months))).alias("pending"))
    path = dataset_store(spark, data_dir, "catalog")
    cat.write.mode("overwrite").parquet(path)
    return cat


# ---------------------------------------------------------------- archives and CSV members

def _archives(spark, data_dir):
    return read_table(spark, data_dir, POP_ARCHIVES)


def _decoded(spark, data_dir) -> DataFrame:
    members = archives.expand_archives(_archives(spark, data_dir), with_content=True, csv_only=True)
    return archives.decoded_csv(members)


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of every archive (inner ZIPs and their members included) with its size."""
    m = archives.expand_archives(_archives(spark, data_dir), with_content=False)
    return m.select("archive_id", "path", "size", "is_csv")


def read_mixed_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV member: detected encoding, whether its header is the expected one, and its
    data line count."""
    d = archives.with_header(_decoded(spark, data_dir))
    n_lines = F.size(F.filter(F.slice(F.split("text", "\r?\n"), 2, 1 << 30), lambda l: F.length(l) > 0))
    return d.select("archive_id", "path", "encoding", "header_ok", n_lines.cast("bigint").alias("data_lines"))


def read_ragged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV member: data lines, lines with more fields than the header, widest line."""
    lines = F.filter(F.slice(F.split("text", "\r?\n"), 2, 1 << 30), lambda line: F.length(line) > 0)
    widths = _decoded(spark, data_dir).select("archive_id", "path", F.transform(
        lines, lambda line: F.size(F.split(line, ","))).alias("widths"))
    return widths.select(
        "archive_id", "path", F.size("widths").cast("bigint").alias("lines"),
        F.size(F.filter("widths", lambda n: n > len(EXPECTED_HEADER))).cast("bigint").alias("ragged"),
        F.array_max("widths").alias("max_fields"))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CSV member's header names before and after normalisation, by position."""
    d = archives.with_header(_decoded(spark, data_dir))
    names = d.select("archive_id", "path", F.posexplode(F.split("header", ",")).alias("_p", "_raw"))
    return names.select("archive_id", "path", (F.col("_p") + 1).cast("int").alias("position"),
                        F.replace(F.col("_raw"), F.lit('"'), F.lit("")).alias("raw_name"),
                        normalize_name(F.col("_raw")).alias("name"))


def accepted_files(archives_df: DataFrame, rejects: str) -> DataFrame:
    """The archives' CSV files with the expected header, unpacked and decoded once. The others are listed in a
    table at ``rejects``, which replaces an earlier one."""
    members = archives.expand_archives(archives_df, with_content=True, csv_only=True)
    decoded = archives.with_header(archives.decoded_csv(members)).checkpoint()
    (decoded.filter("NOT coalesce(header_ok, false)").select("archive_id", "path", F.lit("unexpected header").alias("reason"))
     .write.mode("overwrite").parquet(rejects))
    return decoded.filter("header_ok")


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of every archived CSV with an expected header, in raw-table layout."""
    return archives.parse_population_lines(_decoded(spark, data_dir))


def curated_from_lines(lines: DataFrame) -> DataFrame:
    """Curated layout of archived lines, each line kept, with its source file stem."""
    return lines.select(
        compose_time("base_date", "time_slot").alias("time"), F.col("adm_code").alias("adm_id"),
        F.col("block_code").alias("census_id"), bands.filled("total_pop").alias("xpop_total"),
        *bands.merged_bands(), archives.source_stem(F.col("path")).alias("source_file"))


# ---------------------------------------------------------------- partitioned stores

def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deal rows out by the output partition ``keys``, with as many tasks for each day or month as its
    size asks for: adaptive execution splits large ones and joins small ones."""
    return df.hint("rebalance", *keys)


def write_parts(df: DataFrame, path: str, keys: dict[str, Column]) -> tuple[DataFrame, int]:
    """Write Parquet partitioned by ``keys``, replacing only the partitions present in ``df``.

    Returns the rows as they are stored now and their number. ``df`` is computed once: the write itself
    notes which partitions it fills."""
    written = Observation()
    place = F.concat_ws("/", *keys)
    out = df.withColumns(keys).observe(written, F.count(F.lit(1)).alias("rows"), F.collect_set(place).alias("places"))
    (spread(out, list(keys)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))
    if not written.get["rows"]:
        return df.sparkSession.createDataFrame([], df.schema), 0
    return df.sparkSession.read.parquet(path).filter(place.isin(written.get["places"])).select(*df.columns), written.get["rows"]


def write_by_day(df: DataFrame, path: str, time_col: str = "time", month: str | None = None) -> tuple[DataFrame, int]:
    """``write_parts`` by month (yyyyMM of ``time_col``, or the given ``month``) and day (yyyyMMdd)."""
    m = F.lit(month) if month is not None else F.date_format(time_col, "yyyyMM")
    return write_parts(df, path, {"month": m, "day": F.date_format(time_col, "yyyyMMdd")})


def holds_months(spark: SparkSession, path: str) -> bool:
    """Whether a store by month and day has rows; a write shows only once it is complete."""
    return any(name.startswith("month=") for name in list_dir(spark, path))


def archive_to_daily_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack every archive, decode its CSVs in either encoding, merge age bands and write
    curated hourly rows by month and day; returns the rows written. Files with another header go to a table of rejects."""
    path = dataset_store(spark, data_dir, "curated_from_archives")
    decoded = accepted_files(_archives(spark, data_dir), f"{path}_rejects")
    return write_by_day(curated_from_lines(archives.parse_population_lines(decoded)), path)[0]


def daily_curated_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines cleaned into the curated layout (first line per block-hour) and stored as
    Parquet by month and day; late lines land in their own day's partition."""
    cur = pop.curated_block_hours(read_table(spark, data_dir, POP_HOURLY_RAW))
    return write_by_day(cur, dataset_store(spark, data_dir, "curated_population"))[0]


def monthly_columns() -> list[str]:
    return ["xpop_total"] + [f"xpop_{c}" for c in bands.RAW_COUNT_COLUMNS[1:]]


def monthly_truncated_population(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Every raw line in the monthly layout (5-year bands, masked as 0, truncated) stored by
    month; months already stored are skipped unless ``force``."""
    raw = read_table(spark, data_dir, POP_HOURLY_RAW)
    rows = raw.select(
        F.to_date("base_date", "yyyyMMdd").alias("date"), F.col("time_slot").alias("hour"),
        F.col("adm_code").alias("adm_id"), F.col("block_code").alias("census_id"),
        *[F.coalesce(F.col(src), F.lit(0.0)).cast("bigint").alias(dst)
          for src, dst in zip(bands.RAW_COUNT_COLUMNS, monthly_columns())],
        F.substring("base_date", 1, 6).alias("month"))
    path = dataset_store(spark, data_dir, "monthly_population")
    stored = [n.split("=", 1)[1] for n in list_dir(spark, path) if n.startswith("month=")]
    if stored and not force:
        rows = rows.filter(~F.col("month").isin(stored))
    (spread(rows, ["month"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))
    cols = ["date", "hour", "adm_id", "census_id", *monthly_columns()]
    return spark.read.parquet(path).select(*cols)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows exported as headed UTF-8 CSV, one folder per month; returns the export
    read back with its header and typed."""
    cur = pop.curated_block_hours(read_table(spark, data_dir, POP_HOURLY_RAW))
    path = dataset_store(spark, data_dir, "export_csv")
    out = cur.withColumn("month", F.date_format("time", "yyyyMM"))
    (spread(out, ["month"]).write.mode("overwrite").partitionBy("month")
     .option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
    schema = ", ".join(f"`{c}` {'timestamp_ntz' if c == 'time' else 'string' if c in ('adm_id', 'census_id') else 'double'}"
                       for c in pop.CURATED_COLUMNS) + ", month string"
    back = (spark.read.schema(schema).option("header", True)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
    return back.select(*pop.CURATED_COLUMNS)


# ---------------------------------------------------------------- month-by-month ingest

LEDGER_SCHEMA = "month string, files bigint, rows_written bigint"


def archive_month(name_col) -> F.Column:
    return F.regexp_extract(name_col, r"(\d{6})", 1)


def ingest_months(spark: SparkSession, archives_df: DataFrame, store: str,
                  max_months: int | None = None) -> DataFrame:
    """Ingest archives one month at a time into ``store``/curated (month/day partitions).

    A month is finished when its ledger entry (``store``/_ledger/<month>.json) exists; it is
    written only after the month's partitions are committed.  On restart finished months are
    skipped and an unfinished one is rewritten from scratch (dynamic partition overwrite
    replaces whatever a stopped run left).  ``max_months`` stops early, as a stopped run
    would.  Returns the ledger: one row per finished month."""
    data_path, ledger = f"{store}/curated", f"{store}/_ledger"
    arch = archives_df.withColumn("_month", archive_month(F.col("archive_name")))
    months = sorted(r[0] for r in arch.select("_month").distinct().collect())  # one per archive month
    done = {n[:-5] for n in list_dir(spark, ledger) if n.endswith(".json")}
    ran = 0
    for month in months:
        if month in done:
            continue
        if max_months is not None and ran >= max_months:
            break
        decoded = accepted_files(arch.filter(F.col("_month") == month).drop("_month"), f"{store}/rejects/month={month}")
        files = decoded.count()
        # partitions belong to the unit of work, so redoing a month never touches another's
        _, rows_written = write_by_day(curated_from_lines(archives.parse_population_lines(decoded)), data_path, month=month)
        write_marker(spark, f"{ledger}/{month}.json",
                     json.dumps({"month": month, "files": files, "rows_written": rows_written}))
        ran += 1
    if not list_dir(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).json(f"{ledger}/*.json")


def ingested_rows(spark: SparkSession, store: str) -> DataFrame:
    """Curated rows of finished months only; a month still being written is not visible."""
    done = [n[:-5] for n in list_dir(spark, f"{store}/_ledger") if n.endswith(".json")]
    rows = spark.read.parquet(f"{store}/curated")
    return rows.filter(F.col("month").cast("string").isin(done)).select(*pop.CURATED_COLUMNS, "source_file")


def incremental_month_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived months ingested one by one, skipping months already stored; returns the
    files and rows of every ingested month."""
    store = dataset_store(spark, data_dir, "incremental")
    return ingest_months(spark, _archives(spark, data_dir), store)


def monthly_update_run(spark: SparkSession, data_dir: str, stored_months: tuple[str, ...] = ("202401",)) -> DataFrame:
    """Every listed month with its state: stored before, loaded by this run, or waiting for its archive.

    Months that are listed, not stored and delivered as ``local-yyyyMM.zip`` are ingested, oldest first.
    A stopped run goes on with the month it was in."""
    store = dataset_store(spark, data_dir, "monthly_update")
    before = {*stored_months, *(n.removesuffix(".json") for n in list_dir(spark, f"{store}/_ledger") if n.endswith(".json"))}
    listed = listing.first_listing_per_month(_catalog(spark, data_dir)).select("month", "seq_no")
    stored = F.col("month").isin(sorted(before))
    named = F.regexp_extract("archive_name", r"^local-(\d{6})\.zip$", 1)
    due = _archives(spark, data_dir).join(listed.filter(~stored).select("month"), named == F.col("month"), "left_semi")
    done = ingest_months(spark, due, store).filter(~stored)
    return listed.join(done, "month", "left").select(
        "month", "seq_no",
        F.when(stored, "stored").when(F.col("files").isNotNull(), "loaded").otherwise("waiting").alias("status"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"))


def read_curated_days(spark: SparkSession, store: str, days: list[str]) -> DataFrame:
    """Curated rows of the given ``yyyyMMdd`` days from a month/day store; the filter on the
    partition column prunes every other day's files."""
    rows = spark.read.parquet(store)
    return rows.filter(F.col("day").cast("string").isin(days)).select(*pop.CURATED_COLUMNS)


#: The week before the end of the counted span.
LAST_WEEK = tuple(f"2024{day}" for day in ("0226", "0227", "0228", "0229", "0301", "0302", "0303"))


def curated_days_panel(spark: SparkSession, data_dir: str, days: tuple[str, ...] = LAST_WEEK) -> DataFrame:
    """Chosen days (``yyyyMMdd``) read back from the curated store, with calendar columns and with hours
    and days counted from the first hour read. The store is written first if there is none."""
    store = dataset_store(spark, data_dir, "curated_population")
    if not holds_months(spark, store):
        daily_curated_population(spark, data_dir)
    rows = read_curated_days(spark, store, sorted(set(days))).select("census_id", F.col("time").alias("date"),
                                                                    F.col("xpop_total").alias("xpop"))
    start = rows.agg(F.min("date").alias("start"))
    hours = F.timestamp_diff("HOUR", F.col("start"), F.col("date"))
    return rows.crossJoin(F.broadcast(start)).select(
        "census_id", "date", "xpop", hours.alias("hours_from_start"), F.floor(hours / 24).alias("days_from_start"),
        F.hour("date").alias("hour"), F.dayofmonth("date").alias("day"), F.weekday("date").alias("day_of_week"),
        F.month("date").alias("month"))
