"""Jobs over the wide electricity sheets: long readings, hourly means, active-range trimming
and the hourly electricity panel with calendar features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockcast.functions.time import calendar_columns, parse_stamp
from blockcast.operators import forecast as fc
from blockcast.operators import panels
from blockcast.sources import meters
from blockcast.session import dataset_store
from blockcast.sources.tables import METER_EXPORTS, METER_SHEETS, read_table

HORIZON = 24
HISTORY = 168


def _sheets(spark, data_dir):
    return read_table(spark, data_dir, METER_SHEETS)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of unique lines of sheets whose stamps all parse."""
    good, _ = meters.valid_sheets(meters.unique_lines(_sheets(spark, data_dir)))
    return meters.readings_long(good)


def rejected_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets left out of the panel because some stamp does not parse, stored for audit."""
    _, bad = meters.valid_sheets(meters.unique_lines(_sheets(spark, data_dir)))
    bad = bad.withColumn("reason", F.lit("unparsable stamp"))
    bad.write.mode("overwrite").parquet(dataset_store(spark, data_dir, "rejects", "meter_sheets"))
    return bad


def meter_wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's twelve meter columns as rows, decimal commas parsed (repeats kept)."""
    lines = _sheets(spark, data_dir).withColumn("stamp", parse_stamp("stamp_text"))
    return meters.readings_long(lines).select("line_id", "consumer_id", "stamp", "reading")


def resample_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means per meter over [h, h+1) bins; empty hours present with a NULL mean."""
    h = panels.hourly_means(clean_readings(spark, data_dir))
    return h.select("consumer_id", "time", "mean", "n")


def zero_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means with zero means treated as missing."""
    h = panels.hourly_means(clean_readings(spark, data_dir))
    return h.select("consumer_id", "time", F.nullif(F.col("mean"), F.lit(0.0)).alias("mean"),
                    F.col("n").alias("readings"))


def trimmed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    h = panels.hourly_means(clean_readings(spark, data_dir))
    h = h.select("consumer_id", "_bin", "time", F.nullif(F.col("mean"), F.lit(0.0)).alias("power_usage"))
    return panels.trim_active_range(h, "consumer_id", "_bin", "power_usage")


def trim_active_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter kept from its first to its last non-zero hourly mean, inner gaps as 0."""
    return trimmed_hours(spark, data_dir).select("consumer_id", "time", "power_usage")


def electricity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trimmed hourly panel with elapsed indexes from the table's earliest hour bin and
    calendar features."""
    lines, _ = meters.valid_sheets(meters.unique_lines(_sheets(spark, data_dir)))
    origin_bin = lines.agg(F.min(panels.hour_bin("stamp"))).first()[0]
    t = trimmed_hours(spark, data_dir)
    cal = calendar_columns("time")
    return t.select(
        "consumer_id", "time", "power_usage",
        (F.col("_bin") - F.lit(origin_bin)).cast("bigint").alias("hours_from_start"),
        F.floor((F.col("_bin") - F.lit(origin_bin)) / F.lit(24)).cast("bigint").alias("days_from_start"),
        *[cal[k].alias(k) for k in ("hour", "day", "day_of_week", "month")])


def electricity_hourly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide decimal-comma sheets as a trimmed hourly long panel with calendar features;
    sheets with unparsable stamps are rejected and recorded."""
    rejected_sheets(spark, data_dir)
    return electricity_panel(spark, data_dir)


def slice_time(spark: SparkSession, data_dir: str, first_day: int = 3, end_day: int = 10) -> DataFrame:
    """Panel rows with ``first_day <= days_from_start < end_day``."""
    p = electricity_panel(spark, data_dir)
    return p.filter((F.col("days_from_start") >= first_day) & (F.col("days_from_start") < end_day)).select(
        "consumer_id", "time", "power_usage", "days_from_start")


def history_tail(spark: SparkSession, data_dir: str, history: int = HISTORY) -> DataFrame:
    """The last ``history`` hours of the panel (a global bound), marking rows at the end."""
    p = electricity_panel(spark, data_dir)
    last = fc.global_max(p, "hours_from_start")
    return p.filter(F.col("hours_from_start") > last - history).select(
        "consumer_id", "time", "power_usage", "hours_from_start",
        (F.col("hours_from_start") == last).alias("at_end"))


def future_rows(panel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``horizon`` rows after each meter's last hour with index and calendar inputs
    recomputed and the target unknown."""
    last = panel.groupBy("consumer_id").agg(F.max("hours_from_start").alias("_last"),
                                            F.max("time").alias("_t"))
    rows = last.select("consumer_id", "_last", "_t", fc.steps_column(horizon))
    t = F.timestamp_add("HOUR", F.col("step"), F.col("_t"))
    idx = F.col("_last") + F.col("step")
    cal = calendar_columns(t)
    return rows.select(
        "consumer_id", F.col("step").cast("int"), t.alias("time"), idx.cast("bigint").alias("hours_from_start"),
        F.floor(idx / F.lit(24)).cast("bigint").alias("days_from_start"),
        *[cal[k].alias(k) for k in ("hour", "day", "day_of_week", "month")],
        F.lit(None).cast("double").alias("power_usage"))


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 future rows after each meter's last hour."""
    return future_rows(electricity_panel(spark, data_dir))


def mae_by_series(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Per meter, MAE of the last value before the cutoff over the final ``horizon`` hours."""
    p = electricity_panel(spark, data_dir)
    cutoff = fc.global_max(p, "hours_from_start") - horizon
    s = fc.naive_scores(p, cutoff, series="consumer_id", y="power_usage")
    return s.select(F.col("series_id").alias("consumer_id"), "n", "mae")


def meter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter with an active range: first and last active hour, hours in the range, hours
    whose mean was zero or missing (outages, filled with 0 in the panel) and the longest run
    of consecutive outage hours.  Runs are found as gaps-and-islands: within one meter,
    index minus the rank among outage hours is constant along a run."""
    h = panels.hourly_means(clean_readings(spark, data_dir))
    h = h.select("consumer_id", "_bin", "time", F.nullif(F.col("mean"), F.lit(0.0)).alias("v"))
    t = panels.trim_active_range(h.withColumn("_out", F.col("v").isNull()), "consumer_id", "_bin", "v")
    w = Window.partitionBy("consumer_id", "_out").orderBy("_bin")
    runs = t.withColumn("_run", F.col("_bin") - F.row_number().over(w))
    run_len = runs.filter("_out").groupBy("consumer_id", "_run").agg(F.count(F.lit(1)).alias("_len"))
    longest = run_len.groupBy("consumer_id").agg(F.max("_len").alias("longest_outage"))
    per = t.groupBy("consumer_id").agg(
        F.min("time").alias("active_from"), F.max("time").alias("active_to"),
        F.count(F.lit(1)).alias("hours"), F.count_if("_out").alias("outage_hours"))
    return per.join(longest, "consumer_id", "left").select(
        "consumer_id", "active_from", "active_to", "hours", "outage_hours",
        F.coalesce("longest_outage", F.lit(0)).cast("bigint").alias("longest_outage"))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of semicolon-separated meter files with the file's column names, their position and their
    stamp, which is null where it isn't valid."""
    files = read_table(spark, data_dir, METER_EXPORTS)
    lines = files.select("export_id", F.split(F.replace("content", F.lit('"'), F.lit("")), "\r?\n").alias("lines"))
    rows = lines.select("export_id", F.split(F.col("lines")[0], ";").alias("names"),
                        F.posexplode(F.slice("lines", 2, 1 << 30)).alias("line_no", "line")).filter("length(line) > 0")
    rows = rows.withColumn("fields", F.split("line", ";"))
    written = F.col("fields")[0].rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")
    return rows.withColumn("stamp", F.when(written, F.col("fields")[0].try_cast("timestamp_ntz")))


def export_readings(lines: DataFrame) -> DataFrame:
    """One row per line with a stamp and meter. Values have a decimal comma; others are null."""
    cells = lines.filter("stamp IS NOT NULL").select("export_id", "stamp", "fields", F.posexplode("names").alias("at", "meter"))
    value = F.get("fields", F.col("at"))
    number = F.when(value.rlike(r"^[+-]?\d+(,\d+)?$"), F.replace(value, F.lit(","), F.lit(".")).cast("double"))
    return cells.filter("at > 0").select("export_id", "meter", "stamp", number.alias("kw"))


def read_decimal_comma_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of semicolon-separated meter files, one per line and meter. Values have a decimal comma;
    fields that are no such number are null. Lines without a valid stamp go to a reject table."""
    rows = export_lines(spark, data_dir)
    rejects = rows.filter("stamp IS NULL").select("export_id", "line")
    rejects.write.mode("overwrite").parquet(dataset_store(spark, data_dir, "rejects", "meter_exports"))
    return export_readings(rows)


def exported_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed hourly means of the exported meters, by the first line of each file and stamp."""
    lines = export_lines(spark, data_dir).filter("stamp IS NOT NULL")
    first = lines.groupBy("export_id", "stamp").agg(F.min(F.struct("line_no", "names", "fields")).alias("first"))
    readings = export_readings(first.select("export_id", "stamp", "first.names", "first.fields"))
    series = F.concat(F.col("export_id").cast("string"), F.lit(":"), F.col("meter"))
    h = panels.hourly_means(readings.withColumn("consumer_id", series), value="kw")
    h = h.select("consumer_id", "_bin", "time", F.nullif(F.col("mean"), F.lit(0.0)).alias("power_usage"))
    return panels.trim_active_range(h, "consumer_id", "_bin", "power_usage")
