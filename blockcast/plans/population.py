"""Jobs over the raw hourly population lines: cleaning, band merging, quality checks,
completeness, sampling and last-value scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockcast.functions import bands
from blockcast.functions.numeric import inverse_softplus, safe_scale
from blockcast.functions.time import (POPULATION_ORIGIN, calendar_columns, compose_time, days_since,
                                      hours_since, last_days, month_days, month_start, time_text)
from blockcast.operators import forecast as fc
from blockcast.operators import population as pop
from blockcast.operators import quality, sampling
from blockcast.operators.star import dense_codes
from blockcast.plans.ingest import write_parts
from blockcast.session import dataset_store
from blockcast.sources.tables import BLOCK_REGISTRY, POP_HOURLY_RAW, read_table

HORIZON = 24
SPAN_FIRST = dt.date(2024, 2, 19)
SPAN_LAST = dt.date(2024, 3, 3)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POP_HOURLY_RAW)


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population panel (series_id, time, y, hours_from_start, adm_code)."""
    return pop.population_panel(_raw(spark, data_dir))


def panel_cutoff(panel: DataFrame, horizon: int = HORIZON) -> int:
    return int(fc.global_max(panel, "hours_from_start")) - horizon


# ---------------------------------------------------------------- line-level cleaning

def impute_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked counts (total included) replaced by 2; ``masked`` counts the nulls of a line."""
    raw = _raw(spark, data_dir)
    masked = sum((F.col(c).isNull().cast("int") for c in bands.RAW_COUNT_COLUMNS), F.lit(0))
    return raw.select("line_id", *[bands.filled(c).alias(c) for c in bands.RAW_COUNT_COLUMNS],
                      masked.cast("int").alias("masked"))


def impute_zero_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked counts as 0 and every count truncated toward zero (the monthly layout)."""
    raw = _raw(spark, data_dir)
    return raw.select("line_id", *[F.coalesce(F.col(c), F.lit(0.0)).cast("bigint").alias(c)
                                   for c in bands.RAW_COUNT_COLUMNS])


def merge_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year bands merged into decade bands per sex for every line."""
    return _raw(spark, data_dir).select("line_id", *bands.merged_bands())


def regroup_age_bands(spark: SparkSession, data_dir: str,
                      mapping: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Raw bands summed into caller-chosen groups per sex (default: four life stages)."""
    return _raw(spark, data_dir).select("line_id", *bands.regroup(mapping or bands.LIFE_STAGE_MAP))


def pack_age_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight merged bands of each sex packed into one array per sex."""
    return _raw(spark, data_dir).select("line_id", bands.band_array("m").alias("pop_m"),
                                        bands.band_array("f").alias("pop_f"))


def compose_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and hour of each line as a timestamp and as text."""
    t = compose_time("base_date", "time_slot")
    return _raw(spark, data_dir).select("line_id", t.alias("time"), time_text(t).alias("time_text"))


def to_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated block-hours renamed to the fact table's column names."""
    cur = pop.curated_block_hours(_raw(spark, data_dir))
    renamed = [F.col(c).alias(c.replace("xpop_", "pop_").replace("70over", "over70"))
               for c in bands.merged_band_names()]
    return cur.select("census_id", F.col("time").alias("pop_time"),
                      F.col("xpop_total").alias("pop_total"), *renamed)


def stack_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total (0), male (1) and female (2) population of each block-hour as one target column."""
    cur = pop.curated_block_hours(_raw(spark, data_dir))
    return cur.select("census_id", "time", F.explode(F.array(
        F.struct(F.lit(0).alias("xpop_id"), F.col("xpop_total").alias("xpop")),
        F.struct(F.lit(1).alias("xpop_id"), bands.sex_total("m").alias("xpop")),
        F.struct(F.lit(2).alias("xpop_id"), bands.sex_total("f").alias("xpop")))).alias("_m")).select(
        "census_id", "time", "_m.xpop_id", "_m.xpop")


# ---------------------------------------------------------------- time and calendar

def elapsed_index(spark: SparkSession, data_dir: str, origin: dt.datetime = POPULATION_ORIGIN) -> DataFrame:
    """Whole hours and days since ``origin`` of every block-hour, floored."""
    panel = load_panel(spark, data_dir)
    return panel.select("series_id", "time", hours_since("time", origin).alias("hours_from_start"),
                        days_since("time", origin).alias("days_from_start"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-future calendar inputs of every distinct hour in the data."""
    hours = _raw(spark, data_dir).select("base_date", "time_slot").distinct().select(
        compose_time("base_date", "time_slot").alias("time"))
    cal = calendar_columns("time")
    return hours.select("time", *[cal[k].alias(k) for k in ("hour", "day", "day_of_week", "month")])


def _months(raw: DataFrame) -> DataFrame:
    return raw.select(F.substring("base_date", 1, 6).alias("month")).distinct()


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date of each month present in the data; ``in_data`` marks dates with lines."""
    raw = _raw(spark, data_dir)
    days = _months(raw).select("month", F.explode(month_days(month_start("month"))).alias("date"))
    present = raw.select(F.to_date("base_date", "yyyyMMdd").alias("date")).distinct().withColumn("in_data", F.lit(True))
    return days.join(present, "date", "left").select(
        "date", "month", F.coalesce("in_data", F.lit(False)).alias("in_data"))


def last_days_of_month(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    """The last ``n`` dates of each month present in the data."""
    return _months(_raw(spark, data_dir)).select(
        F.explode(last_days(month_start("month"), n)).alias("date"), "month")


# ---------------------------------------------------------------- quality

def hours_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hours and lines per block and day."""
    hpd = quality.hours_per_day(_raw(spark, data_dir))
    return hpd.select(F.col("block_code").alias("census_id"), F.col("base_date").alias("date"),
                      F.col("hours").cast("bigint"), F.col("lines").cast("bigint"))


def incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block-days without exactly 24 distinct hours."""
    return hours_per_day(spark, data_dir).filter(F.col("hours") != 24).select("census_id", "date", "hours")


def distinct_series(spark: SparkSession, data_dir: str, anchor_date: str = "20240219") -> DataFrame:
    """Blocks present on the anchor day, with the number of days each appears in the span."""
    raw = _raw(spark, data_dir)
    days = raw.groupBy("block_code").agg(
        F.count_distinct("base_date").alias("days"),
        F.max((F.col("base_date") == anchor_date).cast("int")).alias("_a"))
    return days.filter(F.col("_a") == 1).select(F.col("block_code").alias("census_id"),
                                                F.col("days").cast("bigint"))


def series_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total, male and female population per block (first line per block-hour)."""
    cur = pop.curated_block_hours(_raw(spark, data_dir))
    return cur.groupBy(F.col("census_id").alias("series_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("xpop_total").alias("mean_total"),
        F.avg(bands.sex_total("m")).alias("mean_male"), F.avg(bands.sex_total("f")).alias("mean_female"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and non-nulls of every raw column."""
    return quality.profile_columns(_raw(spark, data_dir))


def _file_date(src_file):
    return F.regexp_extract(src_file, r"(\d{8})", 1)


def with_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit per delivered file: lines, blocks, lines of another day and the first line."""
    raw = _raw(spark, data_dir)
    return raw.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("block_code").alias("blocks"),
        F.count_if(F.col("base_date") != _file_date(F.col("src_file"))).alias("late_lines"),
        F.min("line_id").alias("first_line")).select(
        F.regexp_replace("src_file", r"\.csv$", "").alias("stem"), _file_date(F.col("src_file")).alias("file_date"),
        "lines", "blocks", "late_lines", "first_line")


def dedupe_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block-hours delivered more than once: copies, first line, files, lateness and whether
    all copies agree on their counts."""
    raw = _raw(spark, data_dir)
    values = ["adm_code", *bands.RAW_COUNT_COLUMNS]
    # a 64-bit signature of the counts (nulls encoded apart from every value): copies agree
    # when the smallest and largest signature of the group coincide
    sig = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in values])
    g = raw.groupBy(*pop.BLOCK_HOUR).agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line"),
        F.array_sort(F.collect_set("src_file")).alias("files"),
        F.max(_file_date(F.col("src_file")) > F.col("base_date")).alias("late"),
        F.min(sig).alias("_smin"), F.max(sig).alias("_smax"))
    return g.filter(F.col("copies") > 1).select(
        *pop.BLOCK_HOUR, "copies", "first_line", "files", "late",
        (F.col("_smin") == F.col("_smax")).alias("same_counts"))


def daily_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered day: lines, blocks, complete blocks, block-hours, repeats, late lines
    and masked totals."""
    raw = _raw(spark, data_dir)
    per_bh = raw.groupBy("base_date", "block_code", "time_slot").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(_file_date(F.col("src_file")) > F.col("base_date")).alias("_late"),
        F.count_if(F.col("total_pop").isNull()).alias("_masked"))
    per_block = per_bh.groupBy("base_date", "block_code").agg(
        F.count(F.lit(1)).alias("_hours"), F.sum("_lines").alias("_lines"),
        F.sum("_late").alias("_late"), F.sum("_masked").alias("_masked"))
    day = per_block.groupBy("base_date").agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("blocks"),
        F.count_if(F.col("_hours") == 24).alias("complete_blocks"),
        F.sum("_hours").alias("block_hours"), F.sum("_late").alias("late_lines"),
        F.sum("_masked").alias("masked_totals"))
    return day.select(F.col("base_date").alias("date"), F.col("lines").cast("bigint"),
                      F.col("blocks").cast("bigint"), F.col("complete_blocks").cast("bigint"),
                      F.col("block_hours").cast("bigint"),
                      (F.col("lines") - F.col("block_hours")).cast("bigint").alias("repeated_lines"),
                      F.col("late_lines").cast("bigint"), F.col("masked_totals").cast("bigint"))


# ---------------------------------------------------------------- district aggregates

def district_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per district and hour from first lines of block-hours.  The aggregate
    combines map-side, so the district that holds a tenth of all rows is pre-reduced to one
    buffer per task before the shuffle."""
    cur = pop.curated_block_hours(_raw(spark, data_dir))
    return cur.groupBy("adm_id", "time").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("xpop_total").alias("total"),
        F.sum(bands.sex_total("m")).alias("male"), F.sum(bands.sex_total("f")).alias("female"))


def district_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sex and decade band in each district's population over the span."""
    cur = pop.curated_block_hours(_raw(spark, data_dir))
    names = bands.merged_band_names()
    sums = cur.groupBy("adm_id").agg(*[F.sum(c).alias(c) for c in names])
    stack = ", ".join(f"'{c.split('_')[1]}', '{c.split('_', 2)[2]}', `{c}`" for c in names)
    long = sums.selectExpr("adm_id", f"stack({len(names)}, {stack}) as (sex, band, people)")
    total = sum((F.col(c) for c in names), F.lit(0.0))
    return long.join(sums.select("adm_id", total.alias("_all")), "adm_id").select(
        "adm_id", "sex", "band", "people", F.try_divide(F.col("people"), F.col("_all")).alias("share"))


def approx_hourly_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of block population per district and hour of
    day.  ``percentile_approx`` keeps a bounded sketch per group and merges sketches across
    tasks, so the busiest district never gathers its rows in one place."""
    panel = load_panel(spark, data_dir)
    return panel.groupBy("adm_code", F.hour("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("y", [0.5, 0.9], accuracy).alias("_p")).select(
        "adm_code", F.col("hour").cast("int"), "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def approx_distinct_blocks(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct reporting blocks per district and day."""
    raw = _raw(spark, data_dir)
    return raw.groupBy("adm_code", F.col("base_date").alias("date")).agg(
        F.approx_count_distinct("block_code", rsd).alias("blocks"))


# ---------------------------------------------------------------- panel and splits

def temporal_split(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Train / test split: the final ``horizon`` hours of the panel are held out."""
    panel = load_panel(spark, data_dir)
    cutoff = panel_cutoff(panel, horizon)
    return panel.select("series_id", "hours_from_start",
                        F.when(F.col("hours_from_start") <= cutoff, "train").otherwise("test").alias("split"))


def softplus_normalize(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Inverse-softplus target standardised per block with training-row statistics."""
    panel = load_panel(spark, data_dir).withColumn("_t", inverse_softplus("y"))
    cutoff = panel_cutoff(panel, horizon)
    stats = panel.filter(F.col("hours_from_start") <= cutoff).groupBy("series_id").agg(
        F.avg("_t").alias("center"), safe_scale(F.stddev_samp("_t")).alias("scale"))
    return panel.join(stats, "series_id", "left").select(
        "series_id", "hours_from_start", "y", ((F.col("_t") - F.col("center")) / F.col("scale")).alias("z"))


def eligible_blocks(raw: DataFrame, anchor_date: str = "20240219") -> DataFrame:
    return quality.eligible_series(raw, anchor_date)


def population_eligibility_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                                  seed: int = 42) -> DataFrame:
    """Eligible blocks with an exact-size seeded sample marked for modelling; the marked ids
    are stored for later jobs."""
    marked = sampling.mark_sample(eligible_blocks(_raw(spark, data_dir)), fraction, seed)
    path = dataset_store(spark, data_dir, "samples", f"eligible_{fraction}_{seed}")
    marked.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sample_holdout_series(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                          holdout_fraction: float = 0.003, seed: int = 42) -> DataFrame:
    """A second exact-size sample of eligible blocks, disjoint from the training sample."""
    elig = eligible_blocks(_raw(spark, data_dir)).checkpoint()
    n = elig.count()
    train = sampling.exact_sample(elig, sampling.sample_size(n, fraction), seed, 0)
    return sampling.holdout_sample(elig, train, holdout_fraction, seed, n=n)


def eligible_series_strict(spark: SparkSession, data_dir: str, first: dt.date = SPAN_FIRST,
                           last: dt.date = SPAN_LAST) -> DataFrame:
    """Blocks with all 24 hours on every calendar day of the span (absent days fail)."""
    days = quality.span_days(spark, first, last)
    return quality.strict_eligible_series(_raw(spark, data_dir), days)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of blocks for the model: eligible blocks 1, 2, ... in id order,
    0 for every other block."""
    raw = _raw(spark, data_dir)
    codes = dense_codes(eligible_blocks(raw), "census_id", "code")
    blocks = raw.select(F.col("block_code").alias("census_id")).distinct()
    return blocks.join(codes, "census_id", "left").select(
        "census_id", F.coalesce(F.col("code"), F.lit(0)).cast("int").alias("code"))


def population_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of eligible blocks with elapsed indexes and calendar features."""
    raw = _raw(spark, data_dir)
    panel = pop.population_panel(raw).join(
        eligible_blocks(raw).withColumnRenamed("census_id", "series_id"), "series_id", "left_semi")
    return write_parts(pop.feature_panel(panel), dataset_store(spark, data_dir, "panels", "population_features"),
                       {"panel_day": F.date_format("date", "yyyyMMdd")})[0]


def select_series(spark: SparkSession, data_dir: str, district: str = "11017595") -> DataFrame:
    """Panel rows of the blocks registered under ``district`` (semi-join on the registry)."""
    reg = read_table(spark, data_dir, BLOCK_REGISTRY).filter(F.col("adm_id") == district).select(
        F.col("census_id").alias("series_id"))
    return load_panel(spark, data_dir).join(reg, "series_id", "left_semi").select("series_id", "time", "y")


# ---------------------------------------------------------------- last-value forecasts

def naive_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Each block's final ``horizon`` hours forecast by its last value before the cutoff."""
    panel = load_panel(spark, data_dir)
    return fc.naive_forecast(panel, panel_cutoff(panel, horizon), horizon)


def align_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Last-value forecasts paired with actuals at the same index."""
    panel = load_panel(spark, data_dir)
    f = fc.naive_forecast(panel, panel_cutoff(panel, horizon), horizon)
    a = fc.align(f, panel)
    return a.select("series_id", "time_idx", "step", F.col("value").alias("forecast"), "actual",
                    (F.col("actual") - F.col("value")).alias("error"))


def mae(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Pooled mean absolute error of the last-value forecast over all scored pairs."""
    a = align_forecast(spark, data_dir, horizon)
    return a.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs("error")).alias("mae"))


def naive_last_day_mae(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Per block: hours scored and mean absolute error of a last-value forecast of the
    final ``horizon`` hours.  Missing hours are neither filled nor scored."""
    panel = load_panel(spark, data_dir)
    return fc.naive_scores(panel, panel_cutoff(panel, horizon))


# ---------------------------------------------------------------- seasonal profile

def seasonal_profile_rows(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> tuple[DataFrame, DataFrame, int]:
    panel = load_panel(spark, data_dir)
    cutoff = panel_cutoff(panel, horizon)
    return panel, fc.seasonal_profile_forecast(panel, cutoff, horizon, 24), cutoff


def seasonal_profile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven quantiles per block and final hour from the block's training values at the same
    hour of day."""
    return seasonal_profile_rows(spark, data_dir)[1]


def quantile_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pinball loss per quantile level of the seasonal-profile forecasts."""
    f = seasonal_profile_rows(spark, data_dir)[1].filter(F.col("actual").isNotNull())
    return f.groupBy("quantile").agg(F.count(F.lit(1)).alias("n"),
                                     F.avg(fc.pinball(F.col("actual"), F.col("value"), F.col("quantile"))).alias("loss"))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual and mean median forecast per value of each calendar input."""
    f = seasonal_profile_rows(spark, data_dir)[1].filter(
        (F.col("quantile") == 0.5) & F.col("actual").isNotNull())
    t = F.timestamp_add("HOUR", F.col("time_idx"), F.lit("2024-02-19 00:00:00").cast("timestamp_ntz"))
    long = f.select("actual", "value", F.explode(F.array(
        F.struct(F.lit("hour").alias("variable"), F.pmod(F.col("time_idx"), F.lit(24)).cast("int").alias("value")),
        F.struct(F.lit("day_of_week").alias("variable"), F.weekday(t).cast("int").alias("value")))).alias("_v"))
    return long.groupBy(F.col("_v.variable").alias("variable"), F.col("_v.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("actual").alias("mean_actual"), F.avg(F.col("value")).alias("mean_predicted"))


def forecast_report(spark: SparkSession, data_dir: str, history: int = 192) -> DataFrame:
    """Table behind forecast plots: recent history, actuals and the 10-50-90% bands."""
    panel, f, cutoff = seasonal_profile_rows(spark, data_dir)
    last = cutoff + HORIZON
    bandsd = f.groupBy("series_id", "time_idx").agg(
        F.max(F.when(F.col("quantile") == 0.1, F.col("value"))).alias("q10"),
        F.max(F.when(F.col("quantile") == 0.5, F.col("value"))).alias("q50"),
        F.max(F.when(F.col("quantile") == 0.9, F.col("value"))).alias("q90"))
    hist = panel.filter(F.col("hours_from_start") > last - history).select(
        "series_id", F.col("hours_from_start").alias("time_idx"), F.col("y").alias("actual"))
    out = hist.join(bandsd, ["series_id", "time_idx"], "full")
    return out.select("series_id", "time_idx", "actual", "q10", "q50", "q90",
                      F.abs(F.col("actual") - F.col("q50")).alias("abs_error"))


def district_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's population per hour next to the same blocks' a week earlier. A block-hour without
    a partner 168 hours before counts in neither."""
    now = pop.curated_block_hours(_raw(spark, data_dir)).select("census_id", "adm_id", "time", "xpop_total")
    before = now.select("census_id", F.timestamp_add("HOUR", F.lit(168), F.col("time")).alias("time"),
                        F.col("xpop_total").alias("earlier"))
    sums = now.join(before, ["census_id", "time"]).groupBy("adm_id", "time").agg(
        F.count("*").alias("blocks"), F.sum("xpop_total").alias("total"), F.sum("earlier").alias("week_before"))
    return sums.withColumn("ratio", F.try_divide("total", "week_before"))
