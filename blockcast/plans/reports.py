"""Reports on the trained forecasters and on the stored population tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockcast.functions import bands
from blockcast.functions.time import calendar_columns
from blockcast.operators import forecast as fc
from blockcast.operators.forecaster import TRAFFIC, QuantileForecaster
from blockcast.operators.quantile_regression import EmptyTrainingSet
from blockcast.plans import electricity, forecasting, ingest, star, traffic
from blockcast.session import dataset_store

REPORT_SCHEMA = ("series_id string, time_idx bigint, time timestamp_ntz, actual double, q02 double, q10 double, "
                 "q25 double, q50 double, q75 double, q90 double, q98 double, loss double")
BACKTEST_SCHEMA = "step int, n bigint, mae double, baseline_mae double, quantile_loss double"


def preview_panels(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """The first rows of each modelling panel, by time and then by series id."""
    panels = {"population": forecasting._panel(spark, data_dir, eligible=True).select("series_id", "time", F.col("y").alias("value")),
              "electricity": electricity.electricity_panel(spark, data_dir).select(
                  F.col("consumer_id").alias("series_id"), "time", F.col("power_usage").alias("value")),
              "traffic": traffic.monthly_panel(spark, data_dir).select(
                  F.col("station_no").alias("series_id"), F.col("month").cast("timestamp_ntz").alias("time"), F.col("volume").alias("value"))}
    order = Window.partitionBy("panel").orderBy("time", "series_id")
    parts = [df.orderBy("time", "series_id").limit(rows).select(F.lit(name).alias("panel"), "*") for name, df in panels.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "panel", F.row_number().over(order).cast("int").alias("position"), "series_id", "time", "value")


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel and quantile, how often the actual value lies at or below the forecast, and the loss.

    The three models are fitted side by side, so that one's last tasks and small steps leave no executor idle."""
    panels = {"population": forecasting.population_quantile_forecast, "electricity": forecasting.electricity_quantile_forecast,
              "traffic": forecasting.traffic_quantile_forecast}
    with ThreadPoolExecutor(len(panels)) as pool:
        found = [pool.submit(inheritable_thread_target(spark)(forecast), spark, data_dir) for forecast in panels.values()]
    parts = [rows.result().select(F.lit(name).alias("panel"), "quantile", "value", "actual") for name, rows in zip(panels, found)]
    scored = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter("actual IS NOT NULL")
    return scored.groupBy("panel", "quantile").agg(
        F.count("*").alias("n"), F.avg((F.col("actual") <= F.col("value")).cast("double")).alias("share_below"),
        F.avg(fc.pinball(F.col("actual"), F.col("value"), F.col("quantile"))).alias("loss"))


def electricity_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, a week of history and the final day with its forecast bands and their loss.

    A second table holds mean actual and forecast by hour, day, weekday and month."""
    panel, _ = forecasting._electricity(spark, data_dir)
    model = forecasting.stored_electricity_model(spark, data_dir)
    if model is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    spec = model.spec
    cutoff = fc.global_max(panel, "hours_from_start") - spec.horizon
    origins = forecasting._last_training_origins(panel, cutoff)
    names = {q: f"q{round(100 * q):02d}" for q in spec.quantiles}
    ahead = model.predict_at(panel, origins, model.stats).groupBy("series_id", "origin", "time_idx").agg(
        *(F.max(F.when(F.col("quantile") == q, F.col("value"))).alias(name) for q, name in names.items()))
    actual = panel.select("series_id", F.col("hours_from_start").alias("time_idx"), F.col("y").alias("actual"))
    past = actual.join(ahead.select("series_id", "origin").distinct(), "series_id").filter(
        (F.col("time_idx") <= F.col("origin")) & (F.col("time_idx") > F.col("origin") - spec.history))
    rows = ahead.join(actual, ["series_id", "time_idx"], "left").unionByName(past, allowMissingColumns=True)
    losses = [fc.pinball(F.col("actual"), F.col(name), F.lit(q)) for q, name in names.items()]
    time = F.timestamp_add("HOUR", F.col("time_idx"), F.lit(spec.base_time).cast("timestamp_ntz"))
    report = forecasting.materialize(rows.select("series_id", "time_idx", time.alias("time"), "actual", *names.values(),
                                                 (sum(losses[1:], losses[0]) / len(losses)).alias("loss")))
    parts = calendar_columns("time")
    scored = report.filter("loss IS NOT NULL").select("actual", "q50", *(c.alias(k) for k, c in parts.items()))
    (scored.unpivot(["actual", "q50"], list(parts), "part", "value").groupBy("part", "value")
     .agg(F.count("*").alias("n"), F.avg("actual").alias("mean_actual"), F.avg("q50").alias("mean_forecast"))
     .write.mode("overwrite").parquet(dataset_store(spark, data_dir, "reports", "electricity_calendar")))
    return report


def electricity_unseen_meter_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored electricity model applied to the meters of exported files, which it never saw, each
    scaled by its own history. A second table compares each file's error with the last value's."""
    model = forecasting.stored_electricity_model(spark, data_dir)
    if model is None:
        return spark.createDataFrame([], forecasting.FORECAST_SCHEMA)
    spec = model.spec
    index = F.timestamp_diff("HOUR", F.lit(spec.base_time).cast("timestamp_ntz"), F.col("time"))
    panel = forecasting.materialize(electricity.exported_hours(spark, data_dir).select(
        F.col("consumer_id").alias("series_id"), index.alias("hours_from_start"), F.col("power_usage").alias("y")))
    last = fc.global_max(panel, "hours_from_start")
    if last is None:
        return spark.createDataFrame([], forecasting.FORECAST_SCHEMA)
    origins = panel.filter(F.col("hours_from_start") <= last - spec.horizon).groupBy("series_id").agg(
        F.max("hours_from_start").alias("origin"), F.max_by("y", "hours_from_start").alias("last"), F.count("*").alias("n"))
    origins = origins.filter(F.col("n") >= spec.min_history)
    found = forecasting.materialize(forecasting._with_actuals(
        model.predict_at(panel, origins, model.own_stats(panel, origins)), panel))
    (found.filter("quantile = 0.5 AND actual IS NOT NULL").join(origins.select("series_id", "last"), "series_id")
     .groupBy(F.substring_index("series_id", ":", 1).alias("export_id"))
     .agg(F.count("*").alias("n"), F.avg(F.abs(F.col("actual") - F.col("value"))).alias("mae"),
          F.avg(F.abs(F.col("actual") - F.col("last"))).alias("mae_last_value"))
     .write.mode("overwrite").parquet(dataset_store(spark, data_dir, "reports", "unseen_meters")))
    return found


def traffic_station_backtest(spark: SparkSession, data_dir: str, first: int = 61, end: int = 132) -> DataFrame:
    """Error of the traffic forecaster by months ahead, over every month after ``first`` + 11.

    ``first`` and ``end`` are month indexes. The model is fitted anew every 12 months, on the months up
    to then, and forecasts from each of the next 12. All forecasts are stored."""
    panel = forecasting._traffic(spark, data_dir)
    folder = dataset_store(spark, data_dir, "reports", "traffic_backtest")
    stations = panel.select("series_id").distinct()
    cutoffs = range(first, end, TRAFFIC.horizon)
    for cutoff in cutoffs:
        try:
            model = QuantileForecaster.fit(panel, cutoff, TRAFFIC)
        except EmptyTrainingSet:
            return spark.createDataFrame([], BACKTEST_SCHEMA)
        months = F.sequence(F.lit(cutoff).cast("bigint"), F.lit(min(cutoff + TRAFFIC.horizon, end) - 1).cast("bigint"))
        origins = stations.select("series_id", F.explode(months).alias("origin"))
        found = forecasting._with_actuals(model.predict_at(panel, origins, model.stats), panel, idx="time_idx")
        found = found.filter(F.col("time_idx").between(first + TRAFFIC.horizon, end))
        found.write.mode("overwrite").parquet(f"{folder}/fitted_at={cutoff}")
    last = panel.select("series_id", F.col("time_idx").alias("origin"), F.col("y").alias("last"))
    median, actual = F.col("quantile") == 0.5, F.col("actual")
    return forecasting.materialize(
        spark.read.parquet(folder).filter(F.col("fitted_at").isin(*cutoffs)).join(last, ["series_id", "origin"]).groupBy("step").agg(
            F.count_if(median).alias("n"), F.avg(F.when(median, F.abs(actual - F.col("value")))).alias("mae"),
            F.avg(F.when(median, F.abs(actual - F.col("last")))).alias("baseline_mae"),
            F.avg(fc.pinball(actual, F.col("value"), F.col("quantile"))).alias("quantile_loss")))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the block-hours that the curated store and both fact tables hold, and those that are
    missing or differ; these are also written one by one. Stores that don't exist are loaded first."""
    curated, tables = dataset_store(spark, data_dir, "curated_population"), star.star_tables(spark, data_dir)
    if not ingest.holds_months(spark, curated):
        ingest.daily_curated_population(spark, data_dir)
    for table, load in (("pop_detail_flat", star.star_load_flat), ("pop_detail_arrays", star.star_load_arrays)):
        if tables.read(table).isEmpty():
            load(spark, data_dir)

    def counts(total: str, *parts: F.Column) -> F.Column:
        return F.xxhash64(F.concat(F.array(total), *parts)).alias("counts")

    blocks = tables.read("pop_info").select(F.col("pop_id").alias("pop_info_id"), "census_id")

    def facts(name: str, *parts: F.Column) -> DataFrame:
        return tables.read(name).join(blocks, "pop_info_id", "left").select(
            "census_id", F.col("pop_time").alias("time"), F.lit(name).alias("held_by"), counts("pop_total", *parts))

    merged = star.fact_band_columns()
    held = (spark.read.parquet(curated).select("census_id", "time", F.lit("curated").alias("held_by"),
                                               counts("xpop_total", F.array(*bands.merged_band_names())))
            .unionByName(facts("pop_detail_flat", F.array(*merged)))
            .unionByName(facts("pop_detail_arrays", F.col("pop_m"), F.col("pop_f")))
            .unionByName(tables.read("rejects").filter("reason <> 'unknown block'").select("census_id", "time", F.lit("rejects").alias("held_by")),
                         allowMissingColumns=True))
    by_hour = held.groupBy("census_id", "time").agg(
        *(F.coalesce(F.bool_or(F.col("held_by") == source), F.lit(False)).alias(name) for name, source in {
            "curated": "curated", "flat_facts": "pop_detail_flat", "array_facts": "pop_detail_arrays", "turned_away": "rejects"}.items()),
        F.coalesce(F.min("counts") != F.max("counts"), F.lit(False)).alias("different"))
    by_hour = forecasting.materialize(by_hour.select(
        "census_id", "time", "curated", "flat_facts", "array_facts", F.expr("curated AND turned_away").alias("rejected"),
        F.expr("curated AND NOT turned_away AND NOT (flat_facts AND array_facts)").alias("missing"), "different"))
    by_hour.filter("missing OR different").write.mode("overwrite").parquet(
        dataset_store(spark, data_dir, "reports", "store_differences"))
    return by_hour.groupBy(F.to_date("time").alias("day")).agg(
        *(F.count_if(F.col(c)).alias(c) for c in ("curated", "flat_facts", "array_facts", "rejected", "missing", "different")))
