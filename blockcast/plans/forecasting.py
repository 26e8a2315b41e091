"""Forecasting jobs: windows, the global quantile forecaster for population, electricity and
traffic panels, stored-model scoring, early stopping, tuning and feature importance."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockcast.functions.time import compose_time, hours_since
from blockcast.operators import forecast as fc
from blockcast.operators import population as pop
from blockcast.operators import sampling
from blockcast.operators.forecaster import (BASE_FEATURES, ELECTRICITY, HOURLY_FEATURES, POPULATION, TRAFFIC, PanelSpec,
                                            QuantileForecaster, TrainingWindows, feature_names, fit_stats, with_base_time)
from blockcast.operators.importance import masked_maes
from blockcast.operators.panels import fill_missing_steps as fill_steps
from blockcast.operators.quantile_regression import EmptyTrainingSet, Setting, best_round, judge_settings
from blockcast.operators.windows import cut_windows, gap_filled, series_stats, window_origins, windows_at
from blockcast.operators.windows import window_features as window_feature_rows
from blockcast.plans import electricity, population, traffic
from blockcast.session import dataset_store
from blockcast.sources.tables import POP_HOURLY_RAW, by_series, read_table

FORECAST_SCHEMA = ("series_id string, origin bigint, step int, time_idx bigint, quantile double, "
                   "value double, actual double")
SAVE_LOAD_SCHEMA = "series_id string, step int, quantile double, value_before double, value_after double"
ROUNDS_SCHEMA = "round int, train_loss double, val_loss double, best boolean"
TRIALS_SCHEMA = "trial int, inputs string, ridge double, val_loss double, best boolean"
IMPORTANCE_SCHEMA = "kind string, name string, mae double, masked_mae double, increase double"

SEED = 42


# ---------------------------------------------------------------- population panel pieces

def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a panel that several steps reuse: an eager checkpoint to the
    cluster's shared ``spark.checkpoint.dir``, so reuse and lost executors never recompute
    it from the raw tables."""
    return df.checkpoint(eager=True)


def _cutoff(spark: SparkSession, data_dir: str, spec: PanelSpec = POPULATION) -> int:
    """The last training index: a horizon before the panel's last hour. Each hour is parsed once."""
    hour = hours_since(compose_time("base_date", "time_slot"))
    last = read_table(spark, data_dir, POP_HOURLY_RAW).select("base_date", "time_slot").distinct().agg(F.max(hour)).first()[0]
    return (last or 0) - spec.horizon


def _panel(spark: SparkSession, data_dir: str, eligible: bool | None = None, block: str | None = None) -> DataFrame:
    """The population panel of all blocks, of the eligible or the other ones, or of one. Lines of other blocks are
    dropped before anything is grouped or stored."""
    raw = read_table(spark, data_dir, POP_HOURLY_RAW)
    if eligible is not None:
        chosen = population.eligible_blocks(raw).withColumnRenamed("census_id", "block_code")
        raw = raw.join(chosen, "block_code", "left_semi" if eligible else "left_anti")
    if block is not None:
        raw = raw.filter(F.col("block_code") == block)
    return pop.population_panel(raw).select("series_id", "time", "y", "hours_from_start")


def fill_missing_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour between each block's first and last row; a missing hour repeats the
    previous value and is marked as filled."""
    return fill_steps(_panel(spark, data_dir))


def _training_windows(elig: DataFrame, cutoff: int, spec: PanelSpec) -> DataFrame:
    filled = gap_filled(elig).filter(F.col("hours_from_start") <= cutoff)
    return cut_windows(filled, spec.history, spec.horizon, spec.min_history)


def _prediction_windows(elig: DataFrame, spec: PanelSpec) -> DataFrame:
    last = elig.groupBy("series_id").agg((F.max("hours_from_start") - spec.horizon).alias("origin"))
    return windows_at(elig, last, spec.history, spec.horizon, with_future=True, min_history=spec.min_history)


def training_windows(spark: SparkSession, data_dir: str, spec: PanelSpec = POPULATION) -> DataFrame:
    """Every sliding history / horizon sample of the gap-filled training rows of eligible blocks."""
    return _training_windows(_panel(spark, data_dir, eligible=True), _cutoff(spark, data_dir, spec), spec)


def prediction_windows(spark: SparkSession, data_dir: str, spec: PanelSpec = POPULATION) -> DataFrame:
    """The last window of each eligible block: up to a week of history and its final day."""
    return _prediction_windows(by_series(_panel(spark, data_dir, eligible=True)), spec)


def window_features(spark: SparkSession, data_dir: str, spec: PanelSpec = POPULATION) -> DataFrame:
    """Per training window: history length, the block's training centre and scale and the
    relative positions of its steps."""
    elig, cutoff = by_series(_panel(spark, data_dir, eligible=True)), _cutoff(spark, data_dir, spec)
    return window_feature_rows(_training_windows(elig, cutoff, spec), series_stats(gap_filled(elig), cutoff), spec.horizon)


def subsample_windows(spark: SparkSession, data_dir: str, fraction: float = 0.5) -> DataFrame:
    """A reproducible half of the training windows, chosen by a seeded hash. Only their origins are drawn up."""
    origins = window_origins(_panel(spark, data_dir, eligible=True), _cutoff(spark, data_dir), POPULATION.horizon, POPULATION.min_history)
    return sampling.keep_half(origins, ["series_id", "origin"], SEED, fraction)


# ---------------------------------------------------------------- population forecaster

def _model_path(spark, data_dir, name):
    return dataset_store(spark, data_dir, "models", name)


def _with_actuals(forecasts: DataFrame, panel: DataFrame, idx: str = "hours_from_start") -> DataFrame:
    actual = panel.select("series_id", F.col(idx).cast("bigint").alias("time_idx"), F.col("y").alias("actual"))
    return forecasts.join(actual, ["series_id", "time_idx"], "left").select(
        "series_id", "origin", "step", "time_idx", "quantile", "value", "actual")


def _last_training_origins(panel: DataFrame, cutoff: int, idx: str = "hours_from_start") -> DataFrame:
    return panel.filter(F.col(idx) <= cutoff).groupBy("series_id").agg(F.max(idx).alias("origin"))


def fit_population_model(spark: SparkSession, data_dir: str, name: str = "population",
                         **settings) -> tuple[QuantileForecaster, DataFrame, int]:
    """Fit the population forecaster on all eligible blocks and store it under ``name``."""
    train, cutoff = by_series(_panel(spark, data_dir, eligible=True)), _cutoff(spark, data_dir)
    model = QuantileForecaster.fit(train, cutoff, POPULATION, **settings)
    model.save(_model_path(spark, data_dir, name))
    return model, train, cutoff


def stored_population_model(spark: SparkSession, data_dir: str) -> QuantileForecaster | None:
    """The stored population model, fitted and stored first if there is none yet; None when
    no block is complete enough to train on."""
    path = _model_path(spark, data_dir, "population")
    if not QuantileForecaster.is_current(spark, path):
        try:
            fit_population_model(spark, data_dir)
        except EmptyTrainingSet:
            return None
    return QuantileForecaster.load(spark, path)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def population_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model over all eligible blocks; seven quantiles of each block's final 24 hours."""
    try:
        model, train, cutoff = fit_population_model(spark, data_dir)
    except EmptyTrainingSet:
        return _empty(spark, FORECAST_SCHEMA)
    f = model.predict_at(train, _last_training_origins(train, cutoff), model.stats)
    return _with_actuals(f, train)


def save_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the fitted model next to those of the same model written out and read
    back in a new session."""
    try:
        model, train, cutoff = fit_population_model(spark, data_dir)
    except EmptyTrainingSet:
        return _empty(spark, SAVE_LOAD_SCHEMA)
    origins = _last_training_origins(train, cutoff)
    before = model.predict_at(train, origins, model.stats)
    loaded = QuantileForecaster.load(spark.newSession(), _model_path(spark, data_dir, "population"))
    after = loaded.predict_at(train, origins, loaded.stats)
    return before.select("series_id", "step", "quantile", F.col("value").alias("value_before")).join(
        after.select("series_id", "step", "quantile", F.col("value").alias("value_after")),
        ["series_id", "step", "quantile"], "full")


def predict_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model applied, without refitting, to the last window of every eligible block."""
    model = stored_population_model(spark, data_dir)
    if model is None:
        return _empty(spark, FORECAST_SCHEMA)
    elig = by_series(_panel(spark, data_dir, eligible=True))
    wins = materialize(_prediction_windows(elig, POPULATION))
    return _with_actuals(model.predict_windows(wins, model.stats_for(elig, wins)), elig)


def unseen_block_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model applied to the blocks that it wasn't trained on: each is scaled by its own history and has
    the effect of an unknown block. Blocks with too short a history are left out."""
    model = stored_population_model(spark, data_dir)
    if model is None:
        return _empty(spark, FORECAST_SCHEMA)
    rows, cutoff = by_series(_panel(spark, data_dir, eligible=False)), _cutoff(spark, data_dir)
    origins = rows.filter(F.col("hours_from_start") <= cutoff).groupBy("series_id").agg(
        F.max("hours_from_start").alias("origin"), F.min("hours_from_start").alias("first"))
    origins = origins.filter(F.col("origin") - F.col("first") + 1 >= POPULATION.min_history).drop("first")
    return _with_actuals(model.predict_at(rows, origins, model.own_stats(rows, origins)), rows)


def predict_at_origin(spark: SparkSession, data_dir: str, block: str | None = None, origin: int = 200) -> DataFrame:
    """One block forecast from a chosen past hour (default: the smallest eligible block)."""
    model = stored_population_model(spark, data_dir)
    if model is None:
        return _empty(spark, FORECAST_SCHEMA)
    if block is None:
        block = population.eligible_blocks(read_table(spark, data_dir, POP_HOURLY_RAW)).agg(F.min("census_id")).first()[0]
    rows = materialize(_panel(spark, data_dir, block=block))
    origins = spark.createDataFrame([(block, origin)], "series_id string, origin bigint")
    f = model.predict_at(rows, origins, model.stats_for(rows, origins))
    return _with_actuals(f, rows)


# ---------------------------------------------------------------- electricity and traffic

def _electricity(spark, data_dir) -> tuple[DataFrame, PanelSpec]:
    p = by_series(electricity.electricity_panel(spark, data_dir).select(
        F.col("consumer_id").alias("series_id"), "time", F.col("power_usage").alias("y"), "hours_from_start"))
    base = p.select(F.timestamp_add("HOUR", -F.col("hours_from_start"), F.col("time")).alias("b")).first()
    spec = with_base_time(ELECTRICITY, base["b"].strftime("%Y-%m-%d %H:%M:%S")) if base else ELECTRICITY
    return p, spec


def electricity_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model over all meters; seven quantiles of each meter's final 24 hours."""
    p, spec = _electricity(spark, data_dir)
    last = fc.global_max(p, "hours_from_start")
    if last is None:
        return _empty(spark, FORECAST_SCHEMA)
    cutoff = last - spec.horizon
    try:
        model = QuantileForecaster.fit(p, cutoff, spec)
    except EmptyTrainingSet:
        return _empty(spark, FORECAST_SCHEMA)
    model.save(_model_path(spark, data_dir, "electricity"))
    f = model.predict_at(p, _last_training_origins(p, cutoff), model.stats)
    return _with_actuals(f, p)


def stored_electricity_model(spark: SparkSession, data_dir: str) -> QuantileForecaster | None:
    """The stored electricity model, fitted and stored first if there is none yet; None when the
    sheets are too short to train on."""
    path = _model_path(spark, data_dir, "electricity")
    if not QuantileForecaster.is_current(spark, path):
        electricity_quantile_forecast(spark, data_dir)
    return QuantileForecaster.load(spark, path) if QuantileForecaster.is_current(spark, path) else None


def electricity_future_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored electricity model forecasting the 24 hours after the end of the data for
    every meter active at the last hour."""
    p, spec = _electricity(spark, data_dir)
    model = stored_electricity_model(spark, data_dir)
    if model is None:
        return _empty(spark, "series_id string, step int, time timestamp_ntz, time_idx bigint, quantile double, value double")
    last = fc.global_max(p, "hours_from_start")
    active = p.filter(F.col("hours_from_start") == last).select("series_id", F.lit(last).cast("bigint").alias("origin"))
    hist = p.filter(F.col("hours_from_start") > last - spec.history)
    f = model.predict_at(hist, active, model.stats_for(p, active))
    base = F.lit(spec.base_time).cast("timestamp_ntz")
    return f.select("series_id", "step", F.timestamp_add("HOUR", F.col("time_idx"), base).alias("time"),
                    "time_idx", "quantile", "value")


def _traffic(spark, data_dir) -> DataFrame:
    return by_series(traffic.monthly_panel(spark, data_dir).select(
        F.col("station_no").alias("series_id"), F.col("month").alias("time"), F.col("volume").alias("y"),
        F.col("time_idx").cast("bigint").alias("time_idx")), order="time_idx")


def traffic_quantile_forecast(spark: SparkSession, data_dir: str, origin: int = 120) -> DataFrame:
    """One model over complete stations forecasting 2023's months from 24 months of history."""
    p = _traffic(spark, data_dir)
    try:
        model = QuantileForecaster.fit(p, origin, TRAFFIC)
    except EmptyTrainingSet:
        return _empty(spark, FORECAST_SCHEMA)
    model.save(_model_path(spark, data_dir, "traffic"))
    origins = p.select("series_id").distinct().withColumn("origin", F.lit(origin).cast("bigint"))
    f = model.predict_at(p, origins, model.stats)
    return _with_actuals(f, p, idx="time_idx")


# ---------------------------------------------------------------- early stopping, tuning, importance

def early_stopped_fit(spark: SparkSession, data_dir: str, max_rounds: int = 25, patience: int = 5,
                      tol: float = 1e-4) -> DataFrame:
    """Training round by round: the mean quantile loss of each on training and validation windows.
    It stops after ``patience`` rounds without a ``tol`` gain, and the best round's model is stored."""
    try:
        model, _, _ = fit_population_model(spark, data_dir, "population_early_stopped", validate=True, rounds=max_rounds,
                                           patience=patience, tol=tol)
    except EmptyTrainingSet:
        return _empty(spark, ROUNDS_SCHEMA)
    best = best_round(model.rounds)
    return spark.createDataFrame([(i + 1, r.train_loss, r.val_loss, i == best) for i, r in enumerate(model.rounds)], ROUNDS_SCHEMA)


#: Sets of inputs that tuning compares.
INPUT_SETS = {"last values": BASE_FEATURES, "last values, hour and weekday": BASE_FEATURES + HOURLY_FEATURES,
              "all": feature_names(POPULATION)}


def _tuning_part(origin: np.ndarray, first: int, horizon: int) -> np.ndarray:
    """Parts by origin, each a horizon long but the first; one is skipped before each judged part, so that no target is shared."""
    return np.maximum(-((first - origin) // horizon), -1) + 1


def forecaster_tuning(spark: SparkSession, data_dir: str, ridges: tuple[float, ...] = (1e-4, 1e-2, 1e-1, 1.0), folds: int = 3) -> DataFrame:
    """Every set of inputs with every ridge: the mean quantile loss on ``folds`` successive days, each forecast by what
    was learnt before it, and the best trial. More settings cost no further pass over the windows."""
    spec, cutoff = POPULATION, _cutoff(spark, data_dir)
    elig = by_series(_panel(spark, data_dir, eligible=True))
    first = cutoff - spec.horizon * (folds + 1)  # the last origin before the first judged day's
    spec = replace(spec, last_index=first)
    inputs = feature_names(spec)
    trials = [(name, Setting(tuple(chosen), ridge)) for name, chosen in INPUT_SETS.items() for ridge in ridges]
    windows = TrainingWindows(elig, cutoff, fit_stats(elig, first, spec), spec, partial(_tuning_part, first=first, horizon=spec.horizon))
    try:
        losses = judge_settings(windows.examples(), inputs, [s for _, s in trials], [(k, k + 1) for k in range(1, folds + 1)], spec.quantiles)
    except EmptyTrainingSet:
        return _empty(spark, TRIALS_SCHEMA)
    finally:
        windows.series.unpersist()
    best = losses.index(min(losses))
    return spark.createDataFrame([(i + 1, name, setting.ridge, loss, i == best)
                                  for i, ((name, setting), loss) in enumerate(zip(trials, losses))], TRIALS_SCHEMA)


def masked_errors(model: QuantileForecaster, panel: DataFrame, origins: DataFrame, stats: DataFrame) -> DataFrame:
    """By how much the median forecast's mean absolute error grows when one input is masked: each known input of the
    target time by its mean over the training rows, each past hour by the mean of the series' own history."""
    errors = masked_maes(model, panel, origins, stats)
    mae = errors.pop(("known", "none"), None)
    return panel.sparkSession.createDataFrame([(*name, mae, masked, masked - mae) for name, masked in errors.items()], IMPORTANCE_SCHEMA)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the stored population model's error on the final day grows without each input and past hour."""
    model = stored_population_model(spark, data_dir)
    if model is None:
        return _empty(spark, IMPORTANCE_SCHEMA)
    panel, cutoff = by_series(_panel(spark, data_dir, eligible=True)), _cutoff(spark, data_dir)
    return masked_errors(model, panel, _last_training_origins(panel, cutoff), model.stats)


def masked_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the stored electricity model's error on each meter's final day grows without each input and past hour."""
    model = stored_electricity_model(spark, data_dir)
    if model is None:
        return _empty(spark, IMPORTANCE_SCHEMA)
    panel, spec = _electricity(spark, data_dir)
    cutoff = fc.global_max(panel, "hours_from_start") - spec.horizon
    return masked_errors(model, panel, _last_training_origins(panel, cutoff), model.stats)


def forecast_mae_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per eligible block: hours scored, mean absolute error of the learned median forecast of
    the final 24 hours and of the last-value forecast from the same origin."""
    f = population_quantile_forecast(spark, data_dir).filter("quantile = 0.5 AND actual IS NOT NULL")
    last = _panel(spark, data_dir, eligible=True).select("series_id", F.col("hours_from_start").alias("origin"), F.col("y").alias("last"))
    return f.join(last, ["series_id", "origin"]).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("actual") - F.col("value"))).alias("mae_model"),
        F.avg(F.abs(F.col("actual") - F.col("last"))).alias("mae_last_value"))
