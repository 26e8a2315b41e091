"""A global multi-horizon quantile forecaster.

One model serves every series of a panel.  Targets are normalised per series (optionally
through an inverse softplus so forecasts stay positive), windows are cut from the gap-filled
panel, and each (window, step) becomes one training row whose inputs are known at the origin:
the last value, the value one season and one long season before the target, recent and
whole-history means, the series' own effect, the step and calendar terms of the target time.  A
linear quantile regression predicts the normalised target at each quantile, so bands vary with the
inputs; what it misses per step and quantile on a calibration window that precedes the scored window
is added.  The inverse normaliser is monotone, so sorted quantiles never cross.

A series' effect is what it usually gains over its value one season before.  It is shrunk towards that of
all series, which also stands for series that the model never saw.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockcast.functions.numeric import inverse_softplus, safe_scale, softplus
from blockcast.operators import window_sums
from blockcast.operators.forecast import QUANTILES
from blockcast.operators.quantile_regression import EmptyTrainingSet, Examples, LinearQuantiles, Round, best_round, fit_examples
from blockcast.operators.ranks import ranked
from blockcast.operators.star import dense_codes
from blockcast.operators.windows import gap_filled, series_stats, windows_at
from blockcast.session import path_exists


@dataclass(frozen=True)
class PanelSpec:
    """Window and normaliser settings of one panel."""
    history: int = 168
    horizon: int = 24
    min_history: int = 84
    season: int = 24
    long_season: int = 168
    transform: str = "softplus"          # "softplus" or "standard"
    calendar: str = "hourly"             # "hourly" or "monthly"
    base_time: str = "2024-02-19 00:00:00"  # time of index 0 of an hourly panel
    calib_span: int = 48
    idx: str = "hours_from_start"
    quantiles: tuple[float, ...] = QUANTILES
    #: last index that the regressor learns from, set when fitting. Later times have their own hour and weekday,
    #: but the day of month, month and index of this one, as no training row shows what comes after.
    last_index: int | None = None
    #: effect of a series that the model doesn't know, set when fitting
    unknown_effect: float = 0.0


#: Hourly population counts per block.
POPULATION = PanelSpec()
#: Hourly electricity means per meter (index 0 is set from the data).
ELECTRICITY = PanelSpec()
#: Monthly traffic volumes per station (index 1 is January of the first year).
TRAFFIC = PanelSpec(history=24, horizon=12, min_history=24, season=12, long_season=24,
                    transform="standard", calendar="monthly", calib_span=12, idx="time_idx")

#: Training examples that a task makes at a time.
EXAMPLES_AT_ONCE = 8192
#: Hours of all series together that a task compares with their forecasts at a time.
RANKED_AT_ONCE = 65536

#: Parts of the time span of which a training row's own is left out of its series' effect.
FOLDS = 5
#: Seasons of a series that weigh as much as all other series in its effect.
SHRINK = 3

BASE_FEATURES = ["last", "lag_season", "lag_long", "mean_season", "mean_history", "series_effect", "step_frac"]
#: Known inputs of the target time: hour of day and weekday (hourly panels), month of year (monthly).
HOURLY_FEATURES = ["hour_sin", "hour_cos", "hour2_sin", "hour2_cos", "dow_sin", "dow_cos", "weekend"]
MONTHLY_FEATURES = ["month_sin", "month_cos"]
#: Known inputs with a longer cycle: day of month, month of year and the index in years as a trend.
LONG_CYCLE_FEATURES = {"hourly": ["dom_sin", "dom_cos", "month_sin", "month_cos", "index_years"],
                       "monthly": ["index_years"]}

#: The columns that code each known input.
INPUTS_OF = {"hourly": {"hour": ["hour_sin", "hour_cos", "hour2_sin", "hour2_cos"], "day": ["dom_sin", "dom_cos"],
                        "day_of_week": ["dow_sin", "dow_cos", "weekend"], "month": ["month_sin", "month_cos"],
                        "hours_from_start": ["index_years"]},
             "monthly": {"month": MONTHLY_FEATURES, "time_idx": ["index_years"]}}


def feature_names(spec: PanelSpec) -> list[str]:
    core = HOURLY_FEATURES if spec.calendar == "hourly" else MONTHLY_FEATURES
    return BASE_FEATURES + core + LONG_CYCLE_FEATURES[spec.calendar]


def to_model_scale(y: Column, spec: PanelSpec) -> Column:
    return inverse_softplus(y) if spec.transform == "softplus" else y.cast("double")


def from_model_scale(t: Column, spec: PanelSpec) -> Column:
    return softplus(t) if spec.transform == "softplus" else t


def fit_stats(panel: DataFrame, cutoff: int | None, spec: PanelSpec) -> DataFrame:
    """Per-series centre and scale of the transformed target over rows up to ``cutoff``, and the effects
    of an unknown series."""
    stats = series_stats(panel.withColumn("_t", to_model_scale(F.col("y"), spec)), cutoff, "_t", idx=spec.idx)
    unknown = F.lit(spec.unknown_effect)
    return stats.select("*", unknown.alias("effect"), F.array_repeat(unknown, FOLDS).alias("fold_effects"))


def _fold(t_idx: Column, spec: PanelSpec) -> Column:
    return F.pmod(F.floor(t_idx / spec.season), F.lit(FOLDS)).cast("int")


def series_effects(panel: DataFrame, cutoff: int, until: int, spec: PanelSpec) -> tuple[DataFrame, float]:
    """``fit_stats`` up to ``cutoff`` with each series' mean gain over one season, from rows up to ``until``, and the mean of all.

    ``fold_effects`` leaves out one part of the time span each, for training rows of that part. The panel is read once."""
    earlier = Window.partitionBy("series_id").orderBy(spec.idx)
    t, fold = to_model_scale(F.col("y"), spec), _fold(F.col(spec.idx), spec)
    rows = gap_filled(panel, idx=spec.idx).filter(F.col(spec.idx) <= cutoff).select(
        "series_id", spec.idx, F.when(~F.col("filled"), t).alias("own"), t.alias("t"), fold.alias("fold"))
    gain = F.when(F.col(spec.idx) <= until, F.col("t") - F.lag("t", spec.season).over(earlier))
    sums = rows.withColumn("gain", gain).groupBy("series_id").agg(
        F.avg("own").alias("center"), safe_scale(F.stddev_samp("own")).alias("scale"),
        *(f(F.when(F.col("fold") == k, F.col("gain"))).alias(f"{n}{k}") for k in range(FOLDS) for n, f in (("s", F.sum), ("n", F.count))))
    sums = sums.filter("series_id IS NOT NULL").checkpoint()
    gains, counts = [F.coalesce(F.col(f"s{k}") / F.col("scale"), F.lit(0.0)) for k in range(FOLDS)], [F.col(f"n{k}") for k in range(FOLDS)]
    total = sums.agg(F.sum(sum(gains[1:], gains[0])), F.sum(sum(counts[1:], counts[0]))).first()
    unknown = float(total[0] or 0.0) / (total[1] or 1)

    def shrunk(folds: list[int]) -> Column:
        n = sum((counts[k] for k in folds), F.lit(0))
        return F.lit(unknown) + (sum((gains[k] for k in folds), F.lit(0.0)) - unknown * n) / (n + SHRINK * spec.season)

    return sums.select("series_id", "center", "scale", shrunk([*range(FOLDS)]).alias("effect"),
                       F.array(*(shrunk([k for k in range(FOLDS) if k != left]) for left in range(FOLDS))).alias("fold_effects")), unknown


def _calendar(t_idx: Column, spec: PanelSpec) -> dict[str, Column]:
    two_pi = 2 * math.pi
    known = t_idx if spec.last_index is None else F.least(t_idx, F.lit(spec.last_index))
    if spec.calendar == "monthly":
        m = F.pmod(t_idx - 1, F.lit(12)).cast("double")
        return {"month_sin": F.sin(m * two_pi / 12), "month_cos": F.cos(m * two_pi / 12),
                "index_years": known.cast("double") / 12.0}
    ts = F.timestamp_add("HOUR", t_idx, F.lit(spec.base_time).cast("timestamp_ntz"))
    h = F.hour(ts).cast("double")
    d = F.weekday(ts).cast("double")
    held = F.timestamp_add("HOUR", known, F.lit(spec.base_time).cast("timestamp_ntz"))
    dom = (F.dayofmonth(held) - 1).cast("double")
    mon = (F.month(held) - 1).cast("double")
    return {"hour_sin": F.sin(h * two_pi / 24), "hour_cos": F.cos(h * two_pi / 24),
            "hour2_sin": F.sin(h * 2 * two_pi / 24), "hour2_cos": F.cos(h * 2 * two_pi / 24),
            "dow_sin": F.sin(d * two_pi / 7), "dow_cos": F.cos(d * two_pi / 7),
            "weekend": (d >= 5).cast("double"),
            "dom_sin": F.sin(dom * two_pi / 31), "dom_cos": F.cos(dom * two_pi / 31),
            "month_sin": F.sin(mon * two_pi / 12), "month_cos": F.cos(mon * two_pi / 12),
            "index_years": known.cast("double") / 8760.0}


def feature_rows(windows: DataFrame, stats: DataFrame, spec: PanelSpec, with_label: bool = True) -> DataFrame:
    """One row per window and step with normalised inputs, and the normalised label on request."""
    w = windows.join(stats, "series_id", "inner")

    def norm(x):
        return (to_model_scale(x, spec) - F.col("center")) / F.col("scale")

    w = w.withColumn("_h", F.transform("history", norm))
    if with_label:
        w = w.withColumn("_f", F.transform("future", norm))
    L = F.size("_h")
    recent = F.slice("_h", F.greatest(L - spec.season + 1, F.lit(1)), spec.season)
    # means of a whole history are taken once a window, before it becomes a row per step
    w = w.withColumns({"_recent": F.aggregate(recent, F.lit(0.0), lambda a, v: a + v) / F.size(recent),
                       "_whole": F.aggregate("_h", F.lit(0.0), lambda a, v: a + v) / L})
    w = w.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(spec.horizon))))
    last = F.element_at("_h", L)
    i_s = L + F.col("step") - spec.season
    i_l = L + F.col("step") - spec.long_season
    lag_s = F.when(i_s >= 1, F.element_at("_h", F.greatest(i_s, F.lit(1)))).otherwise(last)
    cols = {
        "last": last,
        "lag_season": lag_s,
        "lag_long": F.when(i_l >= 1, F.element_at("_h", F.greatest(i_l, F.lit(1)))).otherwise(lag_s),
        "mean_season": F.col("_recent"),
        "mean_history": F.col("_whole"),
        "series_effect": F.col("effect"),
        "step_frac": F.col("step") / F.lit(float(spec.horizon)),
    }
    t_idx = (F.col("origin") + F.col("step")).cast("bigint")
    cols.update(_calendar(t_idx, spec))
    out = [F.col("series_id"), F.col("origin"), F.col("step").cast("int"), t_idx.alias("time_idx"),
           F.col("center"), F.col("scale")]
    out += [cols[n].alias(n) for n in feature_names(spec)]
    if with_label:
        out.append(F.element_at("_f", F.col("step")).alias("label"))
    return w.select(*out)


def past_inputs(history: np.ndarray, length: np.ndarray, effect: np.ndarray, spec: PanelSpec) -> np.ndarray:
    """The ``BASE_FEATURES`` of windows, by input, window and step, as ``feature_rows`` gives them.

    ``history`` has a line of normalised values per window, the latest last, with zeros before the first of its ``length``."""
    width, steps = history.shape[1], np.arange(1, spec.horizon + 1)
    x = np.empty((len(BASE_FEATURES), len(history), spec.horizon))

    def lagged(back: int, otherwise: np.ndarray) -> np.ndarray:
        ago = back - steps  # hours before the origin
        return np.where(ago < length[:, None], history[:, np.maximum(width - 1 - ago, 0)], otherwise)

    x[0] = history[:, -1:]
    x[1] = lagged(spec.season, x[0])
    x[2] = lagged(spec.long_season, x[1])
    x[3] = (history[:, -spec.season:].sum(axis=1) / np.minimum(length, spec.season))[:, None]
    x[4] = (history.sum(axis=1) / length)[:, None]
    x[5] = effect
    x[6] = steps / spec.horizon
    return x


@dataclass(frozen=True)
class Calendar:
    """The known inputs of every index from ``first`` on, a line per input."""
    first: int
    inputs: np.ndarray

    @classmethod
    def between(cls, spark: SparkSession, first: int, last: int, spec: PanelSpec) -> Calendar:
        """A table as long as the time span, whatever the number of series."""
        known = _calendar(F.col("id"), spec)
        rows = spark.range(first, last + 1, numPartitions=1).select(*(known[n] for n in feature_names(spec)[len(BASE_FEATURES):])).toPandas()
        return cls(first, np.ascontiguousarray(rows.to_numpy(float).T))

    @property
    def last(self) -> int:
        return self.first + self.inputs.shape[1] - 1

    def at(self, idx: np.ndarray) -> np.ndarray:
        return self.inputs[:, idx - self.first]


class TrainingWindows:
    """Every training window up to ``cutoff``: the rows of ``feature_rows``, made by the task that needs them.

    Only the gap-filled series are stored, one row each, as a window's steps take many times the room of the hours they
    come from. ``part`` numbers the windows' parts by their origins; windows with a negative number are left out."""

    def __init__(self, panel: DataFrame, cutoff: int, stats: DataFrame, spec: PanelSpec,
                 part: Callable[[np.ndarray], np.ndarray] = np.zeros_like):
        hours = gap_filled(panel, idx=spec.idx).filter(F.col(spec.idx) <= cutoff).groupBy("series_id").agg(
            F.sort_array(F.collect_list(F.struct(F.col(spec.idx).cast("bigint").alias("at"), to_model_scale(F.col("y"), spec).alias("t")))).alias("hours"))
        self.series = hours.join(stats, "series_id").select(
            F.col("hours")[0]["at"].alias("first"), F.transform("hours", lambda h: (h["t"] - F.col("center")) / F.col("scale")).alias("z"),
            "fold_effects", "series_id", "center", "scale").persist()
        self.spec, self.part = spec, part
        first = self.series.agg(F.min("first")).first()[0]
        self.calendar = Calendar.between(panel.sparkSession, first if first is not None else cutoff, cutoff, spec)

    def read(self, only: int | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, ...]]]:
        """What a task does with the series: gives inputs, labels, parts, the series' places in their batch, origins and
        steps, a bounded number of examples at a time."""
        return partial(_cut, spec=self.spec, calendar=self.calendar, part=self.part, only=only)

    def examples(self, only: int | None = None) -> Examples:
        read = self.read(only)
        return Examples(self.series.select("first", "z", "fold_effects"), lambda batches: (found[:3] for _, found in read(batches)))

    def sums(self, only: int | None = None) -> Examples:
        """``examples`` for a fit, which needs only sums over them."""
        if not window_sums.separable(self.spec):
            return self.examples(only)
        return Examples(self.series.select("first", "z", "fold_effects"), partial(
            window_sums.blocks, spec=self.spec, calendar=self.calendar, part=self.part, only=only), partial(window_sums.add_up, horizon=self.spec.horizon))

    def missed(self, weights: np.ndarray, only: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]]:
        """What a task does with the series to give, step by step, how far labels lie above the forecasts of ``weights``."""
        spec, read = self.spec, self.read(only)
        if window_sums.separable(spec):
            found = partial(window_sums.blocks, spec=spec, calendar=self.calendar, part=self.part, only=only, at_once=RANKED_AT_ONCE)
            return lambda batches: window_sums.missed(found(batches), weights, spec.horizon)

        def each_step(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
            for _, (x, label, _, _, _, step) in read(batches):
                error = label - weights[:, :-1] @ x - weights[:, -1:]
                yield from ((k, error[:, step == k + 1]) for k in range(spec.horizon))

        return each_step


def _cut(batches: Iterator[pa.RecordBatch], spec: PanelSpec, calendar: Calendar, part: Callable[[np.ndarray], np.ndarray],
         only: int | None) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, ...]]]:
    at_once, steps = max(EXAMPLES_AT_ONCE // spec.horizon, 1), np.arange(1, spec.horizon + 1)
    for batch in batches:
        first, z, effects = (batch.column(i) for i in range(3))
        first, ends, values = first.to_numpy(), z.offsets.to_numpy(), z.values.to_numpy(zero_copy_only=False)
        effects = effects.flatten().to_numpy().reshape(-1, FOLDS)
        lengths = np.diff(ends)
        for n in np.unique(lengths[lengths >= spec.min_history + spec.horizon]):
            alike = np.flatnonzero(lengths == n)
            for low in range(spec.min_history, n - spec.horizon + 1, at_once):
                rows = np.arange(low, min(low + at_once, n - spec.horizon + 1))  # of a series, up to the origin
                for some in np.split(alike, range(0, len(alike), max(at_once // len(rows), 1))[1:]):
                    origin = first[some, None] + rows - 1
                    parts = part(origin)
                    chosen = parts >= 0 if only is None else parts == only
                    if not chosen.any():
                        continue
                    line, column = np.nonzero(chosen)
                    lines = np.stack([values[ends[i]:ends[i + 1]] for i in some])
                    padded = np.pad(lines, ((0, 0), (spec.history, 0)))
                    history = sliding_window_view(padded, spec.history, axis=1)[line, rows[column]]
                    label = sliding_window_view(lines, spec.horizon, axis=1)[line, rows[column]].ravel()
                    origin, parts = origin[chosen], np.repeat(parts[chosen], spec.horizon)
                    idx = origin[:, None] + steps
                    effect = effects[some[line][:, None], idx // spec.season % FOLDS]
                    x = np.concatenate([past_inputs(history, np.minimum(rows[column], spec.history), effect, spec), calendar.at(idx)])
                    found = x.reshape(len(x), -1), label, parts, np.repeat(some[line], spec.horizon), np.repeat(origin, spec.horizon), np.tile(steps, len(line))
                    known = ~np.isnan(label + found[0].sum(axis=0))
                    yield batch, found if known.all() else tuple(f[..., known] for f in found)


def training_feature_rows(panel: DataFrame, cutoff: int, stats: DataFrame, spec: PanelSpec) -> DataFrame:
    """The rows of ``TrainingWindows`` as a table, with the columns of ``feature_rows``."""
    windows = TrainingWindows(panel, cutoff, stats, spec)
    read, names = windows.read(), feature_names(spec)
    keys = ["series_id", "origin", "step", "time_idx", "center", "scale"]

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (x, label, _, row, origin, step) in read(batches):
            series, center, scale = (batch.column(i).take(pa.array(row)) for i in range(3, 6))
            yield pa.RecordBatch.from_arrays([series, pa.array(origin), pa.array(step, pa.int32()), pa.array(origin + step), center, scale,
                                              *map(pa.array, x), pa.array(label)], [*keys, *names, "label"])

    return windows.series.mapInArrow(table, "series_id string, origin bigint, step int, time_idx bigint, center double, scale double, "
                                     + ", ".join(f"{n} double" for n in [*names, "label"]))


def _held_part(origin: np.ndarray, first_held: int, horizon: int) -> np.ndarray:
    """1 for origins after ``first_held``, 0 for those that the regression learns from, -1 for those between."""
    return np.where(origin > first_held, 1, np.where(origin <= first_held - horizon, 0, -1))


class QuantileForecaster:
    """A fitted model with its normaliser statistics and code table. ``offsets`` holds, per step, what calibration
    adds to each quantile."""

    def __init__(self, spec: PanelSpec, model: LinearQuantiles, offsets: list[list[float]], stats: DataFrame, codes: DataFrame | None = None,
                 rounds: list[Round] | None = None):
        self.spec, self.model, self.offsets, self.stats, self.rounds = spec, model, offsets, stats, rounds
        self._codes = codes

    @property
    def codes(self) -> DataFrame:
        """The series' codes, numbered when they are first asked for."""
        if self._codes is None:
            self._codes = dense_codes(self.stats, "series_id", "code")
        return self._codes

    # ------------------------------------------------------------ fitting
    @classmethod
    def fit(cls, panel: DataFrame, cutoff: int, spec: PanelSpec, validate: bool = False, **settings) -> QuantileForecaster:
        """Fit on windows whose future ends by ``cutoff``. The latest ``calib_span`` origins are held
        back to calibrate the quantiles, and a horizon lies between them and the windows that
        the regression learns from, so that the two share no target.

        With ``validate`` the held windows also decide when training stops and which round is kept."""
        first_held = cutoff - spec.horizon - spec.calib_span
        stats, unknown = series_effects(panel, cutoff, first_held, spec)
        spec = replace(spec, last_index=int(first_held), unknown_effect=unknown)
        windows = TrainingWindows(panel, cutoff, stats, spec, partial(_held_part, first_held=first_held, horizon=spec.horizon))
        try:
            rounds = fit_examples(windows.sums(None if validate else 0), feature_names(spec), spec.quantiles, **settings)
            model = rounds[best_round(rounds)].model
            offsets = cls._calibrated(model, windows)
        finally:
            windows.series.unpersist()
        return cls(spec, model, offsets, stats, rounds=rounds)

    @staticmethod
    def _calibrated(model: LinearQuantiles, windows: TrainingWindows) -> list[list[float]]:
        """Per step and quantile, how far the share of labels below the forecast is off, in label units."""
        table = windows.series.select("first", "z", "fold_effects")
        found = ranked(table, windows.missed(np.array(model.weights), 1), windows.spec.quantiles)
        if len(found) < windows.spec.horizon:
            raise EmptyTrainingSet("too few windows: every series is too short to fit and to calibrate on")
        return [found[step] for step in range(windows.spec.horizon)]

    # ------------------------------------------------------------ scoring
    def stats_for(self, panel: DataFrame, origins: DataFrame) -> DataFrame:
        """Stored statistics for known series; series the model never saw are scaled by their own
        rows up to their origin in ``origins`` and get the unknown series' effect."""
        unknown = origins.select("series_id", "origin").join(self.stats.select("series_id"), "series_id", "left_anti")
        return self.stats.unionByName(self.own_stats(panel, unknown))

    def own_stats(self, panel: DataFrame, origins: DataFrame) -> DataFrame:
        """As for unknown series: centre and scale over each series' own rows up to its origin in ``origins``."""
        past = panel.join(origins.select("series_id", "origin"), "series_id").filter(F.col(self.spec.idx) <= F.col("origin"))
        return fit_stats(past, None, self.spec)

    def predict_rows(self, rows: DataFrame) -> DataFrame:
        """Quantile forecasts for rows of inputs: series_id, origin, step, time_idx, quantile, value."""
        offsets = F.array(*(F.array(*map(F.lit, row)) for row in self.offsets))
        at = F.zip_with(self.model.predict(), F.get(offsets, F.col("step") - 1), lambda a, b: a + b)
        values = F.transform(at, lambda v: from_model_scale(F.col("center") + F.col("scale") * v, self.spec))
        levels = F.array(*map(F.lit, self.spec.quantiles))
        key = ["series_id", "origin", "step", "time_idx"]
        return rows.select(*key, F.explode(F.arrays_zip(levels.alias("quantile"), F.sort_array(values).alias("value"))).alias("z")).select(
            *key, F.col("z.quantile").alias("quantile"), F.col("z.value").alias("value"))

    def predict_windows(self, windows: DataFrame, stats: DataFrame) -> DataFrame:
        """Seven quantile forecasts per window and step."""
        return self.predict_rows(feature_rows(windows, stats, self.spec, with_label=False))

    def predict_at(self, panel: DataFrame, origins: DataFrame, stats: DataFrame) -> DataFrame:
        """Forecasts from chosen (series_id, origin) pairs using the rows up to each origin."""
        w = windows_at(panel, origins, self.spec.history, self.spec.horizon, idx=self.spec.idx)
        return self.predict_windows(w.select("series_id", "origin", "history", "history_length"), stats)

    # ------------------------------------------------------------ storage
    def save(self, path: str) -> None:
        self.stats.write.mode("overwrite").parquet(f"{path}/stats")
        self.codes.write.mode("overwrite").parquet(f"{path}/codes")
        stored = {"spec": asdict(self.spec), "model": asdict(self.model), "offsets": self.offsets}
        self.stats.sparkSession.createDataFrame([(json.dumps(stored),)], "model string").coalesce(1).write.mode(
            "overwrite").text(f"{path}/model")

    @staticmethod
    def is_current(spark: SparkSession, path: str) -> bool:
        """Whether a stored model was written with this library's inputs."""
        if not path_exists(spark, f"{path}/model/_SUCCESS"):
            return False
        stored = json.loads(spark.read.text(f"{path}/model").first()[0])
        return stored["model"]["inputs"] == feature_names(PanelSpec(**stored["spec"]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QuantileForecaster:
        stored = json.loads(spark.read.text(f"{path}/model").first()[0])
        spec, model = stored["spec"], stored["model"]
        return cls(PanelSpec(**spec | {"quantiles": tuple(spec["quantiles"])}),
                   LinearQuantiles(tuple(model["inputs"]), tuple(model["quantiles"]), tuple(map(tuple, model["weights"])), tuple(model["means"])),
                   stored["offsets"], spark.read.parquet(f"{path}/stats"), spark.read.parquet(f"{path}/codes"))


def with_base_time(spec: PanelSpec, base_time: str) -> PanelSpec:
    return replace(spec, base_time=base_time)
