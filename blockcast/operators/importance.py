"""What a forecaster relies on: its error when one input at a time is masked."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockcast.operators.forecaster import (BASE_FEATURES, EXAMPLES_AT_ONCE, INPUTS_OF, Calendar, QuantileForecaster, feature_names,
                                            past_inputs, to_model_scale)
from blockcast.operators.quantile_regression import Examples
from blockcast.operators.windows import windows_at


def masked_maes(model: QuantileForecaster, panel: DataFrame, origins: DataFrame, stats: DataFrame) -> dict[tuple[str, str], float]:
    """The median forecast's mean absolute error with each input masked, by kind and name; ``("known", "none")`` is that with none masked.

    A known input of the target time is masked by its mean over the training rows, a past hour by the mean of the
    series' own history. Each window is sent to its task once, which masks its inputs in turn and adds up the errors."""
    spec = model.spec
    ahead = F.col(spec.idx) - F.col("origin")
    actual = panel.join(origins.select("series_id", "origin"), "series_id").filter(ahead.between(1, spec.horizon)).groupBy("series_id", "origin").agg(
        F.array(*(F.max(F.when(ahead == step, F.col("y"))) for step in range(1, spec.horizon + 1))).alias("actual"))

    def norm(y):
        return (to_model_scale(y, spec) - F.col("center")) / F.col("scale")

    mean = F.aggregate("history", F.lit(0.0), lambda a, v: a + v) / F.size("history")
    windows = windows_at(panel, origins, spec.history, spec.horizon, idx=spec.idx).join(actual, ["series_id", "origin"]).join(stats, "series_id")
    windows = windows.select("origin", "center", "scale", "effect", norm(mean).alias("mean"), F.transform("history", norm).alias("history"), "actual").persist()
    try:
        first, last = windows.agg(F.min("origin"), F.max("origin")).first()
        if first is None:
            return {}
        calendar = Calendar.between(panel.sparkSession, first + 1, last + spec.horizon, spec)
        sums = Examples(windows, iter).summed(partial(
            _add_errors, spec=spec, calendar=calendar, weights=np.array(model.model.weights), offsets=np.array(model.offsets), means=model.model.means))
    finally:
        windows.unpersist()
    names = [("known", n) for n in ("none", *INPUTS_OF[spec.calendar])] + [("history", str(ago)) for ago in range(spec.history)]
    errors, counts = sums.reshape(2, -1)
    return {name: float(error / n) for name, error, n in zip(names, errors, counts) if n}


def _add_errors(batches: Iterator[pa.RecordBatch], spec, calendar: Calendar, weights: np.ndarray, offsets: np.ndarray, means: tuple[float, ...]) -> np.ndarray:
    """Per masked input the summed errors of one task's windows, then the numbers of errors."""
    names, groups, base = feature_names(spec), INPUTS_OF[spec.calendar], len(BASE_FEATURES)
    sums, counts = (np.zeros(1 + len(groups) + spec.history) for _ in range(2))
    median, steps = spec.quantiles.index(0.5), np.arange(1, spec.horizon + 1)
    at_once = max(EXAMPLES_AT_ONCE // spec.horizon, 1)
    for batch in (whole.slice(low, at_once) for whole in batches for low in range(0, whole.num_rows, at_once)):
        origin, center, scale, effect, mean = (batch.column(i).to_numpy(zero_copy_only=False)[:, None] for i in range(5))
        history, length = np.zeros((len(origin), spec.history)), batch.column(5).value_lengths().to_numpy()
        history[np.arange(spec.history) >= spec.history - length[:, None]] = batch.column(5).flatten().to_numpy(zero_copy_only=False)
        actual = batch.column(6).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, spec.horizon)

        def score(place: int, past: np.ndarray, known: np.ndarray) -> None:
            at = np.sort(past + known, axis=0)[median].reshape(actual.shape) * scale + center
            value = np.logaddexp(0, at) if spec.transform == "softplus" else at
            error = np.abs(actual - value)
            sums[place] += np.nansum(error)
            counts[place] += np.count_nonzero(~np.isnan(error))

        def from_past(values: np.ndarray) -> np.ndarray:
            return weights[:, :base] @ past_inputs(values, length, effect, spec).reshape(base, -1)

        inputs = calendar.at((origin + steps).ravel())
        fixed = weights[:, -1:] + np.tile(offsets.T, len(origin))
        past, known = from_past(history), weights[:, base:-1] @ inputs + fixed
        score(0, past, known)
        for place, columns in enumerate(groups.values(), 1):
            masked = inputs.copy()
            for c in columns:
                masked[names.index(c) - base] = means[names.index(c)]
            score(place, past, weights[:, base:-1] @ masked + fixed)
        for ago in range(spec.history):
            kept = history[:, -1 - ago].copy()
            history[:, -1 - ago] = np.where(ago < length, mean[:, 0], 0.0)
            score(1 + len(groups) + ago, from_past(history), known)
            history[:, -1 - ago] = kept
    return np.concatenate([sums, counts])
