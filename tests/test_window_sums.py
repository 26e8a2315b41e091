"""Sums and ranks over training windows equal those over the written-out examples, and stay small."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from blockcast.operators import quantile_regression as qr
from blockcast.operators import ranks, window_sums
from blockcast.operators.forecaster import POPULATION, TRAFFIC, Calendar, _cut, _held_part, feature_names


def _series(spec, rng):
    """Made-up series of unlike starts and lengths, one of them too short and one with unknown values."""
    lengths = [300, 300, 290, 205, spec.min_history + spec.horizon, spec.min_history]
    values = [rng.normal(size=n) for n in lengths]
    values[1][[40, 180]] = np.nan
    return pa.RecordBatch.from_arrays([pa.array([0, 0, 7, 3, 90, 0]), pa.array(values), pa.array(list(rng.normal(size=(6, 5))))], ["first", "z", "effects"])


@pytest.mark.parametrize("spec", [POPULATION, TRAFFIC])
@pytest.mark.parametrize("only", [None, 0])
def test_sums_equal_those_of_written_out_examples(spec, only):
    rng = np.random.default_rng(5)
    batch, inputs = _series(spec, rng), len(feature_names(spec))
    calendar = Calendar(0, rng.normal(size=(inputs - 7, 300)))
    part = partial(_held_part, first_held=220, horizon=spec.horizon)
    center, scale, q = rng.normal(size=inputs), rng.uniform(0.5, 2, inputs), np.array(spec.quantiles)
    for weights in (None, rng.normal(size=(len(q), inputs + 1))):
        written = qr.add_up((found[:3] for _, found in _cut([batch], spec, calendar, part, only)), center, scale, q, weights, 0.01)
        for at_once in (50, 4096):
            found = window_sums.blocks([batch], spec, calendar, part, only, at_once)
            sums = window_sums.add_up(found, center, scale, q, weights, 0.01, spec.horizon)
            assert sums[:-1] == pytest.approx(written[:-1], rel=1e-9, abs=1e-7)


def test_ranks_are_exact_and_tasks_send_counts(spark):
    rng = np.random.default_rng(9)
    values = np.concatenate([rng.normal(size=30_000), np.full(20_000, -0.25), [0.0, 1e-300, -1e300]])
    rng.shuffle(values)
    levels = (0.02, 0.5, 0.98)

    def read(batches):
        for batch in batches:
            line = batch.column(0).to_numpy()
            yield 3, np.stack([line] * len(levels))

    table = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(3)
    found = ranks.ranked(table, read, levels)
    assert found == {3: [np.sort(values)[math.ceil(q * len(values)) - 1] for q in levels]}
    batch = pa.RecordBatch.from_arrays([pa.array(values)], ["v"])
    sent = sum(b.num_rows for b in ranks._count([batch], read, {}, 64, 52))
    assert sent < len(values) / 50
