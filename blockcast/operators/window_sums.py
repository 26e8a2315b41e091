"""Sums over every training window of a panel, without writing out the inputs of each window and step.

A training example pairs an origin with one of the next ``horizon`` hours, its target. Each input belongs to the origin or
to the target, except for the step, which is the difference of their places. So a linear forecast's error is a number of the
target plus one of the origin, and examples' weights are added up per origin and per target before any inputs are multiplied:
an example costs a few additions per quantile instead of the products of all its inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Pairs of an origin and a series that a task works on at a time.
ORIGINS_AT_ONCE = 4096

#: Places of the inputs of ``past_inputs`` that belong to the origin: last value, means of a season and of the history, step.
AT_ORIGIN = [0, 3, 4, 6]
#: Those that belong to the target: values a season and a long season before, effect, step. All known inputs, a one and the label follow.
AT_TARGET = [1, 2, 5, 6]
STEP = 6


@dataclass(frozen=True)
class Block:
    """Some series from their first to their last origin in use, times before series.

    The step is the sum of its values at the origin and at the target."""
    origin: np.ndarray   # inputs, origins, series
    target: np.ndarray   # inputs, targets, series: the first target follows the first origin
    known: np.ndarray    # whether a target has a value
    part: np.ndarray     # of each origin and series, negative where no example begins


def separable(spec) -> bool:
    """Whether every value that a step looks back to is within the history of all windows, or before the series' start for all."""
    return spec.horizon <= spec.season <= min(spec.min_history, spec.history) and spec.season <= spec.long_season <= spec.history


def _trailing(values: np.ndarray, width: int) -> np.ndarray:
    """Sums of the last ``width`` lines up to each."""
    sums = np.cumsum(values, axis=0)
    sums[width:] = sums[width:] - sums[:-width]
    return sums


def _earlier(values: np.ndarray, lag: int) -> np.ndarray:
    return np.concatenate([np.zeros_like(values[:lag]), values[:-lag]])


def blocks(batches: Iterator[pa.RecordBatch], spec, calendar, part: Callable[[np.ndarray], np.ndarray], only: int | None,
           at_once: int = ORIGINS_AT_ONCE) -> Iterator[Block]:
    """The windows of series given by their first index, normalised values and effects. Series of like length share a block."""
    for batch in batches:
        first, z, effects = (batch.column(i) for i in range(3))
        first, ends, values = first.to_numpy(), z.offsets.to_numpy(), z.values.to_numpy(zero_copy_only=False)
        effects = effects.flatten().to_numpy(zero_copy_only=False)
        effects = effects.reshape(len(first), -1)
        lengths = np.diff(ends)
        left = np.argsort(lengths, kind="stable")
        left = left[lengths[left] >= spec.min_history + spec.horizon]
        while len(left):
            n = lengths[left[-1]]
            some, left = np.split(left, [-max(at_once // n, 1)])[::-1] if len(left) > max(at_once // n, 1) else (left, left[:0])
            lines = np.full((n, len(some)), np.nan)
            for column, i in enumerate(some):
                lines[:lengths[i], column] = values[ends[i]:ends[i + 1]]
            yield from _series_blocks(lines, first[some], lengths[some], effects[some], spec, calendar, part, only, at_once)


def _series_blocks(lines: np.ndarray, first: np.ndarray, lengths: np.ndarray, effects: np.ndarray, spec, calendar,
                   part: Callable[[np.ndarray], np.ndarray], only: int | None, at_once: int) -> Iterator[Block]:
    at = np.arange(len(lines))[:, None]
    missing, idx = np.isnan(lines), first + at
    parts = part(idx)
    whole = (at >= spec.min_history - 1) & (at + spec.horizon < lengths) & (_trailing(missing.astype(int), spec.history) == 0)
    parts = np.where(whole & ((parts >= 0) if only is None else (parts == only)), parts, -1)
    used = np.flatnonzero((parts >= 0).any(axis=1))
    if not len(used):
        return
    values, place = np.where(missing, 0.0, lines), np.broadcast_to(at / spec.horizon, lines.shape)
    origin = np.stack([values, _trailing(values, spec.season) / np.minimum(at + 1, spec.season),
                       _trailing(values, spec.history) / np.minimum(at + 1, spec.history), -place])
    season = _earlier(values, spec.season)
    effect = effects[np.arange(len(first)), idx // spec.season % effects.shape[1]]
    target = np.concatenate([np.stack([season, np.where(at >= spec.long_season, _earlier(values, spec.long_season), season), effect, place]),
                             calendar.at(np.minimum(idx, calendar.last)), np.ones_like(values)[None], values[None]])
    for low in range(used[0], used[-1] + 1, at_once):
        high = min(low + at_once, used[-1] + 1)
        ahead = slice(low + 1, high + spec.horizon)
        o, t = origin[:, low:high].copy(), target[:, ahead].copy()
        o[-1] += low / spec.horizon  # places count from the block's first origin, so that their difference stays exact
        t[3] -= low / spec.horizon
        yield Block(o, t, ~missing[ahead], parts[low:high])


def _errors(block: Block, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each target and each origin add to the label's distance from the forecasts of ``weights``."""
    after = np.concatenate([-weights[:, AT_TARGET], -weights[:, STEP + 1:], np.ones((len(weights), 1))], axis=1)
    return np.tensordot(after, block.target, 1), np.tensordot(-weights[:, AT_ORIGIN], block.origin, 1)


def missed(found: Iterator[Block], weights: np.ndarray, horizon: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per step, how far labels lie above the forecast at each quantile (a line each)."""
    for block in found:
        target, origin = _errors(block, weights)
        for step in range(horizon):
            ahead = slice(step, step + len(block.part))
            yield step, (target[:, ahead] + origin)[:, (block.part >= 0) & block.known[ahead]]


def add_up(found: Iterator[Block], center: np.ndarray, scale: np.ndarray, quantiles: np.ndarray, weights: np.ndarray | None,
           smallest: float, horizon: int) -> np.ndarray:
    """The sums of ``quantile_regression.add_up`` over the examples of blocks."""
    p, n_q = len(center) + 1, len(quantiles)
    sets = n_q if weights is not None else 1
    products, losses, counts = np.zeros((sets, p + 1, p + 1)), np.zeros((2, n_q)), np.zeros(2)
    after = [*AT_TARGET, *range(STEP + 1, p + 1)]
    center, scale = np.append(center, [0.0, 0.0]), np.append(scale, [1.0, 1.0])
    below, above = 1 - quantiles[:, None, None], quantiles[:, None, None]
    for block in found:
        shift = np.where(np.array(AT_ORIGIN) == STEP, 0.0, center[AT_ORIGIN])
        origin = (block.origin - shift[:, None, None]) * scale[AT_ORIGIN][:, None, None]
        target = (block.target - center[after][:, None, None]) * scale[after][:, None, None]
        block = Block(origin, target, block.known, block.part)
        n, series = block.part.shape
        masks = np.stack([block.part == 0, block.part > 0]).astype(float)
        all_known, held = block.known.all(), masks[1].any()
        all_learnt = all_known and masks[0].all()
        per_origin, per_target = np.zeros((sets, n, series)), np.zeros((sets, n + horizon - 1, series))
        crossed = np.zeros((len(AT_ORIGIN), *per_target.shape))
        if weights is not None:
            of_target, of_origin = _errors(block, weights)
        buffer = np.empty_like(per_origin)
        for step in range(horizon):
            ahead = slice(step, step + n)
            chosen = masks if all_known else masks * block.known[ahead]
            counts += chosen.sum(axis=(1, 2))
            if weights is None:
                pull = chosen[:1]
            else:
                error = of_target[:, ahead] + of_origin
                pull, size = np.where(error < 0, below, above), np.abs(error)
                for part in range(1 + held):
                    mask = chosen[part].ravel()
                    losses[part] += (size.reshape(n_q, -1) @ mask + (2 * quantiles - 1) * (error.reshape(n_q, -1) @ mask)) / 2
                pull /= np.maximum(size, smallest, out=size)
                if not all_learnt:
                    pull *= chosen[0]
            per_origin += pull
            per_target[:, ahead] += pull
            for k, values in enumerate(origin):
                crossed[k][:, ahead] += np.multiply(pull, values, out=buffer)
        o, t = origin.reshape(len(origin), -1), target.reshape(len(target), -1)
        for q in range(sets):
            both = crossed[:, q].reshape(len(origin), -1) @ t.T
            products[q][np.ix_(AT_ORIGIN, AT_ORIGIN)] += (o * per_origin[q].ravel()) @ o.T
            products[q][np.ix_(after, after)] += (t * per_target[q].ravel()) @ t.T
            products[q][np.ix_(AT_ORIGIN, after)] += both
            products[q][np.ix_(after, AT_ORIGIN)] += both.T
    squares = products[0, -1, -1] if weights is None else 0.0
    return np.concatenate([products[:, :p, :p].ravel(), products[:, :p, p].ravel(), products[:, p - 1, p - 1], losses.ravel(), counts, [squares]])
