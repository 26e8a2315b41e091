"""Exact order statistics of many groups of numbers that tasks make as they go."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with no more candidates than this are settled by looking at each.
FEW = 2000
SIGN = np.uint64(1 << 63)


def _ordered(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the values."""
    bits = values.view(np.uint64)
    return np.where(bits & SIGN, ~bits, bits | SIGN)


def _value(key: int) -> float:
    bits = np.array([key], np.uint64)
    return float(np.where(bits & SIGN, bits ^ SIGN, ~bits).view(float)[0])


def _count(batches: Iterator[pa.RecordBatch], read: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]],
           heads: dict[tuple[int, int], int], before: int, shift: int) -> Iterator[pa.RecordBatch]:
    """How many values have each leading part, of those whose shorter leading part is their group's in ``heads``."""
    for group, lines in read(batches):
        if not lines.size:
            continue
        cells = []
        for level, line in enumerate(lines):
            keys = _ordered(line)
            if heads:
                keys = keys[keys >> np.uint64(before) == np.uint64(heads[group, level])]
            found, n = np.unique(keys >> np.uint64(shift), return_counts=True)
            cells.append((np.full(len(n), group), np.full(len(n), level), found.view(np.int64), n))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*cells)], ["group", "level", "head", "n"])


def ranked(table: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]],
           levels: Sequence[float]) -> dict[int, list[float]]:
    """Per group, the smallest value that at least the share ``level`` of its values don't exceed, for each of ``levels``.

    ``read`` turns a task's batches into groups and their values, a line per level. The values are never stored: each pass over the
    table counts them by their leading bits, within the range that the pass before it left, so what a task sends is bounded."""
    heads: dict[tuple[int, int], int] = {}
    ranks: dict[tuple[int, int], int] = {}
    shift, most = 64, FEW + 1
    while shift:
        before, shift = shift, 0 if most <= FEW else 52 if shift == 64 else max(shift - 8, 0)

        count = partial(_count, read=read, heads=dict(heads), before=before, shift=shift)
        rows = table.mapInArrow(count, "group long, level long, head long, n long").groupBy("group", "level", "head").agg(F.sum("n").alias("n")).toPandas()
        most = 0
        for key, cell in rows.groupby(["group", "level"]):
            found, n = cell["head"].to_numpy().view(np.uint64), cell["n"].to_numpy()
            order = np.argsort(found)
            upto = np.cumsum(n[order])
            rank = ranks.get(key) or max(math.ceil(levels[key[1]] * int(upto[-1])), 1)
            at = int(np.searchsorted(upto, rank))
            heads[key], ranks[key] = int(found[order[at]]), rank - int(upto[at] - n[order[at]])
            most = max(most, int(n[order[at]]))
    return {group: [_value(heads[group, level]) for level in range(len(levels))] for group in sorted({g for g, _ in heads})}
