"""Linear quantile regression over a distributed table.

The quantile loss is minimised by reweighted least squares. Each round reads the rows once: every task adds up the
weighted products of its own rows for all quantiles together, and only their sums, a table as large as the inputs
squared, come to the caller. The same pass gives the losses of the weights before it, on training and on validation
rows, so a round costs one pass, whatever is asked of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Residuals below this share of the label's deviation weigh as if they were as large.
SMALLEST = 0.01
ROUNDS = 6


@dataclass(frozen=True)
class LinearQuantiles:
    """Per quantile a weight for each input, and an intercept in last place; and the inputs' means in training."""
    inputs: tuple[str, ...]
    quantiles: tuple[float, ...]
    weights: tuple[tuple[float, ...], ...]
    means: tuple[float, ...]

    def predict(self) -> Column:
        """An array with the value at each quantile."""
        return F.array(*(sum((F.col(c) * F.lit(w) for c, w in zip(self.inputs, row)), F.lit(row[-1])) for row in self.weights))


@dataclass(frozen=True)
class Round:
    """Mean quantile losses of one round's weights."""
    train_loss: float
    val_loss: float | None
    model: LinearQuantiles

    @property
    def loss(self) -> float:
        """What decides which round is best."""
        return self.train_loss if self.val_loss is None else self.val_loss


class EmptyTrainingSet(ValueError):
    """Raised when there is no row to learn from."""


def settled(losses: Sequence[float], patience: int = 5, tol: float = 1e-4) -> bool:
    """Whether none of the last ``patience`` rounds lowered the best loss before it by more than ``tol``."""
    best = [min(losses[:i], default=float("inf")) for i in range(len(losses))]
    return len(losses) >= patience and not any(new < old - tol for new, old in list(zip(losses, best))[-patience:])


def add_up(examples: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], center: np.ndarray, scale: np.ndarray, quantiles: np.ndarray,
           weights: np.ndarray | None, smallest: float) -> np.ndarray:
    """The sums over one task's examples, flat: per quantile the products of the inputs, their products with the
    label and the total weight; then losses, squares and counts."""
    p, n_q = len(center) + 1, len(quantiles)
    sets = n_q if weights is not None else 1
    products, total = np.zeros((sets, p, p + 1)), np.zeros(sets)
    losses, counts, squares = np.zeros((2, n_q)), np.zeros(2), 0.0
    above, below = quantiles[:, None], 1 - quantiles[:, None]
    for inputs, label, held in examples:
        x = np.ones((p + 1, len(label)))  # the inputs, a one and the label
        np.multiply(inputs - center[:, None], scale[:, None], out=x[:-2])
        x[-1] = label
        for part, chosen in enumerate([x] if not held.any() else [x[:, held == 0], x[:, held != 0]]):
            counts[part] += chosen.shape[1]
            if weights is not None:
                error = chosen[-1] - weights @ chosen[:-1]
                pull, size = np.where(error < 0, below, above), np.abs(error)
                losses[part] += np.einsum("qn,qn->q", pull, size)
            if part:
                continue
            squares += chosen[-1] @ chosen[-1]
            if weights is None:
                products[0] += chosen[:-1] @ chosen.T
                total[0] += chosen.shape[1]
                continue
            pull /= np.maximum(size, smallest)
            total += pull.sum(axis=1)
            for q in range(n_q):
                products[q] += (chosen[:-1] * pull[q]) @ chosen.T
    return np.concatenate([products[:, :, :-1].ravel(), products[:, :, -1].ravel(), total, losses.ravel(), counts, [squares]])


@dataclass(frozen=True)
class Examples:
    """A table, and how a task turns its batches into inputs (a line each), labels and the part that each label is in.

    Where the examples of a table are many times larger than the table, only the table is kept and sent to the tasks. They may
    then be read in another form, of which ``add_up`` makes the same sums."""
    table: DataFrame
    read: Callable[[Iterator[pa.RecordBatch]], Iterator]
    add_up: Callable[..., np.ndarray] = add_up

    def summed(self, run: Callable[[Iterator], np.ndarray]) -> np.ndarray:
        """The numbers that ``run`` gives for each task's examples, added up over all tasks."""
        read = self.read

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells = run(read(batches))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells, pa.float64())], ["cell", "value"])

        cells = self.table.mapInArrow(task, "cell long, value double").groupBy("cell").agg(F.sum("value")).toPandas()
        if cells.empty:
            raise EmptyTrainingSet("no row to learn from")
        return cells.sort_values("cell").iloc[:, 1].to_numpy()


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        *columns, label, part = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        yield np.stack(columns), label, part


def row_examples(rows: DataFrame, inputs: Sequence[str], label: str, part: Column) -> Examples:
    """Every row as one example. Rows with a null or NaN are left out."""
    return Examples(rows.select(*(F.col(c).cast("double").alias(c) for c in (*inputs, label)), part.cast("int").alias("part")).dropna(), _columns)


def fit_rounds(rows: DataFrame, inputs: Sequence[str], label: str, quantiles: Sequence[float], held: Column | None = None,
               **settings) -> list[Round]:
    """Every round of training on ``rows`` (persisted by the caller), as ``fit_examples`` gives them.

    Rows for which ``held`` holds only give the validation loss. Rows with a null or NaN are left out."""
    held = F.lit(False) if held is None else F.coalesce(held, F.lit(False))
    return fit_examples(row_examples(rows, inputs, label, held), inputs, quantiles, **settings)


def fit_examples(examples: Examples, inputs: Sequence[str], quantiles: Sequence[float],
                 ridge: float = 1e-2, rounds: int = ROUNDS, patience: int = 5, tol: float = 1e-4) -> list[Round]:
    """Every round of training on the examples of part 0, up to the one at which the loss has ``settled``.

    Those of part 1 only give the validation loss, which then decides when to stop; without them the
    training loss does. Inputs that never vary get weight 0."""
    inputs, q = tuple(inputs), np.array(quantiles)
    center = np.zeros(len(inputs))

    def sums(scale: np.ndarray, weights: np.ndarray | None, smallest: float = 0.0) -> tuple[np.ndarray, ...]:
        flat = examples.summed(partial(examples.add_up, center=center, scale=scale, quantiles=q, weights=weights, smallest=smallest))
        sets, p = 1 if weights is None else len(q), len(inputs) + 1
        ends = np.cumsum([sets * p * p, sets * p, sets, 2 * len(q), 2])
        products, targets, total, losses, counts, squares = np.split(flat, ends)
        return products.reshape(sets, p, p), targets.reshape(sets, p), total, losses.reshape(2, -1), counts, squares[0]

    def solved(products: np.ndarray, targets: np.ndarray, total: np.ndarray) -> np.ndarray:
        damped = np.diag([ridge] * len(inputs) + [0.0])
        return np.array([np.linalg.lstsq(a + t * damped, b, rcond=None)[0] for a, b, t in zip(products, targets, total)])

    def model(weights: np.ndarray) -> LinearQuantiles:
        raw = weights[:, :-1] * scale
        return LinearQuantiles(inputs, tuple(map(float, quantiles)), tuple(
            (*map(float, row), float(last)) for row, last in zip(raw, weights[:, -1] - raw @ center)),
            tuple(map(float, center)))

    products, _, (n,), *_ = sums(np.ones(len(inputs)), None)
    if not n:
        raise EmptyTrainingSet("no row to learn from")
    center = products[0, -1, :-1] / n
    products, targets, total, _, counts, squares = sums(np.ones(len(inputs)), None)
    deviation = np.sqrt(np.diag(products[0])[:-1] / n)
    varies = deviation > 1e-9 * np.maximum(np.abs(center), 1)
    scale = np.where(varies, 1 / np.where(varies, deviation, 1), 0.0)
    scales = np.append(scale, 1.0)
    products, targets = products * np.outer(scales, scales), targets * scales
    mean = solved(products, targets, total)[0]
    error = max(squares - 2 * mean @ targets[0] + mean @ products[0] @ mean, 0.0) / total[0]
    # the first round spreads the quantiles around the mean as a normal distribution would
    weights = np.tile(mean, (len(q), 1))
    weights[:, -1] += [NormalDist().inv_cdf(level) * error ** 0.5 for level in q]
    smallest = max(SMALLEST * error ** 0.5, 1e-12)
    done: list[Round] = []
    while len(done) < rounds:
        products, targets, total, losses, counts, _ = sums(scale, weights, smallest)
        means = losses.mean(axis=1) / np.maximum(counts, 1)
        done.append(Round(float(means[0]), float(means[1]) if counts[1] else None, model(weights)))
        if settled([r.loss for r in done], patience, tol):
            break
        weights = solved(products, targets, total)
    return done


def best_round(rounds: Sequence[Round]) -> int:
    """The place of the round with the lowest loss, the earliest among equals."""
    return min(range(len(rounds)), key=lambda i: rounds[i].loss)


@dataclass(frozen=True)
class Setting:
    """Inputs to learn from, and how strongly their weights are held down."""
    inputs: tuple[str, ...]
    ridge: float


def _products(examples: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], inputs: int, pieces: int) -> np.ndarray:
    """Per piece of the examples, the summed products of all inputs, the label and a one."""
    sums = np.zeros((pieces, inputs + 2, inputs + 2))
    for columns, label, piece in examples:
        x = np.vstack([columns, label, np.ones(len(label))])
        for k in np.unique(piece[(piece >= 0) & (piece < pieces)]):
            part = x[:, piece == k]
            sums[k] += part @ part.T
    return sums.ravel()


def _judged(examples: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], weights: dict[int, np.ndarray], shifts: dict[int, np.ndarray],
            quantiles: np.ndarray) -> np.ndarray:
    """The summed quantile losses of every setting on the parts that it is judged on, and the rows of each part.

    ``weights`` has a row per setting, and ``shifts`` says how far each of its quantiles lies from its mean."""
    sums = {part: np.zeros(len(w) + 1) for part, w in weights.items()}
    for columns, label, piece in examples:
        x = np.vstack([columns, np.ones(len(label))])
        for part in sums.keys() & set(np.unique(piece)):
            chosen = piece == part
            missed = (label[chosen] - weights[part] @ x[:, chosen])[:, :, None] - shifts[part][:, None]
            sums[part][:-1] += (np.where(missed < 0, quantiles - 1, quantiles) * missed).mean(axis=2).sum(axis=1)
            sums[part][-1] += chosen.sum()
    return np.concatenate([sums[part] for part in sorted(sums)])


def try_settings(rows: DataFrame, settings: Sequence[Setting], label: str, piece: str, folds: Sequence[tuple[int, int]],
                 quantiles: Sequence[float]) -> list[float]:
    """``judge_settings`` on ``rows``, whose column ``piece`` numbers parts of the time span from 0."""
    inputs = sorted({c for setting in settings for c in setting.inputs})
    return judge_settings(row_examples(rows, inputs, label, F.col(piece)), inputs, settings, folds, quantiles)


def judge_settings(examples: Examples, inputs: Sequence[str], settings: Sequence[Setting], folds: Sequence[tuple[int, int]],
                   quantiles: Sequence[float]) -> list[float]:
    """Mean quantile loss of each setting over rolling origins, from two passes over the examples however many settings there are.

    A fold (n, k) learns from the parts before n and is judged on part k.
    Every setting is solved from the same table of summed products, by least squares; its quantiles lie around the mean as
    in a normal distribution."""
    inputs = list(inputs)
    pieces = 1 + max(k for _, k in folds)
    size = len(inputs) + 2
    sums = examples.summed(partial(_products, inputs=len(inputs), pieces=pieces)).reshape(pieces, size, size)
    levels = np.array([NormalDist().inv_cdf(q) for q in quantiles])
    weights, shifts = {}, {}
    for before, part in folds:
        total = sums[:before].sum(axis=0)
        n = total[-1, -1]
        if not n or not sums[part][-1, -1]:
            raise EmptyTrainingSet("a fold has no rows to learn from or to be judged on")
        weights[part], shifts[part] = np.zeros((len(settings), len(inputs) + 1)), np.zeros((len(settings), len(levels)))
        for row, setting in enumerate(settings):
            at = [inputs.index(c) for c in setting.inputs]
            mean, y_mean = total[at, -1] / n, total[-2, -1] / n
            spread, shared = total[np.ix_(at, at)] / n - np.outer(mean, mean), total[at, -2] / n - mean * y_mean
            scale = np.sqrt(np.maximum(np.diag(spread), 0))
            scale[scale <= 1e-6 * np.maximum(np.abs(mean), 1)] = np.inf  # inputs that never vary get weight 0
            damped = spread / np.outer(scale, scale) + setting.ridge * np.eye(len(at))
            solved = np.linalg.lstsq(damped, shared / scale, rcond=None)[0] / scale
            error = total[-2, -2] / n - y_mean ** 2 - 2 * solved @ shared + solved @ spread @ solved
            weights[part][row, at], weights[part][row, -1] = solved, y_mean - solved @ mean
            shifts[part][row] = levels * max(error, 0.0) ** 0.5
    losses = examples.summed(partial(_judged, weights=weights, shifts=shifts, quantiles=np.array(quantiles))).reshape(len(folds), -1)
    return (losses[:, :-1] / losses[:, -1:]).mean(axis=0).tolist()
