"""Numeric transforms: decimal-comma parsing and the softplus target normaliser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Smallest value the softplus normaliser accepts; smaller targets are raised to it.
SOFTPLUS_FLOOR = 1e-6


def decimal_comma(text: str | Column) -> Column:
    """``12,345678`` (decimal comma) as a double; malformed text gives NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.translate(F.trim(c), ",", ".").try_cast("double")


def inverse_softplus(y: str | Column) -> Column:
    """``log(exp(y) - 1)`` computed stably as ``y + log(-expm1(-y))``, with ``y`` floored at 1e-6."""
    c = F.col(y) if isinstance(y, str) else y
    v = F.greatest(c.cast("double"), F.lit(SOFTPLUS_FLOOR))
    return v + F.log(-F.expm1(-v))


def softplus(z: str | Column) -> Column:
    """``log(1 + exp(z))`` computed without overflow."""
    c = F.col(z) if isinstance(z, str) else z
    return F.greatest(c, F.lit(0.0)) + F.log1p(F.exp(-F.abs(c)))


def safe_scale(std: str | Column) -> Column:
    """A standard deviation usable as a divisor: 1 when it is 0, NULL or NaN."""
    c = F.col(std) if isinstance(std, str) else std
    return F.when(c.isNull() | F.isnan(c) | (c == 0), F.lit(1.0)).otherwise(c)
