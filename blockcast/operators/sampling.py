"""Exact-size, reproducible samples of series ids.

NumPy's seeded draw cannot be reproduced inside Spark, so each id gets a pseudo-random rank
from a seeded 64-bit hash of the id.  The sample is the ``round(n * fraction)`` ids of smallest
rank: exact in size, uniform, identical on reruns and independent of partitioning.  The ranking
is a distributed top-k (each partition keeps its own k best), so only k ids meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Hash ranges that ids are counted in, a power of two.
RANGES = 4096


def sample_size(n: int, fraction: float) -> int:
    """``round(n * fraction)`` with halves to even."""
    return int(round(n * fraction))


def hash_rank(id_col: str, seed: int, stream: int = 0):
    return F.xxhash64(F.lit(seed), F.lit(stream), F.col(id_col))


def exact_sample(ids: DataFrame, k: int, seed: int = 42, stream: int = 0,
                 id_col: str = "census_id") -> DataFrame:
    """The ``k`` ids of smallest seeded hash (ties broken by id).

    Ids are counted by hash range first. Ranges that fit are kept whole, so only the range in which
    the sample ends, one of RANGES, is ranked."""
    if k <= 0:
        return ids.select(id_col).limit(0)
    hashed = ids.select(id_col, hash_rank(id_col, seed, stream).alias("_r"))
    hashed = hashed.withColumn("_range", F.shiftright("_r", 64 - RANGES.bit_length() + 1))
    last, left = None, k
    for row in hashed.groupBy("_range").count().orderBy("_range").collect():
        last = row["_range"]
        if row["count"] >= left:
            break
        left -= row["count"]
    whole = hashed.filter(F.col("_range") < F.lit(last))
    part = hashed.filter(F.col("_range") == F.lit(last)).orderBy("_r", id_col).limit(left)
    return whole.union(part).select(id_col)


def mark_sample(ids: DataFrame, fraction: float, seed: int = 42, id_col: str = "census_id",
                n: int | None = None) -> DataFrame:
    """Every id with ``sampled`` = whether it is in the exact-size sample. The ids are computed once."""
    ids = ids.select(id_col).checkpoint()
    n = ids.count() if n is None else n
    chosen = exact_sample(ids, sample_size(n, fraction), seed, 0, id_col).withColumn("sampled", F.lit(True))
    return ids.select(id_col).join(chosen, id_col, "left").select(
        id_col, F.coalesce(F.col("sampled"), F.lit(False)).alias("sampled"))


def holdout_sample(ids: DataFrame, train: DataFrame, fraction: float, seed: int = 42,
                   id_col: str = "census_id", n: int | None = None) -> DataFrame:
    """``round(n * fraction)`` ids outside ``train``, ``n`` counting all ids, drawn from an
    independent hash stream."""
    n = ids.count() if n is None else n
    rest = ids.select(id_col).join(train.select(id_col), id_col, "left_anti")
    return exact_sample(rest, sample_size(n, fraction), seed, 1, id_col)


def keep_half(df: DataFrame, keys: list[str], seed: int = 42, fraction: float = 0.5) -> DataFrame:
    """Keep each row by a fixed seeded hash of ``keys`` with chance ``fraction``."""
    h = F.xxhash64(F.lit(seed), F.lit(7), *[F.col(k) for k in keys])
    u = (F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30))
    return df.filter(u < fraction)
