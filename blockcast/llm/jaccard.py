"""Similarity join of texts on the Jaccard similarity of their word n-grams, by PartEnum signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from blockcast.llm.components import connected_components

N_WORDS = 5
MIN_PERCENT = 75
#: Nodes in each of the two blocks that one task compares with each other.
BLOCK = 512

#: Each set is described by its minimum under so many hash functions: a domain of GROUPS * PARTS features.
GROUPS, PARTS = 19, 5
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 32, GROUPS * PARTS, np.uint32) | np.uint32(1)
_SALTS = _RANDOM.integers(0, 1 << 63, (GROUPS, PARTS), np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, n: int = N_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; of the whole text if it has fewer words."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    rolled = hashes[:max(len(words) - n + 1, min(len(words), 1))]
    for k in range(1, min(n, len(words))):
        rolled = rolled * _BASE + hashes[k:k + len(rolled)]
    return np.unique(_mixed(rolled))


def signatures(items: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a set of hashes.

    The set's minima under GROUPS * PARTS hash functions are its features. They form groups of PARTS,
    and each group gives one signature for every way to leave one part out. Two sets share one as
    soon as some group has no more than one differing feature. That is certain while fewer than
    2 * GROUPS features differ, and at a similarity of 0.75, where a quarter differs on average,
    fails for one pair in 10**8.
    """
    low = items.astype(np.uint32)
    least = np.full(GROUPS * PARTS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (low[at:at + 2048, None] * _FACTORS).min(axis=0), out=least)
    terms = _mixed((least.reshape(GROUPS, PARTS).astype(np.uint64) + np.uint64(1)) * _SALTS)
    return _mixed(terms.sum(axis=1, keepdims=True) - terms + _SALTS).ravel().view(np.int64)


def describe_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_shingles``, ``set_key`` (equal for equal sets; null for empty ones) and ``signatures``."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signed = [], [], []
            for text in batch.column(1):
                items = shingles(text.as_py())
                sizes.append(len(items))
                keys.append(xxh3_128_digest(items.tobytes()) if len(items) else None)
                signed.append(signatures(items) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signed, pa.list_(pa.int64()))], ["id", "n_shingles", "set_key", "signatures"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_shingles long, set_key binary, signatures array<long>")


@F.pandas_udf(T.BinaryType())
def _items(texts: pd.Series) -> pd.Series:
    return pd.Series([shingles(t).tobytes() for t in texts])


@F.pandas_udf(T.LongType())
def _common(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True))
                      for x, y in zip(a, b, strict=True)], dtype="int64")


def _similar_sizes(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= MIN_PERCENT * F.greatest(a, b)


def _verified(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Those of the distinct pairs whose sets are similar, counted exactly."""
    left = items.select(F.col("node").alias("a"), F.col("items").alias("items_a"))
    right = items.select(F.col("node").alias("b"), F.col("items").alias("items_b"))
    both = (pairs.join(left, "a").join(right, "b").where(_similar_sizes(F.length("items_a"), F.length("items_b")))
            .withColumn("common", _common("items_a", "items_b")))
    union = (F.length("items_a") + F.length("items_b")) / 8 - F.col("common")
    return both.where(100 * F.col("common") >= MIN_PERCENT * union).select("a", "b").checkpoint()


def _links_between(near: DataFrame, components: DataFrame, items: DataFrame) -> DataFrame:
    """Links between different components among the nodes that share a leader.

    The nodes of a leader are dealt into blocks of about BLOCK by hash, and each two blocks are
    compared in a task of their own, so no task grows with a leader's nodes."""
    placed = (near.select("leader", "node").join(components, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = (placed.groupBy("leader").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
             .where("low != high").select("leader", "low", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (placed.join(mixed, "leader").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("leader", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "node", "component", (F.col("component") != F.col("low")).alias("loose")))
    node = items.schema["node"].dataType.simpleString()
    return (dealt.join(items, "node").groupBy("leader", "i", "j")
            .applyInPandas(_compare_block, f"a {node}, b {node}").distinct().checkpoint())


def _compare_block(block: pd.DataFrame) -> pd.DataFrame:
    """Similar pairs of different components, found by counting common items over an inverted index."""
    loose = np.flatnonzero(block["loose"])
    sets = [np.frombuffer(x, np.uint64) for x in block["items"]]
    sizes = np.array([len(x) for x in sets])
    _, coded = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(coded, kind="stable")
    holders = np.repeat(np.arange(len(sets)), sizes)[order]
    starts = np.searchsorted(coded[order], np.arange(coded.max() + 2))
    ends, component, node = np.cumsum(sizes), block["component"].to_numpy(), block["node"].to_numpy()
    pairs = []
    for k in loose:
        own = coded[ends[k] - sizes[k]:ends[k]]
        common = np.bincount(np.concatenate([holders[starts[c]:starts[c + 1]] for c in own]), minlength=len(sets))
        similar = 100 * common >= MIN_PERCENT * (sizes + sizes[k] - common)
        pairs += [(node[k], node[m]) for m in np.flatnonzero(similar & (component != component[k]))]
    return pd.DataFrame(pairs, columns=["a", "b"])


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the size of its set of five-word n-grams and ``component_id``, the smallest
    id that it reaches over links between texts with a Jaccard similarity of 0.75 or more.

    ASCII letters count as lower case; words end at ASCII white space. A text of fewer than five
    words is one n-gram. Null texts and texts without words have an empty set and are linked with
    nothing, so ``component_id`` is their own id. Rows that share an id keep their own sets. Other
    columns are ignored, whatever their names.

    Equal sets are one node from the start. Nodes that share a signature are candidates, and each is
    first compared with the smallest of its signature; that joins large groups of near copies with
    one comparison a member. Where candidates still stand in different components, all pairs of them
    are compared in blocks, so no link between components is missed.
    """
    sets = describe_sets(docs, id_col, text_col).checkpoint()
    nodes = sets.where("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("node"), F.first("signatures").alias("signatures"))
    # Dealt out once: the grouping and the join below both read this exchange.
    signed = nodes.select("node", F.explode("signatures").alias("signature")).repartition("signature")
    first = signed.groupBy("signature").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader != last")
    near = signed.join(first, "signature").select("node", "leader").distinct().checkpoint()
    keyed = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    items = (keyed.join(near.select("node").distinct(), "node", "left_semi")
             .select("node", _items("text").alias("items")).checkpoint())
    links = _verified(near.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")), items)
    found = connected_components(links)
    found = connected_components(links.union(_links_between(near, found, items)))

    classes = (nodes.select("set_key", "node").join(found, "node", "left")
               .select("set_key", F.coalesce("component", "node").alias("component")))
    return (sets.select("id", "n_shingles", "set_key").join(classes, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))
