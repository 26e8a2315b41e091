"""The prefixes that conversations share, as the nodes of a trie of turns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b, sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blockcast.llm.radix_tree import Node, insert

#: Bytes of a turn id.
WIDTH = 16
#: Bytes of keys that one tree holds; a partition with more of them builds several trees.
TREE_BYTES = 2_000_000

SEQUENCES = "key binary, chars array<int>, conv_id {id}, n_convs long, ends_sha256 string"
SHARES = ("path binary, parent binary, depth long, conv_id {id}, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, edge boolean, parent_conv_id {id}")


def turn_key(role: Column, text: Column) -> Column:
    """What the trie needs of a turn: an id of fixed width, equal for equal role and text, and the text's length."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.struct(F.unhex(F.substring(digest, 1, 2 * WIDTH)).alias("id"), F.char_length(text).alias("chars"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _sequences(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per distinct key of the sorted rows: its members' smallest id, their number and their digest."""
    key = chars = first = digest = None
    count = 0
    for batch in batches:
        done = []
        for new_key, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), itemgetter(0)):
            _, ids, lengths = zip(*rows)
            if digest is None or new_key != key:
                if digest:
                    done.append((key, chars, first, count, digest.hexdigest()))
                key, chars, first, count, digest = new_key, lengths[0], None, 0, sha256()
            digest.update((("," if count else "") + ",".join("" if i is None else str(i) for i in ids)).encode())
            first = next((i for i in ids if i is not None), None) if first is None else first
            count += len(ids)
        if done:
            yield _batch(done, schema)
    if digest:
        yield _batch([(key, chars, first, count, digest.hexdigest())], schema)


def _paths(key: bytes) -> list[bytes]:
    """Digests that name the nodes from the root to that of ``key``."""
    found = [b""]
    for at in range(0, len(key), WIDTH):
        found.append(blake2b(found[-1] + key[at:at + WIDTH], digest_size=WIDTH).digest())
    return found


class _TurnNode:
    """A node's share in one tree. Its sums leave out what an earlier tree has counted."""

    __slots__ = ("path", "above", "depth", "first", "convs", "children", "leaves", "saved", "ends", "chars")

    def __init__(self, path: bytes, above: _TurnNode | None):
        self.path, self.above, self.depth = path, above, above.depth + 1 if above else 0
        self.first = self.ends = self.chars = None
        self.convs = self.children = self.leaves = self.saved = 0


def _turn_nodes(root: Node) -> list[_TurnNode]:
    """The tree's nodes at whole turns, each after the one above it."""
    top = _TurnNode(b"", None)
    found, stack = [top], [(root, b"", top)]
    while stack:
        node, begun, above = stack.pop()
        begun += node.path
        while len(begun) >= WIDTH:
            path = blake2b(above.path + begun[:WIDTH], digest_size=WIDTH).digest()
            above, begun = _TurnNode(path, above), begun[WIDTH:]
            found.append(above)
        if node.value:
            chars, above.first, above.convs, above.ends = node.value
            at = above
            while at.above and at.chars is None:
                at.chars, at = chars[at.depth - 1], at.above
        stack += [(kid, begun + bytes([byte]), above) for byte, kid in node.children()]
    return found


def _summed(rows: list[tuple], before: bytes | None) -> Iterator[tuple]:
    """Builds the tree of sorted ``rows`` and gives its turn nodes. ``before`` is the key ahead of the first row:
    its nodes were counted there, and it is no leaf if the rows go on from it."""
    root = Node(b"")
    for key, *value in rows:
        insert(root, key, value)
    nodes = _turn_nodes(root)
    known = _paths(before) if before is not None else []
    counted, edges = set(known), {*_paths(rows[0][0]), *_paths(rows[-1][0])}
    for node in reversed(nodes):
        new = node.path not in counted
        node.leaves += not node.children and node.ends is not None
        node.leaves -= bool(known) and node.path == known[-1]
        node.saved += (node.convs - new) * (node.chars or 0)
        if node.above:
            above = node.above
            above.children += new
            above.convs += node.convs
            above.leaves += node.leaves
            above.saved += node.saved
            above.first = min((i for i in (above.first, node.first) if i is not None), default=None)
    for n in nodes:
        settled = n.above and n.above.path not in edges
        yield (n.path, n.above and n.above.path, n.depth, n.first, n.convs, n.children, n.leaves, n.saved, n.ends,
               n.path in edges, n.above.first if settled else None)


def _trees(batches: Iterator[pa.RecordBatch], schema: pa.Schema, edges: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    """The nodes of one partition's trees. ``edges`` holds the last key of each partition that has any."""
    mine = TaskContext.get().partitionId()
    before = max((key for part, key in edges.items() if part < mine), default=None)
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append(row)
            size += len(row[0])
            if size > TREE_BYTES:
                yield _batch(list(_summed(rows, before)), schema)
                before, rows, size = row[0], [], 0
    if rows:
        yield _batch(list(_summed(rows, before)), schema)


def prefix_nodes(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per distinct sequence of turns with which any conversation begins, the empty one included.

    ``turns_col`` holds an array of ``turn_key`` values, in order. Per node: ``conv_id``, the smallest id of the
    conversations that begin so; ``depth`` in turns; ``parent_conv_id``; ``n_convs``, such conversations;
    ``n_children``; ``n_leaves``, childless nodes from here on; ``saved_tokens``, the code points that storing
    shared turns once saves from here on; ``ends_sha256``, of the ids of the conversations that end here;
    ``path`` and ``parent``, which name the node and the one above it.

    A null or empty array is a conversation without turns; it belongs to the root. Rows that share an id count
    separately; null ids count, but are nobody's smallest id. An empty table has no nodes. Other columns are
    ignored, whatever their names. A conversation's turn ids have to fit one row; texts aren't carried.

    Distinct sequences are sorted over all tasks, and each task builds radix trees of bounded size. Only the
    last key of each task reaches the driver, so that the next one doesn't count shared nodes again.
    """
    turns = F.coalesce(F.col(turns_col), F.array().cast(conversations.schema[turns_col].dataType))
    keyed = conversations.select(F.unhex(F.array_join(F.transform(turns, lambda t: F.hex(t.id)), "")).alias("key"),
                                 F.col(id_col).alias("id"), F.transform(turns, lambda t: t.chars).alias("chars"))
    kind = keyed.schema["id"].dataType.simpleString()
    sequences, shares = (StructType.fromDDL(ddl.format(id=kind)) for ddl in (SEQUENCES, SHARES))
    distinct = (keyed.repartition("key").sortWithinPartitions("key", "id")
                .mapInArrow(partial(_sequences, schema=to_arrow_schema(sequences)), sequences))
    ranged = distinct.repartitionByRange("key").sortWithinPartitions("key").checkpoint()
    edges = dict(ranged.groupBy(F.spark_partition_id()).agg(F.max("key")).collect())
    nodes = (ranged.mapInArrow(partial(_trees, schema=to_arrow_schema(shares), edges=edges), shares).groupBy("path")
             .agg(*(F.max(c).alias(c) for c in ("parent", "depth", "ends_sha256", "edge", "parent_conv_id")),
                  F.min("conv_id").alias("conv_id"),
                  *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
             .checkpoint())
    # nodes below one that several trees share; the others know the node above them
    upper = nodes.where("edge").select(F.col("path").alias("upper"), F.col("conv_id").alias("upper_conv_id"))
    above = F.when(F.col("parent_conv_id").isNull(), F.col("parent")).otherwise(F.col("path"))
    return (nodes.join(upper, above == F.col("upper"), "left")
            .select(F.col("conv_id").alias(id_col), "depth",
                    F.coalesce("parent_conv_id", "upper_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
                    "path", "parent"))
