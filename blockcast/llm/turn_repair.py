"""Repairs the turn order of conversations at the least cost of edits, and says what it changed."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Costs of the edits and of each truncated turn that stays. Keeping a turn costs nothing.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: Rows aligned at once. Longer conversations go through in pieces of this many.
PIECE = 64
#: Characters of text in one batch of results.
MAX_BATCH = 16_000_000
SPACE = "\t\n\x0b\x0c\r "
#: Adjacent role initials that a sound conversation can have.
SOUND = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")

TURNS = "step long, edit string, turn long, role string, text string"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _align(turns: str, target: str, limit: int, closing: bool) -> tuple[int, str] | None:
    """The cheapest edits that turn ``turns`` into ``target``, ties in favour of the letter that sorts
    first; None if they cost more than ``limit``.

    A turn is its role's initial: upper case if truncated, ``-`` if it has to go. Only cells on paths within
    ``limit`` are filled. Insertions after the last turn need ``closing``; else they belong to what follows."""
    n, m = len(turns), len(target)
    spare = limit - (INSERT * (m - n) if m > n else DELETE * (n - m))
    if spare < 0:
        return None
    reach = spare // (INSERT + DELETE)
    low, high = min(0, m - n) - reach, max(0, m - n) + reach
    rest: dict[tuple[int, int], tuple[int, str]] = {}
    for i in range(n, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            if i == n and j == m:
                rest[i, j] = 0, ""
                continue
            ways = []
            if i < n and (i + 1, j) in rest:
                ways.append((DELETE + rest[i + 1, j][0], "D"))
            if j < m and target[j] in "ua" and (i < n or closing) and (i, j + 1) in rest:
                ways.append((INSERT + rest[i, j + 1][0], "I"))
            if i < n and j < m and turns[i] != "-" and (i + 1, j + 1) in rest:
                cost = rest[i + 1, j + 1][0] + (TRUNCATED if turns[i].isupper() else 0)
                if turns[i].lower() == target[j]:
                    ways.append((cost, "K"))
                elif target[j] in "ua":
                    ways.append((cost + REROLE, "R"))
            if ways:
                rest[i, j] = min(ways)
    if (0, 0) not in rest or rest[0, 0][0] > limit:
        return None
    edits, i, j = [], 0, 0
    while (i, j) != (n, m):
        edit = rest[i, j][1]
        edits.append(edit)
        i, j = i + (edit != "I"), j + (edit != "D")
    return rest[0, 0][0], "".join(edits)


def _targets(state: str, length: int) -> list[str]:
    """What may follow ``state``, the initial of the last role so far, in ``length`` turns."""
    first, second = ("a", "u") if state == "u" else ("u", "a")
    plain = ((first + second) * length)[:length]
    return [plain, "s" + ("ua" * length)[:length - 1]] if not state and length else [plain]


@lru_cache(maxsize=100_000)
def _cheapest(turns: str, state: str, closing: bool) -> dict[str, tuple[int, str]]:
    """For each initial that the repaired turns can end on, their least cost and the edits to it.

    The lengths nearest to that of the turns which may stay come first, so that their costs bound the rest. At
    the close only whole exchanges count."""
    forced = turns.count("-")
    free = len(turns) - forced
    best: dict[str, tuple[int, str]] = {}
    for length in sorted(range(3 * len(turns) + 4), key=lambda k: (abs(k - free), k)):
        least = DELETE * forced + (INSERT * (length - free) if length > free else DELETE * (free - length))
        for target in _targets(state, length):
            end = target[-1:] or state
            if closing and end not in ("", "a"):
                continue
            rivals = best.values() if closing else [best[end]] if end in best else []
            limit = min((cost for cost, _ in rivals), default=DELETE * len(turns) + INSERT * length)
            found = _align(turns, target, limit, closing) if least <= limit else None
            if found:
                best[end] = min(best.get(end, found), found)
    return best


class _Conversation:
    """One conversation, row by row. Edits are settled as soon as every cheapest way agrees on them."""

    def __init__(self, key):
        self.key, self.rows, self.marks = key, [], []
        self.ways, self.state, self.cost = {"": (0, "")}, "", 0
        self.counts = dict.fromkeys((*FAULTS, "illegal"), 0)
        self.first = self.last = self.before = None
        self.distinct = self.steps = self.kept = 0
        self.audit, self.digest = [], sha256()

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> list[tuple]:
        """Takes the next row; returns the edits that it settles."""
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        initial = role[:1]
        if fault:
            self.counts[fault] += 1
        self.counts["illegal"] += self.before is not None and self.before + initial not in SOUND
        self.before = initial
        known = initial if initial in ("s", "u", "a") else "o"
        self.marks.append("-" if fault in ("blank", "duplicate") else known.upper() if fault else known)
        self.rows.append((turn, role, text))
        return self.settle() if len(self.marks) == PIECE else []

    def settle(self, closing: bool = False) -> list[tuple]:
        """Aligns the rows since the last call; returns the edits that are now certain, at the close all."""
        marks, self.marks = "".join(self.marks), []
        ways: dict[str, tuple[int, str]] = {}
        for state, (cost, edits) in self.ways.items():
            for end, (more, further) in _cheapest(marks, state, closing).items():
                way = cost + more, edits + further
                ways[end] = min(ways.get(end, way), way)
        if closing:
            ways = {"": min(ways.values())}
            self.cost = ways[""][0]
        agreed = commonprefix([edits for _, edits in ways.values()])
        self.ways = {end: (cost, edits[len(agreed):]) for end, (cost, edits) in ways.items()}
        self.audit.append(agreed)
        rows = iter(self.rows)
        done = [self.apply(edit, *((None, "", "") if edit == "I" else next(rows))) for edit in agreed]
        self.rows = list(rows)
        return done

    def apply(self, edit: str, turn: int | None, role: str, text: str) -> tuple:
        self.steps += 1
        if edit == "D":
            return self.key, self.steps - 1, edit, turn, None, None
        if edit != "K":
            role = "assistant" if self.state == "u" else "user"
        self.state = role[0]
        self.digest.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode())
        self.kept += 1
        return self.key, self.steps - 1, edit, turn, role, text

    def report(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return self.key, gaps, *self.counts.values(), self.cost, "".join(self.audit), self.digest.hexdigest()


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema, report: bool) -> Iterator[pa.RecordBatch]:
    def close(talk: _Conversation | None) -> list[tuple]:
        edits = talk.settle(closing=True) if talk else []
        return [talk.report()] if talk and report else edits

    def results() -> Iterator[tuple]:
        talk = None
        for batch in batches:
            for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if talk is None or key != talk.key:
                    yield from close(talk)
                    talk = _Conversation(key)
                edits = talk.add(*row)
                yield from [] if report else edits
        yield from close(talk)

    rows, size = [], 0
    for row in chain(results(), [None]):
        if row:
            rows.append(row)
            size += len(row[-1] or "") + len(row[-2] or "")
        if rows and (row is None or len(rows) == 10_000 or size > MAX_BATCH):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0


def _run(conversations: DataFrame, columns: tuple[str, str, str, str], result: str, report: bool) -> DataFrame:
    id_col, turn_col, role_col, text_col = columns
    turns = conversations.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                                 F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    said = F.rtrim("text", F.lit(SPACE))
    copies = Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(said == "", FAULTS[0]).when(F.row_number().over(copies) > 1, FAULTS[1])
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), FAULTS[2]))
    # the windows and the repair share this one shuffle
    ordered = (turns.repartition("id").withColumn("fault", fault)
               .sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text"))
    schema = StructType([StructField(id_col, turns.schema["id"].dataType), *StructType.fromDDL(result)])
    return ordered.mapInArrow(partial(_repair, schema=to_arrow_schema(schema), report=report), schema)


def repair_turns(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per edit that makes each conversation an optional system turn, then user and assistant in turn.

    ``edit`` is K (kept), R (kept under another role), I (inserted with an empty text) or D (deleted; role and
    text are null); ``step`` orders the edits. Blank turns and repetitions of an earlier role and text always
    go. Of the cheapest repairs, that whose letters sort first is taken.

    Turns are ordered by number, nulls first; turns that share a number by role, then text. Null roles and
    texts count as empty, rows of a null id as one conversation. A conversation without rows gives none. Other
    columns are ignored, whatever their names. A conversation goes through one task, as its order decides;
    it is streamed in pieces, so its length isn't bounded by memory.
    """
    return _run(conversations, (id_col, turn_col, role_col, text_col), TURNS, report=False)


def repair_report(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """One row per conversation: missing turn numbers, faults, the repair's cost and letters, and the digest of
    the repaired ``role:text`` lines. Rows are taken as in ``repair_turns``."""
    return _run(conversations, (id_col, turn_col, role_col, text_col), REPORT, report=True)
