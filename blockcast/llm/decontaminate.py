"""Benchmark decontamination: training passages that hold the question and answer of a test item."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from blockcast.llm.text import WORD

K1, B = 1.2, 0.75


@dataclass(frozen=True)
class MatchRule:
    """``passage_words``: length of the passages that texts are cut into; each overlaps the next by
    half. ``score_share``: a passage is looked at for an item from this share of the BM25 score that
    the item's own text would get. ``overlap``: from this share of its words in matching order the
    question, and likewise the answer, counts as present. ``run``: words in a row that match."""

    passage_words: int = 256
    score_share: float = 0.6
    overlap: float = 0.7
    run: int = 4


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def question_and_answer(words: list[str]) -> tuple[list[str], list[str]]:
    """An item's parts. Its last third counts as the answer, what precedes it as the question."""
    cut = len(words) - max(1, len(words) // 3)
    return words[:cut], words[cut:]


class ItemIndex:
    """An inverted BM25 index of test items, scored against passages as queries.

    Weights are divided by the score that the item's own text gets, so one threshold serves all
    items. Items stand in small blocks; a term's posting list names the blocks that hold it, each with the term's
    highest weight there. As in WAND, a passage's terms are ordered by the highest weight they have anywhere. The
    lightest, which together come to at most SKIPPED of the threshold, open no block, so their long lists aren't
    read. Of the blocks in the other lists, those are opened whose bounds, with all that the skipped terms could add, reach it.
    """

    BLOCK = 4
    SKIPPED = 0.25
    #: Passages searched at once, and entries of posting lists read at once.
    PASSAGES, POSTINGS = 2048, 1 << 20

    def __init__(self, items: list[tuple[int, str]], rule: MatchRule = MatchRule()):
        self.rule = rule
        split = [(key, words) for key, text in sorted(items, key=repr) if (words := words_of(text))]
        self.keys = [key for key, _ in split]
        self.parts = [question_and_answer(words) for _, words in split]
        held = Counter(w for _, words in split for w in set(words))
        mean = sum(len(words) for _, words in split) / max(len(split), 1)
        self.terms = {w: i for i, w in enumerate(held)}
        self.weights: list[dict[int, float]] = []
        postings: dict[tuple[int, int], float] = {}
        for at, (_, words) in enumerate(split):
            scores = {}
            for w, n in Counter(words).items():
                idf = log(1 + (len(split) - held[w] + 0.5) / (held[w] + 0.5))
                scores[self.terms[w]] = idf * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean))
            total = sum(scores.values())
            self.weights.append({t: s / total for t, s in scores.items()})
            for t, s in self.weights[-1].items():
                postings[t, at // self.BLOCK] = max(postings.get((t, at // self.BLOCK), 0.0), s)
        ordered = sorted(postings)
        self.blocks = np.array([block for _, block in ordered], np.int64)
        self.bounds = np.array([postings[key] for key in ordered])
        #: Where each term's list begins, and in last place where all end.
        self.starts = np.searchsorted(np.array([term for term, _ in ordered], np.int64), np.arange(len(held) + 1))
        self.highest = np.maximum.reduceat(self.bounds, self.starts[:-1]) if ordered else np.zeros(0)
        #: Half a passage; twice that holds any item whole wherever it begins.
        self.half = max(rule.passage_words // 2, *(len(words) for _, words in split), 1)

    def search(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """For each item found in the text, by its position in ``keys``: the score, and the shares of
        its question and of its answer that the passage has."""
        words = words_of(text)
        if not words or not self.keys:
            return {}
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        found: dict[int, tuple[float, float, float]] = {}
        for first in range(0, -(-len(words) // self.half), self.PASSAGES):
            for passage, block in self._open(terms[first * self.half:(first + self.PASSAGES + 1) * self.half]):
                if passage == self.PASSAGES:  # the next round's first
                    continue
                start, end = (first + passage) * self.half, (first + passage + 2) * self.half
                have = set(terms[start:end].tolist())
                for item in range(block * self.BLOCK, min((block + 1) * self.BLOCK, len(self.keys))):
                    weights = self.weights[item]
                    score = sum(map(weights.__getitem__, have & weights.keys()))
                    if score >= self.rule.score_share:
                        shares = [self._share(part, words[start:end]) for part in self.parts[item]]
                        if min(shares) >= self.rule.overlap:
                            found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, *shares))
        return found

    def _open(self, terms: np.ndarray) -> Iterator[tuple[int, int]]:
        """The passages, of two halves each, and the blocks that may hold an item for them."""
        at = np.flatnonzero(terms >= 0)
        halves, n_terms = at // self.half, len(self.terms)
        # each term once in each passage; a half belongs to the passage that it begins and to the one before
        pairs = np.unique(np.concatenate([halves, halves - 1]) * n_terms + np.tile(terms[at], 2))
        passages, held = np.divmod(pairs[pairs >= 0], n_terms)
        order = np.lexsort((self.highest[held], passages))
        passages, held = passages[order], held[order]
        if not len(held):
            return
        sums = np.cumsum(self.highest[held])
        begins = np.flatnonzero(np.diff(passages, prepend=-1))
        sums -= np.repeat(sums[begins] - self.highest[held[begins]], np.diff(begins, append=len(held)))
        needed = self.rule.score_share - 1e-6
        heavy = sums >= needed * self.SKIPPED
        skipped = np.zeros(passages[-1] + 1)
        np.maximum.at(skipped, passages[~heavy], sums[~heavy])
        passages, held = passages[heavy], held[heavy]
        sizes = self.starts[held + 1] - self.starts[held]
        rounds = np.cumsum(sizes) // self.POSTINGS
        # a passage stays in one round, that of its first term
        firsts = np.flatnonzero(np.diff(passages, prepend=-1))
        rounds = np.repeat(rounds[firsts], np.diff(firsts, append=len(held)))
        for part in np.split(np.arange(len(held)), np.flatnonzero(np.diff(rounds)) + 1):
            size = sizes[part]
            entries = np.repeat(self.starts[held[part]] - np.cumsum(size) + size, size) + np.arange(size.sum())
            keys, place = np.unique(np.repeat(passages[part], size) * len(self.keys) + self.blocks[entries], return_inverse=True)
            bounds = np.bincount(place, self.bounds[entries], len(keys)) + skipped[keys // len(self.keys)]
            yield from zip(*(x.tolist() for x in np.divmod(keys[bounds >= needed], len(self.keys))))

    def _share(self, part: list[str], passage: list[str]) -> float:
        """The share of the part's words in runs that the passage has, too. An empty part is there."""
        n = min(self.rule.run, len(part))
        if not n:
            return 1.0
        runs = set(zip(*(passage[k:] for k in range(n))))
        inside = {at + k for at in range(len(part) - n + 1) if tuple(part[at:at + n]) in runs for k in range(n)}
        return len(inside) / len(part)


def item_indexes(items: DataFrame, id_col: str = "item_id", text_col: str = "text", rule: MatchRule = MatchRule(),
                 shard_chars: int = 1 << 20) -> Iterator[ItemIndex]:
    """Indexes that hold all items between them, each over about ``shard_chars`` of text.

    One shard at a time reaches the driver; every training text is searched with each of them, so
    their size stays the same as the benchmark grows, and only their number rises."""
    kept = items.where(F.length(text_col) > 0).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    total = kept.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = -(-total // shard_chars)
    for k in range(shards):
        part = kept.where(F.pmod(F.xxhash64("id", "text"), F.lit(shards)) == k)
        yield ItemIndex([(r.id, r.text) for r in part.collect()], rule)


MATCH = "score double, question_share double, answer_share double"


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", rule: MatchRule = MatchRule()) -> DataFrame:
    """One row for each text and each test item that it leaks: both ids, the best passage's score and
    the shares of the item's question and answer in it.

    Each passage of each whole text is a query; every item at or above ``rule.score_share`` is then
    checked for its question and its answer. Texts and items that are null or have no word match
    nothing. Repeated rows give repeated results. Other columns are ignored, whatever their names.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_type = items.schema[item_col].dataType.simpleString()
    schema = f"id {source.schema['id'].dataType.simpleString()}, item {item_type}, {MATCH}"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(items, item_col, rule=rule):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                at, rows = [], []
                for k, text in enumerate(batch.column(1)):
                    for item, figures in index.search(text.as_py()).items():
                        at.append(k)
                        rows.append((index.keys[item], *figures))
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(columns[0], kinds[0]),
                     *(pa.array(c, pa.float64()) for c in columns[1:])],
                    ["id", "item", "score", "question_share", "answer_share"])

        kinds = [to_arrow_type(items.schema[item_col].dataType)]
        found = found.unionByName(source.mapInArrow(run, schema))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", rule: MatchRule = MatchRule()) -> DataFrame:
    """The rows of ``docs`` whose text leaks no test item, unchanged. Null texts stay."""
    for index in item_indexes(items, rule=rule):
        docs = docs.where(_has_none(docs.sparkSession.sparkContext.broadcast(index))(text_col))
    return docs


def _has_none(shared: Broadcast) -> Callable[..., Column]:
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: not shared.value.search(t), na_action=None).astype(bool)

    return F.pandas_udf(clean, T.BooleanType())
