"""Probabilities of texts under a unigram model of subword pieces, summed over all ways to cut them."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import blake2b
from math import exp, inf, log, log1p, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockcast.llm.text import WORD

PIECE_FILE = "piece_bpe_32k.model"
#: Marks the start of a word inside pieces.
MARK = "▁"
#: Words that one task counts before it passes them on.
COUNTED = 400_000
#: Words found oftener than once in this many tokens go to every task; there can't be more of them than this.
COMMON = 250_000
#: Words longer than this are known by a digest.
LONGEST = 40

COUNTS = "key string, total long, learned long, log_mass double"
PARTS = "{id}, twin long, key string, times long, heads long, n_tokens long, n_known long, base_score double, score double"


class Lattice:
    """Weights of the pieces of a SentencePiece vocabulary.

    A piece's place in the order of the vocabulary's scores gives its weight by Zipf's law, as the scores of a
    merged vocabulary are places, not probabilities. Characters without a piece are spelled in bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        vocabulary = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(vocabulary.vocab_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i))]
        ids.sort(key=lambda i: (vocabulary.is_byte(i), -vocabulary.get_score(i)))
        whole = log(sum(1 / place for place in range(2, len(ids) + 3)))
        weight = {i: -log(place) - whole for place, i in enumerate(ids, 2)}
        self.end = -log(len(ids) + 2) - whole
        self.pieces = {vocabulary.id_to_piece(i): w for i, w in weight.items() if not vocabulary.is_byte(i)}
        self.bytes = {int(vocabulary.id_to_piece(i)[1:-1], 16): w for i, w in weight.items() if vocabulary.is_byte(i)}
        # beginnings that are no pieces weigh 0; other strings, which aren't here, begin none
        self.starts = dict.fromkeys((piece[:n] for piece in self.pieces for n in range(1, len(piece))), 0.0) | self.pieces

    def log_mass(self, word: str) -> float:
        """The natural logarithm of the word's probability, over all ways to cut it into pieces.

        The forward recursion keeps the logarithm of the mass that reaches each character."""
        if not word:
            return self.end
        spelled = MARK + word
        reached = [0.0] + [-inf] * len(spelled)
        for at in range(len(spelled)):
            for to in range(at + 1, len(spelled) + 1):
                found = weight = self.starts.get(spelled[at:to])
                if not weight and to == at + 1:
                    weight = sum(map(self.bytes.__getitem__, spelled[at].encode()))
                if weight:
                    reached[to] = _either(reached[to], reached[at] + weight)
                if found is None:
                    break
        return reached[-1]


def _either(a: float, b: float) -> float:
    """The logarithm of the sum of two chances given as logarithms."""
    return b if a == -inf else max(a, b) + log1p(exp(-abs(a - b)))


@lru_cache(maxsize=2)
def load(path: str) -> Lattice:
    """One lattice a process."""
    return Lattice(path)


def _tokens(text: str | None) -> Counter:
    """The text's words with A-Z in lower case, and one end, which is written as an empty word."""
    tokens = Counter(WORD.findall((text or "").encode().lower().decode()))
    tokens[""] = 1
    return tokens


def _key(word: str) -> str:
    return word if len(word) <= LONGEST else " " + blake2b(word.encode(), digest_size=16).hexdigest()


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    lattice, total, learned = load(path), Counter(), Counter()

    def passed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(map(_key, total), pa.string()), pa.array(total.values(), pa.int64()),
             pa.array((learned[w] for w in total), pa.int64()),
             pa.array((lattice.log_mass(w) if len(w) > LONGEST else None for w in total), pa.float64())],
            ["key", "total", "learned", "log_mass"])

    for batch in batches:
        for text, learns in zip(*(column.to_pylist() for column in batch.columns)):
            tokens = _tokens(text)
            total.update(tokens)
            if learns:
                learned.update(tokens)
            if len(total) > COUNTED:
                yield passed_on()
                total, learned = Counter(), Counter()
    yield passed_on()


def _weigh(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Fills in the mass of the words that aren't known by a digest."""
    lattice = load(path)
    for batch in batches:
        words, masses = batch.column(0).to_pylist(), batch.column(3).to_pylist()
        masses = [lattice.log_mass(word) if mass is None else mass for word, mass in zip(words, masses)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(masses, pa.float64())], batch.schema.names)


def _score(batches: Iterator[pa.RecordBatch], common) -> Iterator[pa.RecordBatch]:
    """Per text a row with the sums over its common words, and a row for each of its other words."""
    known = common.value
    for batch in batches:
        heads, keys, times, sizes = [], [], [], []
        for text in batch.column(1).to_pylist():
            tokens = _tokens(text)
            twin = blake2b((text or "").encode(), digest_size=8)
            n_known, base, score, before = 0, 0.0, 0.0, len(keys)
            keys.append("\n" + twin.hexdigest())  # joins nothing
            times.append(0)
            for word, n in tokens.items():
                word = word if len(word) <= LONGEST else _key(word)
                found = known.get(word)
                if found:
                    n_known += n * found[0]
                    base += n * found[1]
                    score += n * found[2]
                else:
                    keys.append(word)
                    times.append(n)
            heads.append((int.from_bytes(twin.digest(), signed=True), tokens.total(), n_known, base, score))
            sizes.append(len(keys) - before)
        sizes = np.array(sizes, int)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        first = np.zeros(len(rows), int)
        first[np.cumsum(sizes) - sizes] = 1
        twin, *sums = (np.array(c) for c in zip(*heads))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows)), pa.array(twin[rows]), pa.array(keys), pa.array(times, pa.int64()),
             pa.array(first), *(pa.array(s[rows] * first) for s in sums)],
            ["id", "twin", "key", "times", "heads", "n_tokens", "n_known", "base_score", "score"])


def piece_file(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text",
                pieces: str | None = None) -> DataFrame:
    """The log10 probability of each text, from all ways to cut it into pieces of an existing vocabulary.

    The rows for which ``learns`` holds add their words to the vocabulary as further pieces, weighted by their
    counts: a word has the chance ``(count + distinct * mass) / (tokens + distinct)``, where ``mass`` is what
    the vocabulary alone gives it. As no piece crosses a space, the text's probability is the product over its
    words and its end, and each distinct word is summed over once.

    Columns: the id; ``n_tokens``, words and one end; ``n_known``, those learned; ``train_tokens``, all learned
    tokens; ``base_score``, by counts plus one, where all unknown words share one chance; ``score``.

    Null and empty texts consist of an end. Repeated rows give repeated results. Without any row to learn from,
    the vocabulary decides alone. An empty table gives an empty result. Other columns are ignored, whatever their
    names. Counts cover all words of all rows. Words found in at least one of COMMON tokens, at most COMMON of them,
    are sent to every task; the others are joined.
    """
    path = pieces or piece_file()
    counts = (docs.select(F.col(text_col).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
              .mapInArrow(partial(_count, path=path), COUNTS).groupBy("key")
              .agg(F.sum("total").alias("total"), F.sum("learned").alias("learned"), F.max("log_mass").alias("log_mass"))
              .mapInArrow(partial(_weigh, path=path), COUNTS).checkpoint())
    tokens, learned, distinct = counts.agg(F.sum("total"), F.sum("learned"), F.count_if(F.col("learned") > 0)).first()
    learned, distinct = learned or 0, distinct or 0
    base = F.log10((F.col("learned") + 1) / F.lit(float(learned + distinct + 1)))
    mass = F.exp("log_mass")
    new = max(distinct, 1)
    # words too long for a double to hold their chance stay logarithms
    score = F.when(F.col("learned") > 0, F.log10((F.col("learned") + new * mass) / F.lit(float(learned + new)))).otherwise(
        F.col("log_mass") / log(10) + log10(new / (learned + new)))
    words = counts.select("key", "total", (F.col("learned") > 0).cast("long").alias("is_known"), base.alias("base"), score.alias("mass"))
    common = {r[0]: r[1:] for r in words.where(F.col("total") * COMMON >= (tokens or 0)).drop("total").toLocalIterator()}
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = source.mapInArrow(partial(_score, common=docs.sparkSession.sparkContext.broadcast(common)),
                              PARTS.format(id=f"id {source.schema['id'].dataType.simpleString()}"))
    joined = parts.join(words.drop("total"), "key", "left")

    def total(column: str, each: str) -> Column:
        return F.sum(F.col(column) + F.col("times") * F.coalesce(each, F.lit(0))).alias(column)

    summed = joined.groupBy("id", "twin").agg(
        F.sum("heads").alias("copies"), F.sum("n_tokens").alias("n_tokens"), total("n_known", "is_known"),
        total("base_score", "base"), total("score", "mass"))
    one = [(F.col(c) / F.col("copies")).cast(summed.schema[c].dataType).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return (summed.select("id", *one, F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(learned).cast("long").alias("train_tokens"),
                    "base_score", "score"))
