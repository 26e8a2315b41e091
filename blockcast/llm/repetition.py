"""Repetition rules: how much of a text lies inside repeated word n-grams and repeated lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockcast.llm.text import WORD

SYMBOLS = "#*$%&|<>"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class RepetitionLimits:
    """Largest share of a text's word characters that may lie inside n-grams that occurred before,
    by n-gram length in words, and inside lines that did; shares above a limit reject the text."""

    ngram_share: dict[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})
    line_share: float = 0.20
    min_words: int = 50
    max_repeat_words: float = 0.5


SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "dup_line_chars long, dup_ngram_chars map<int, long>")


def _repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that equal an earlier window, and windows that equal a later one."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    return order[1:][same], order[:-1][same]


def _covered(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which words lie in an n-word window that begins at one of ``starts``."""
    inside = np.zeros(n_words, bool)
    for k in range(n):
        inside[starts + k] = True
    return inside


def measure(text: str | None, lengths: tuple[int, ...]) -> dict:
    """The repetition figures of one text. A null text counts as an empty one."""
    text = text or ""
    words = WORD.findall(text)
    n_words = len(words)
    first_at: dict[str, int] = {}
    coded = np.fromiter(map(first_at.setdefault, words, count()), np.uint64, n_words)
    sizes = np.fromiter(map(len, words), np.int64, n_words)
    values = (coded + np.uint64(1)) * _MIX
    values ^= values >> np.uint64(29)
    repeat_words, shares = 0, dict.fromkeys(lengths, 0)
    rolling = values
    for n in range(2, max((3, *lengths)) + 1):
        if n_words < n:
            break
        rolling = rolling[:-1] * _BASE + values[n - 1:]
        if n != 3 and n not in shares:
            continue
        again, before = _repeats(rolling)
        if not len(again):  # a longer repeat would hold a repeat of this length
            break
        if n == 3:
            repeat_words = int(_covered(np.concatenate([again, before]), n, n_words).sum())
        if n in shares:
            shares[n] = int(sizes[_covered(again, n, n_words)].sum())
    seen: set[str] = set()
    dup_lines = dup_chars = 0
    if "\n" in text:
        for line in text.split("\n"):
            if line in seen:
                dup_lines += 1
                dup_chars += sum(map(len, WORD.findall(line)))
            elif WORD.search(line):
                seen.add(line)
    return {"n_words": n_words, "word_chars": int(sizes.sum()),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": dup_lines,
            "n_repeat_words": repeat_words, "dup_line_chars": dup_chars,
            "dup_ngram_chars": list(shares.items())}


def repetition_profile(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """Per row of ``docs``: word, symbol and line counts, the characters inside repeated word
    n-grams (by length) and repeated lines, and the verdict.

    Words are runs of characters other than ASCII white space. Window hashes roll from one n-gram
    length to the next, so each length costs one pass. ``base_failed`` marks texts with too few
    words or with more than ``max_repeat_words`` of them in repeated three-word windows; ``kept``
    is false for those and for texts over any of the shares in ``limits``.

    Null and empty texts have zero words and fail. Repeated rows give repeated results. Other
    columns of ``docs`` are ignored, whatever their names. An empty table gives an empty result.
    """
    lengths = tuple(sorted(limits.ngram_share))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t.as_py(), lengths) for t in batch.column(1)]
            columns = [pa.array([r[f.name] for r in rows], f.type) for f in _FIELDS]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *_FIELDS.names])

    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(run, f"id {kind}, {SCHEMA}")
    base = ((F.col("n_words") < limits.min_words)
            | (F.col("n_repeat_words") > limits.max_repeat_words * F.col("n_words")))
    repeated = F.lit(False)
    for n, share in limits.ngram_share.items():
        repeated |= F.col("dup_ngram_chars")[F.lit(n)] > share * F.col("word_chars")
    repeated |= F.col("dup_line_chars") > limits.line_share * F.col("word_chars")
    return found.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & ~repeated).alias("kept"), "dup_line_chars", "dup_ngram_chars")


_FIELDS = pa.schema([
    *((name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                      "n_repeat_words", "dup_line_chars")),
    ("dup_ngram_chars", pa.map_(pa.int32(), pa.int64()))])
