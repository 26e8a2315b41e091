"""Scores of texts against plain sums over all ways to cut them."""

from __future__ import annotations

import re
from collections import Counter
from math import exp, isclose, log10

import pytest
from pyspark.sql import functions as F

from blockcast.llm import lattice

# made-up texts, some empty or odd
TEXTS = [None, "", " \n", "The cat sat.", "the CAT sat.\tÄÖ", "a b a b a", "梦 ▁x", "x" * 90 + " y", "once", "The cat sat.", "\x00\x1f zq"]


def cuts(lat: lattice.Lattice, spelled: str) -> float:
    """The probability of ``spelled``, by going through every way to cut it."""
    if not spelled:
        return 1.0
    found = sum(exp(lat.pieces[spelled[:n]]) * cuts(lat, spelled[n:]) for n in range(1, len(spelled) + 1) if spelled[:n] in lat.pieces)
    if spelled[0] not in lat.pieces:
        found += exp(sum(lat.bytes[b] for b in spelled[0].encode())) * cuts(lat, spelled[1:])
    return found


def test_forward_recursion_sums_all_cuts():
    lat = lattice.load(lattice.piece_file())
    total = sum(map(exp, lat.pieces.values())) + sum(map(exp, lat.bytes.values())) + exp(lat.end)
    assert isclose(total, 1)
    for word in ["a", "the", "station", "Ä☃z", "▁a", "\x00"]:
        assert isclose(exp(lat.log_mass(word)), cuts(lat, "▁" + word), rel_tol=1e-9), word
    # cutting a whole text at once gives the product over its words
    assert isclose(cuts(lat, "▁the▁cat▁sat"), exp(sum(map(lat.log_mass, ("the", "cat", "sat")))), rel_tol=1e-9)


@pytest.mark.parametrize("common", [1, 5, 100_000])
def test_scores_equal_a_plain_count(spark, monkeypatch, common):
    monkeypatch.setattr(lattice, "COMMON", common)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 1)],
                               "doc_id long, text string, key string, score int").repartition(3)
    got = lattice.score_texts(df, F.col("doc_id") % 3 != 2).collect()
    assert len(got) == len(TEXTS) + 1

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]

    learned = Counter(w for i, t in [*enumerate(TEXTS), (3, TEXTS[3])] if i % 3 != 2 for w in tokens(t))
    n, v, lat = learned.total(), len(learned), lattice.load(lattice.piece_file())
    for r in got:
        own = tokens(TEXTS[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in learned for w in own), n)
        assert isclose(r.base_score, sum(log10((learned[w] + 1) / (n + v + 1)) for w in own))
        chances = [log10(learned[w] / (n + v) + v / (n + v) * exp(lat.log_mass(w))) if learned[w] else
                   log10(v / (n + v)) + lat.log_mass(w) / 2.302585092994046 for w in own]
        assert isclose(r.score, sum(chances))


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "one"), (None, None)], "doc_id long, text string")
    lat = lattice.load(lattice.piece_file())
    got = {r.doc_id: r for r in lattice.score_texts(df, F.lit(False)).collect()}
    assert isclose(got[1].score, (lat.log_mass("one") + lat.end) / 2.302585092994046)
    assert (got[None].n_tokens, got[None].n_known, got[None].train_tokens) == (1, 0, 0)
    assert lattice.score_texts(df.limit(0), F.lit(True)).count() == 0
