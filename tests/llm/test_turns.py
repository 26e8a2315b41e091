"""Repair of turn orders, and tries of conversations, against plain versions. All turns are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from blockcast.llm import radix_tree, turn_repair, turn_trie

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
SCHEMA = "conv_id long, turn long, role string, text string, edit string, id int"


def all_repairs(marks: str):
    """Every way to edit ``marks`` (see ``_align``) into a sound order, with up to four insertions."""
    def go(i, made, cost, edits, inserted):
        if i == len(marks) and re.fullmatch("(s?(ua)+)?", made):
            yield cost, edits
        if inserted < 4:
            for role in "ua":
                yield from go(i, made + role, cost + 3, edits + "I", inserted + 1)
        if i < len(marks):
            yield from go(i + 1, made, cost + 4, edits + "D", inserted)
            if marks[i] != "-":
                more = 3 if marks[i].isupper() else 0
                yield from go(i + 1, made + marks[i].lower(), cost + more, edits + "K", inserted)
                for role in "ua":
                    yield from go(i + 1, made + role, cost + 3 + more, edits + "R", inserted)
    return go(0, "", 0, "", 0)


@pytest.mark.parametrize("length", range(4))
def test_cheapest_repair_of_every_short_conversation(length):
    for marks in map("".join, product("suaUo-", repeat=length)):
        assert min(turn_repair._cheapest(marks, "", True).values()) == min(all_repairs(marks)), marks


def test_pieces_give_the_same_repair_as_the_whole(monkeypatch):
    rng = random.Random(3)
    for _ in range(60):
        rows = [(i, ROLES[rng.choice("suuaaat")], f"{i}.", rng.choice([None, None, None, "blank", "truncated"]))
                for i in range(rng.randint(0, 30))]
        reports = []
        for piece in (1, 4, 64):
            monkeypatch.setattr(turn_repair, "PIECE", piece)
            talk = turn_repair._Conversation(0)
            edits = [e for row in rows for e in talk.add(*row)] + talk.settle(closing=True)
            assert [e[1] for e in edits] == list(range(len(edits)))
            assert "".join(e[2] for e in edits) == talk.report()[-2]
            reports.append(talk.report())
        assert reports[0] == reports[1] == reports[2]


def test_repaired_turns_and_report(spark):
    rows = [(1, 0, "user", "Hi."), (1, 2, "user", "And?"), (1, 2, "user", "And?"), (1, 3, "assistant", "No end"), (1, 7, "assistant", " \n"),
            (2, None, None, None), (2, None, "system", "Be kind."), (None, 1, "user", "Whose?"), (None, 2, "assistant", "Yours."),
            (3, 5, "tool", "é." * 200_000)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    edits: dict = {}
    for r in sorted(turn_repair.repair_turns(df).collect(), key=lambda r: r.step):
        edits.setdefault(r.conv_id, []).append(r)
    assert [(r.edit, r.role, r.text) for r in edits[1]] == [
        ("K", "user", "Hi."), ("I", "assistant", ""), ("K", "user", "And?"), ("D", None, None), ("K", "assistant", "No end"), ("D", None, None)]
    report = {r.conv_id: r for r in turn_repair.repair_report(df).collect()}
    assert report.keys() == edits.keys() == {1, 2, 3, None}
    for key, r in report.items():
        kept = [e for e in edits[key] if e.edit != "D"]
        assert r.audit == "".join(e.edit for e in edits[key])
        assert r.repaired_sha256 == sha256("\n".join(f"{e.role}:{e.text}" for e in kept).encode()).hexdigest()
    assert report[1][1:7] == (4, 1, 1, 1, 3, 14)
    assert (report[2].gaps, report[2].blank, report[2].audit) == (0, 1, "DD")
    assert report[None].audit == "KK" and report[3].audit == "D"
    assert turn_repair.repair_turns(df.limit(0)).count() == turn_repair.repair_report(df.limit(0)).count() == 0


def test_radix_tree_keeps_all_keys_in_order():
    rng = random.Random(5)
    keys = {bytes(rng.choices(range(256 if n % 2 else 3), k=n % 7)) for n in range(3000)} | {bytes([0, 1, b]) for b in range(30)}
    root = radix_tree.Node(b"")
    for key in rng.sample(sorted(keys), len(keys)):
        radix_tree.insert(root, key, key)
    rooms, found = set(), []

    def walk(node):
        rooms.add(node.room)
        if node.value is not None:
            found.append(node.value)
        for _, kid in node.children():
            walk(kid)

    walk(root)
    assert found == sorted(keys) and rooms == {4, 16, 48, 256}


def plain_trie(talks):
    """The expected nodes of (id, turns) pairs, by listing every prefix."""
    members, kids, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for key, turns in talks:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((key, turns))
    for start in members:
        kids[start[:-1]] += bool(start)
    for start, those in members.items():
        for depth in range(len(start) + 1):
            leaves[start[:depth]] += not kids[start]
            saved[start[:depth]] += (len(those) - 1) * len(start[-1][1]) if start else 0
    ends = {s: ",".join(str(k) for k, t in sorted(those) if t == s) for s, those in members.items()}
    return sorted((min(those)[0], len(s), min(members[s[:-1]])[0] if s else -1, len(those), kids[s], leaves[s], saved[s],
                   sha256(ends[s].encode()).hexdigest()) for s, those in members.items())


@pytest.mark.parametrize("tree_bytes", [1, 100, 10**6])
def test_trie_equals_every_listed_prefix(spark, monkeypatch, tree_bytes):
    monkeypatch.setattr(turn_trie, "TREE_BYTES", tree_bytes)
    rng = random.Random(8)
    talks = [(i, tuple((rng.choice("ua"), rng.choice(["", "x", "long é"])) for _ in range(rng.randint(0, 5)))) for i in range(300)]
    talks += [(1000 + i, (("u", "hot"), ("a", "hot"))) for i in range(200)] + [(5, ()), (2000, (("u", "hot"),) * 400)]
    df = spark.createDataFrame([(i, list(t), "x", "y") for i, t in talks],
                               "conv_id long, said array<struct<role string, text string>>, path string, key string")
    keyed = df.withColumn("turns", F.transform("said", lambda t: turn_trie.turn_key(t.role, t.text)))
    nodes = turn_trie.prefix_nodes(keyed.repartition(5)).drop("path", "parent")
    assert sorted(tuple(-1 if v is None else v for v in r) for r in nodes.collect()) == plain_trie(talks)


def test_trie_of_odd_rows(spark):
    key = turn_trie.turn_key(F.lit(None).cast("string"), F.lit(None).cast("string"))
    df = spark.createDataFrame([(None,), (7,), (7,)], "conv_id long").withColumn("turns", F.array(key))
    top, end = sorted(turn_trie.prefix_nodes(df).collect(), key=lambda r: r.depth)
    assert (top.conv_id, top.n_convs, top.n_children, top.n_leaves, end.conv_id, end.parent_conv_id) == (7, 3, 1, 1, 7, 7)
    assert end.ends_sha256 == sha256(b",7,7").hexdigest()
    only = turn_trie.prefix_nodes(df.withColumn("turns", F.when(F.lit(False), F.col("turns")))).collect()
    assert [(r.depth, r.n_convs, r.n_leaves, r.parent_conv_id) for r in only] == [(0, 3, 1, None)]
    assert turn_trie.prefix_nodes(df.limit(0)).count() == 0
