"""Text operators against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from blockcast.llm import bpe, decontaminate, html_text, jaccard, licences, quality, repetition, secrets
from blockcast.llm.licence_texts import MIT_BODY

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubdfgklmnprst", k=rng.randint(2, 7))) for _ in range(n))


LONG = prose(1, 30_000)
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "a b c\na b c\na b c\n", prose(2, 80), prose(2, 80), LONG,
             "Tab\tand  double  spaces\n\n\nend ", "ſecret: abcdefgh İstanbul   wide", "# $ % & | < > *"]


def texts(spark, values):
    """Documents whose other columns have names that the operators use themselves."""
    rows = [(i, t, "x", None, 5) for i, t in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, ids string, component_id int")


def test_repetition_counts(spark):
    def brute(text):
        text = text or ""
        words, seen, dup_lines = WORD.findall(text), set(), 0
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        for line in text.split("\n"):
            dup_lines += bool(WORD.search(line)) and line in seen
            seen.add(line)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup_lines, len(inside)

    many = [*ODD_TEXTS, " ".join(random.Random(4).choices("ab cd ef gh".split(), k=400)), prose(5, 60) + "\n" + prose(5, 60)]
    got = {r.doc_id: r for r in repetition.repetition_profile(texts(spark, many)).collect()}
    assert len(got) == len(many)
    for i, t in enumerate(many):
        want = brute(t)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert got[6].kept and got[8].kept
    assert not got[len(many) - 1].kept and not got[0].kept


def test_token_ids_equal_tiktoken(spark):
    path = bpe.rank_file()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    mixed = ["".join(rng.choices(" \n\t aAbt'sre19é世界😀́-—\x1c\x85<|", k=rng.randint(0, 30))) for _ in range(2000)]
    many = [*ODD_TEXTS, "<|endoftext|> 'll we'll", *mixed]
    for r in bpe.encode_texts(texts(spark, many), with_offsets=True, with_decoded=True).collect():
        text = many[r.doc_id] or ""
        ids = other.encode_ordinary(text)
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert bytes(r.decoded).decode() == text
        if len(text) < 1000:
            assert r.offsets == other.decode_with_offsets(ids)[1]


def test_similar_groups_equal_all_pairs(spark):
    rng = random.Random(7)
    many = list(ODD_TEXTS)
    for family in range(12):  # copies of copies, so that some are linked only over others
        words = prose(100 + family, rng.choice([6, 9, 20, 60, 200])).split()
        for _ in range(8):
            many.append(" ".join(words).upper() if rng.random() < 0.3 else "  ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = "new" + str(rng.random())
    sets = [set(zip(*(w[k:] for k in range(5)))) if len(w) >= 5 else {tuple(w)} - {()}
            for w in (WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})) for t in many)]
    group = list(range(len(many)))
    for i in range(len(many)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = texts(spark, many)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs.union(docs.limit(3))).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(many))}


def test_blocks_of_a_large_group_are_all_compared(spark, monkeypatch):
    """With tiny blocks, many tasks share a group and the result stays the same."""
    words = prose(9, 40).split()
    many = [" ".join(words[:k] + ["x%d" % k] + words[k + 1:]) for k in range(40)] + [" ".join(words)]
    docs = texts(spark, many)
    want = sorted(map(tuple, jaccard.similar_groups(docs).collect()))
    monkeypatch.setattr(jaccard, "BLOCK", 3)
    assert sorted(map(tuple, jaccard.similar_groups(docs).collect())) == want


def test_licences(spark):
    mit = "Copyright (c) 2020 Some One\n\n" + MIT_BODY.upper().replace("SUBLICENSE", "sub-license").replace(",", " ,")
    many = [*ODD_TEXTS, mit, MIT_BODY + " and more", "Intro.\nreleased  under the MIT licence\nend"]
    got = {r.doc_id: r for r in licences.find_licences(texts(spark, many)).collect()}
    n = len(ODD_TEXTS)
    assert [got[i].licence for i in range(len(many))] == [None] * n + ["MIT", None, None]
    assert got[n + 2].licence_notices == ["MIT"] and got[0].licence_notices == []


def test_licence_notices_inside_lines(spark):
    cases = {
        "This project is licensed under the MIT License.": ["MIT"], "# SPDX-License-Identifier: MIT": ["MIT"],
        "Copyright (c) 2020 Some One. Released under the Apache License, Version 2.0; see there.": ["Apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": ["BSD-3-Clause", "GPL-2.0"],
        "Licensed under the GNU Lesser General Public License v2.1": ["LGPL-2.1"], "released under GPLv3": ["GPL-3.0"],
        "under the terms of version 2 of the GNU General Public License": ["GPL-2.0"], "It is licensed under the GPL.": ["GPL"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Text: licensed under CC BY-NC 4.0. Enjoy": ["CC-BY-NC-4.0"], "Available under CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
        "Er fuhr mit der Lizenz nach Hause": [], "He studied at MIT": [], "The Apache helicopter": [], "a driving licence": []}
    got = {r.doc_id: r.licence_notices for r in licences.find_licences(texts(spark, list(cases))).collect()}
    assert {text: got[i] for i, text in enumerate(cases)} == cases


def test_long_licences(spark):
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_data")
    names = sorted(name.removesuffix(".txt") for name in os.listdir(folder))
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "GFDL-1.3", "CC0-1.0"} <= set(names)
    whole = {name: open(os.path.join(folder, f"{name}.txt"), encoding="utf-8").read() for name in names}
    apache = whole["Apache-2.0"]
    many = [*whole.values(), apache.replace("[yyyy] [name of copyright owner]", "2020 Some One"),
            apache[:apache.index("APPENDIX")], " ".join(whole["GPL-3.0"].replace("https:", "http:").split(" ")), apache[:5000]]
    got = {r.doc_id: r.licence for r in licences.find_licences(texts(spark, many)).collect()}
    assert [got[i] for i in range(len(many))] == [*names, "Apache-2.0", "Apache-2.0", "GPL-3.0", None]


def test_main_text(spark):
    frame = '<nav>Home</nav><div class="cookie-notice">We use cookies</div>{}<footer>Imprint</footer>'
    plain = "<html><body><div>All our offers</div><p>{}</p><div>Call us now</div></body></html>"
    pages = [
        ("http://a.org/x/1", frame.format("<article><h1>T &amp; T</h1><p>One\n two<br>three<p>Quote</article>"), "T & T\n\nOne two three\n\nQuote"),
        ("http://a.org/x/2", frame.format("<main><p>Other</p><p>Quote</p><div id=comments>me too</div></main>"), "Other\n\nQuote"),
        ("http://b.org/1", plain.format("A story that only this page tells."), "A story that only this page tells."),
        ("http://b.org/2.html?q=1", plain.format("Another story of much the same length."), "Another story of much the same length."),
        ("http://c.org/1", "<p>Same copy</p>", "Same copy"), ("http://c.org/2", "<p>Same copy</p>", "Same copy"),
        (None, "<p>No address<script>var p='</p>'</script></p>", "No address"), ("x", None, ""), ("http://d.org", "", ""),
        ("http://e.org", "<p>a < b &lt; c</p><!-- x", "a < b < c")]
    df = spark.createDataFrame([(i, u, h, "z") for i, (u, h, _) in enumerate(pages)], "page_id int, url string, html string, path string")
    got = {r.page_id: r for r in html_text.extract_main_text(df.coalesce(1)).collect()}
    assert {i: r.text for i, r in got.items()} == {i: t for i, (_, _, t) in enumerate(pages)}
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert html_text.extract_main_text(df.limit(0)).count() == 0


def test_main_text_beside_a_long_frame(spark):
    page = "<div>" + prose(11, 60) + "</div><p>{}</p><div>" + prose(12, 60) + "</div>"
    stories = ["A short story.", prose(13, 300), "Another short one."]
    rows = [(i, f"http://a.org/{i}", page.format(story)) for i, story in enumerate(stories)]
    rows.append((3, "http://a.org/3", rows[2][2]))  # a copy keeps what its other neighbours don't share
    df = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(df.coalesce(1)).collect()}
    assert [got[i] for i in range(3)] == stories and stories[2] in got[3]


def test_main_text_does_not_depend_on_how_pages_are_dealt(spark):
    rng = random.Random(7)
    frames = [[prose(100 * host + n, 5) for n in range(6)] for host in range(2)]
    stories = [[prose(1000 + i, 12), "Everybody quotes this line.", prose(2000 + i, 9)] for i in range(60)]
    pages, plain = [], {}
    for i, story in enumerate(stories):
        frame = frames[i % 2]
        marked = i % 3 == 0  # only some pages say where their article is
        body = "".join(f"<p>{line}</p>" for line in story)
        html = "".join(f"<div>{line}</div>" for line in frame[:3]) + (f"<article>{body}</article>" if marked else body) + "".join(
            f"<div>{line}</div>" for line in frame[3:])
        pages.append((i, f"http://{i % 2}.org/{i:03}", html))
        plain[i] = story if marked else [story[0], story[2]]  # a shared line outside of an article can't be told from the frame
    df = spark.createDataFrame(pages, "page_id int, url string, html string").repartition(3)
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (1, 50):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            got = {r.page_id: r.text.split("\n\n") for r in html_text.extract_main_text(df).collect()}
            assert got == plain
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)


def test_main_text_keeps_what_only_looks_like_furniture():
    def text(html):
        return html_text.main_text(html_text.blocks_of(html), set())

    assert text('<article><h2 id="search">Search</h2><h2 id="related-work">Related work</h2><section id="comments-on-method">'
                "They differ</section></article>") == "Search\n\nRelated work\n\nThey differ"
    assert text('<article>A<svg width="1"/>B<svg><text>no</text></svg>C<svg>D</article>') == "ABCD"
    assert text('<p title=5">Five</p>') == "Five" and text("<p title='it>Do") == "Do"
    started = time.monotonic()
    for part in ("<p title='", '<p title="', "<p ", "<svg>", "<!", "<p =", "<a b=' ", "=", "<div class='x"):
        text(part * 100_000)
    assert time.monotonic() - started < 20


@pytest.mark.parametrize("page", [
    '<div class="layout with-sidebar">{}<div class="sidebar">Links</div></div>',
    '<main class="content has-comments">{}<div id="comments"><article>Nice</article></div></main>',
    '<div class="has-banner"><div class="with-sidebar"><main>{}</main></div></div><div class="related"><article>Next</article></div>',
    '<article>Teaser</article><div class="with-sidebar">{}</div>'])
def test_main_text_in_elements_named_like_furniture(page):
    for story in ("<article>The whole story</article>", '<article class="post no-share"><p>The whole story</article>'):
        text = html_text.main_text(html_text.blocks_of(f"<nav>Home</nav>{page.format(story)}"), set())
        assert text.removeprefix("Teaser\n\n") == "The whole story"


def test_secrets_in_nested_encodings(spark):
    secret = "password = hunter2222"  # made up for the test, as are the others below
    coded = base64.b64encode(secret.encode()).decode()
    packed = base64.b64encode(gzip.compress(f"see {coded} there".encode())).decode()
    cases = [(secret, [("assign", 0, 21)]), (f"é {coded} x", [("assign", 2, 2 + len(coded))]),
             (f"- {packed} -", [("assign", 2, 2 + len(packed))]), ("pass%2577ord=abcdef9 ok", [("assign", 0, 20)]),
             ("AKIA" + "A" * 16 + " " + "a1" * 12, [("access", 0, 20), ("hex", 21, 45)]),
             ("token: abc token:abcdef", [("assign", 11, 23)]), ("100% of 5%20", []), (None, []), ("", [])]
    many = [t for t, _ in cases] + ODD_TEXTS
    got = {r.doc_id: r.found for r in texts(spark, many).select("doc_id", secrets.secret_spans("text").alias("found")).collect()}
    for i, (_, spans) in enumerate(cases):
        assert [tuple(s) for s in got[i].all] == spans
    assert got[1].plain == [] and len(got) == len(many)
    masked = [r[0] for r in texts(spark, many).orderBy("doc_id").select(secrets.mask_secrets("text")).collect()]
    assert masked[1] == "é [secret] x" and masked[7] is None and masked[len(cases) + 8] == LONG


def test_secrets_in_base64_after_an_equals_sign():
    coded = base64.b64encode(b"password = hunter2222").decode()  # made up for the test
    for before in ("data=", "https://a.org/?q=", "<a href=x data-a_long_attribute_name="):
        assert secrets.scan(f"{before}{coded} x") == ([], [("assign", len(before), len(before) + len(coded))])


@pytest.mark.parametrize("data", [
    "größe = 1\npassword = hunter2222".encode("latin-1"), "größe\npassword = hunter2222".encode("utf-16"),
    "x password = hunter2222".encode("utf-16-be"), b"\0password = hunter2222\x1b[0m",
    b"\xff " + base64.b64encode(b"\xfe password = hunter2222")])
def test_secrets_in_base64_of_other_data_than_clean_text(data):
    coded = base64.b64encode(data).decode()  # made up for the test
    spans = [("assign", at, at + len(coded)) for at in (2, 3 + len(coded))]
    assert secrets.scan(f"- {coded} {coded} {base64.b64encode(bytes(range(256))).decode()}") == ([], spans)


def test_secrets_in_escapes_of_other_data_than_clean_text():
    made_up = "password=hunter2222"
    for coded in ("".join(f"%{b:02x}" for b in made_up.encode() + b"\xe9\0"),
                  "".join(f"\\u{ord(c):04x}" for c in made_up + "\ud800")):
        assert secrets.scan(coded) == ([], [("assign", 0, len(coded))])


def test_secrets_in_large_compressed_parts():
    made_up = b" password = hunter2222 "
    filler = b"".join(b"nothing to see in line %d\n" % k for k in range(100_000))
    noise = base64.b64encode(random.Random(3).randbytes(2_000_000))
    inner = base64.b64encode(gzip.compress(noise + made_up, 1))  # a run longer than the pieces
    for data in (gzip.compress(filler * 6 + made_up),
                 gzip.compress(b"first member") + gzip.compress(b"second") + gzip.compress(made_up),
                 zlib.compress(filler[:secrets.PIECE * 2 - 22] + b'\n' + made_up + filler), gzip.compress(b"see: " + inner + b" end")):
        coded = base64.b64encode(data).decode()
        assert secrets.scan(f"- {coded}") == ([], [("assign", 2, 2 + len(coded))])


@pytest.mark.parametrize("before", ["https://a.org/x/", "id_", "a-", "q/w/e/r/t/", "abc+", "/", "user_name-17/"])
def test_secrets_in_base64_after_a_separator(before):
    made_up = b"so here: password = hunter2222"
    for data in (made_up, base64.b64encode(made_up), b"\x80\x81" + made_up, gzip.compress(made_up), zlib.compress(made_up)):
        coded = base64.b64encode(data).decode()
        spans = secrets.scan(f"see {before}{coded} x")[1]
        assert {kind for kind, _, _ in spans} == {"assign"}
        assert all(4 <= start <= 4 + len(before) + len(coded) // 2 and end == 4 + len(before) + len(coded) for _, start, end in spans)
    for data in (prose(9, 40).encode(), bytes(range(256))):
        assert secrets.scan(before + base64.b64encode(data).decode()) == ([], [])


def test_secrets_in_long_runs_of_escapes():
    made_up = b"x password = hunter2222 "
    inner = base64.b64encode(zlib.compress(random.Random(6).randbytes(secrets.PIECE) + made_up)).decode()
    for escaped in ("".join(f"%{ord(c):02x}" for c in inner), "".join(f"\\x{ord(c):02x}" for c in inner),
                    "".join(f"\\u{ord(c):04x}" for c in inner)):
        coded = base64.b64encode(zlib.compress(escaped.encode())).decode()
        assert secrets.scan(f"- {coded}")[1] == [("assign", 2, 2 + len(coded))]


def test_secrets_in_base64_wrapped_over_lines():
    made_up = b"one more line of text, then another\n" * 3 + b"x password = hunter2222 " + random.Random(5).randbytes(99).hex(" ").encode()
    for data in (made_up, gzip.compress(made_up), b"\xff" + made_up):
        coded = base64.encodebytes(data).decode().strip()
        for text in (coded, coded.replace("\n", "\r\n"), coded.replace("\n", "\n  ")):
            for after in ("", "\n", "\n\nend", "\nend of it"):
                assert secrets.scan(f"see:\n{text}{after}") == ([], [("assign", 5, 5 + len(text))])
    single = base64.b64encode(b"password = hunter2222").decode()
    assert secrets.scan(f"{single}\nword\n{single}")[1] == [("assign", 0, 28), ("assign", 34, 62)]


def test_quality_on_held_out_texts(spark):
    good = [prose(i, 60 + i % 40).capitalize() + "." for i in range(200)]
    bad = [prose(i, 60 + i % 40).upper().replace(" ", "!! ") if i % 2 else prose(i, 50).replace(" ", " | ") for i in range(200)]
    docs = texts(spark, [x for pair in zip(good, bad) for x in pair] + ODD_TEXTS)
    labels = docs.where("doc_id < 200").select("doc_id", F.expr("int(1 - doc_id % 2)").alias("quality"))
    labels = labels.union(spark.createDataFrame([(1, None), (2, 7), (99999, 1)], labels.schema))
    model = quality.fit_quality(docs, labels)
    scored = docs.select("doc_id", quality.quality_score(model, "text").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 400 + len(ODD_TEXTS)
    held_out = [(r.score >= quality.KEEP_FROM) == (r.doc_id % 2 == 0) for r in scored if 200 <= r.doc_id < 400]
    assert sum(held_out) > 0.98 * len(held_out)
    assert quality.fit_quality(docs, labels.limit(0)).score(quality.np.zeros((1, len(quality.FEATURES)))) == 0.5


def test_skipping_blocks_loses_no_item(monkeypatch):
    rng = random.Random(12)
    common, rare = prose(20, 40).split(), prose(21, 800).split()
    items = [(i, " ".join(rng.choices(common, k=8) + rng.choices(rare, k=rng.randint(1, 12)))) for i in range(300)]
    index = decontaminate.ItemIndex(items)
    texts = [" ".join(rng.choices(common, k=3000))]
    for _ in range(20):
        words = rng.choices(common + rare, k=rng.randint(0, 2500))
        for _, item in rng.sample(items, 4):
            at = rng.randint(0, len(words))
            words[at:at] = [w for w in item.split() if rng.random() > 0.1]
        texts.append(" ".join(words))

    def scored_in_full(text):
        """Every item against every passage."""
        words, found = decontaminate.words_of(text), {}
        for start in range(0, len(words), index.half):
            passage = words[start:start + 2 * index.half]
            have = {index.terms[w] for w in passage if w in index.terms}
            for item, weights in enumerate(index.weights):
                score = sum(map(weights.__getitem__, have & weights.keys()))
                shares = [index._share(part, passage) for part in index.parts[item]] if score >= index.rule.score_share else [0.0]
                if min(shares) >= index.rule.overlap:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, *shares))
        return found

    expected = [scored_in_full(text) for text in texts]
    assert sum(map(len, expected)) > 30
    for passages, postings in ((2048, 1 << 20), (1, 1), (3, 500)):
        monkeypatch.setattr(decontaminate.ItemIndex, "PASSAGES", passages)
        monkeypatch.setattr(decontaminate.ItemIndex, "POSTINGS", postings)
        assert [index.search(text) for text in texts] == expected


def test_a_long_text_needs_little_memory():
    rng = random.Random(13)
    words = prose(22, 20_000).split()
    index = decontaminate.ItemIndex([(i, " ".join(rng.choices(words, k=12))) for i in range(5000)])
    text = " ".join(rng.choices(words, k=1_500_000))
    tracemalloc.start()
    index.search(text)
    assert tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()


def test_leaks_equal_containment(spark):
    items = [(k, prose(500 + k, 12 + 3 * k)) for k in range(20)] + [(20, None), (21, " "), (22, "short item")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    question = " ".join(items[5][1].split()[:12])
    many = [*ODD_TEXTS, *(prose(900 + k, 40 * k) + "\n" + items[k][1].upper() + " " + prose(950 + k, 300) for k in range(20)),
            prose(1, 30) + " " + question]
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(texts(spark, many), bench).collect()}
    n = len(ODD_TEXTS)
    assert got == {(n + k, k) for k in range(20)}
    kept = [r.doc_id for r in decontaminate.without_leaks(texts(spark, many), bench).orderBy("doc_id").collect()]
    assert kept == [*range(n), n + 20]
    assert decontaminate.find_leaks(texts(spark, many), bench.limit(0)).count() == 0


@pytest.mark.parametrize("run", [
    repetition.repetition_profile, bpe.encode_texts, jaccard.similar_groups, licences.find_licences,
    lambda docs: docs.select(secrets.secret_spans("text"), secrets.mask_secrets("text"))])
def test_empty_tables(spark, run):
    assert run(texts(spark, ["a"]).limit(0)).count() == 0


def test_rank_file_is_named_by_the_folder():
    assert os.path.dirname(bpe.rank_file("/some/folder")) == "/some/folder"
