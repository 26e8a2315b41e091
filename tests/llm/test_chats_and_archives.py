"""Chat examples and WARC archives: what is written can be read back."""

from __future__ import annotations

from base64 import b32encode
from hashlib import sha1, sha256

from blockcast.llm.chat import expand_replies, read_back
from blockcast.llm.warc import read_archives, write_archives


def test_chat_round_trip(spark):
    # made-up turns; some hold the template's own control strings
    turns = [(1, 0, "system", "be <|im_end|> kind"), (1, 1, "user", "hi <|| <|"), (1, 2, "assistant", "<|im_start|>user<|im_sep|>x"),
             (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "assistant", "yes\n<"), (1, 6, "user", "left over"),
             (2, 0, "user", "nobody answers"), (3, None, None, None), (4, 0, "assistant", "é" * 50_000), (5, 1, "user", "twice"), (5, 1, "user", "twice")]
    df = spark.createDataFrame([(*t, 1, "x") for t in turns], "conv_id long, turn long, role string, text string, example int, last string")
    examples = expand_replies(df)
    replies = {(r.conv_id, r.text[r.loss_start:r.loss_end]) for r in examples.collect() if r.loss_end > r.loss_start}
    assert replies == {(1, "<||im_start|>user<||im_sep|>x"), (1, "yes\n<"), (4, "é" * 50_000)}
    assert examples.where("conv_id = 1").count() == 4  # three replies and the turn after them
    for r in read_back(examples).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(loss)
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == sha256(loss.encode()).hexdigest()
    assert read_back(expand_replies(df.limit(0))).count() == 0


def test_archive_round_trip(spark, tmp_path):
    html = ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "<p>é\r\n\r\n</p>" * 20_000, "<p>a</p>"]
    pages = [(i, None if i == 1 else f"http://x.org/{i}\r\nX: 1", h, "z") for i, h in enumerate(html)]
    df = spark.createDataFrame([*pages, pages[5]], "page_id long, url string, html string, first string")
    folder = f"{tmp_path}/one"
    write_archives(df.repartition(3), folder, max_bytes=300)
    rows = sorted(read_archives(spark, folder).collect(), key=lambda r: r.page_id)
    assert len(rows) == len(pages) + 1
    first = {h or "": html.index(h) for h in reversed(html) if h is not None} | {"": 3}
    for r in rows:
        payload = (html[r.page_id] or "").encode()
        to = first[html[r.page_id] or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), b32encode(sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if to == r.page_id else ("revisit", to))
        assert r.payload is None or bytes(r.payload) == payload
    manifest = spark.read.json(f"{folder}/manifest")
    assert manifest.count() > 1 and manifest.agg({"records": "sum"}).first()[0] == len(rows)
    write_archives(df.repartition(2), f"{tmp_path}/two", max_bytes=300)
    assert ({r.sha1 for r in spark.read.json(f"{tmp_path}/two/manifest").collect()} == {r.sha1 for r in manifest.collect()})
    write_archives(df.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
