"""Archive jobs on the sf0.01 table against a plain-Python walk of the same ZIP bytes."""

from __future__ import annotations

import io
import os
import zipfile

import pandas as pd
import pytest

from blockcast.functions.headers import EXPECTED_HEADER, normalize_name_py
from blockcast.plans import ingest


def walk(content: bytes):
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for info in z.infolist():
            data = z.read(info)
            yield info.filename, info.file_size, data
            if info.filename.lower().endswith(".zip"):
                with zipfile.ZipFile(io.BytesIO(data)) as iz:
                    for j in iz.infolist():
                        yield f"{info.filename}/{j.filename}", j.file_size, iz.read(j)


def decode(data: bytes):
    try:
        text, enc = data.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        text, enc = data.decode("euc-kr"), "EUC-KR"
    return text.lstrip("﻿"), enc


@pytest.fixture(scope="module")
def expected(sf001):
    arch = pd.read_parquet(os.path.join(sf001, "pop_archives.parquet"))
    members, csvs = {}, {}
    for aid, content in zip(arch["archive_id"], arch["content"]):
        for path, size, data in walk(content):
            members[(int(aid), path)] = (size, path.lower().endswith(".csv"))
            if path.lower().endswith(".csv"):
                text, enc = decode(data)
                lines = text.split("\r\n") if "\r\n" in text else text.split("\n")
                header = lines[0].split(",")
                body = [line for line in lines[1:] if line]
                csvs[(int(aid), path)] = dict(
                    encoding=enc, header=header, lines=len(body),
                    ragged=sum(1 for line in body if len(line.split(",")) > 33),
                    max_fields=max(len(line.split(",")) for line in body),
                    ok=[normalize_name_py(n) for n in header] == list(EXPECTED_HEADER))
    return members, csvs


def test_expand_archives(spark, sf001, expected):
    got = {(r["archive_id"], r["path"]): (r["size"], r["is_csv"]) for r in ingest.expand_archives(spark, sf001).collect()}
    assert got == expected[0]


def test_encoding_header_and_lines(spark, sf001, expected):
    csvs = expected[1]
    enc = {(r["archive_id"], r["path"]): r for r in ingest.read_mixed_encoding(spark, sf001).collect()}
    assert set(enc) == set(csvs)
    for k, r in enc.items():
        assert (r["encoding"], r["header_ok"], r["data_lines"]) == (csvs[k]["encoding"], csvs[k]["ok"], csvs[k]["lines"])
    rag = {(r["archive_id"], r["path"]): (r["lines"], r["ragged"], r["max_fields"])
           for r in ingest.read_ragged_csv(spark, sf001).collect()}
    assert rag == {k: (v["lines"], v["ragged"], v["max_fields"]) for k, v in csvs.items()}
    names = ingest.normalize_headers(spark, sf001).collect()
    for r in names:
        raw = csvs[(r["archive_id"], r["path"])]["header"][r["position"] - 1]
        assert r["raw_name"] == raw.replace('"', "") and r["name"] == normalize_name_py(raw)
    assert ingest.archive_to_daily_parquet(spark, sf001).count() == sum(v["lines"] for v in csvs.values() if v["ok"])
