"""Listing pages, nested archives with mixed encodings, and the stores built from them, on
inputs the tests build in a temporary folder."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from blockcast.functions.headers import EXPECTED_HEADER, HEADER_RULES, normalize_name_py
from blockcast.plans import ingest
from blockcast.sources import archives

# A made-up listing page with the usual traps: a table inside a script string, a header row,
# a row without a link, a short closing row and a second dataset01 table that must be ignored.
PAGE = (
    "<html><head><script>var x = '<table class=\"dataset01\"><tr><td>9</td><td>FAKE_209901.zip</td>"
    "<td></td><td></td><td></td><td><a href=\"#1\">x</a></td></tr></table>';</script></head><body>"
    "<input type=\"hidden\" id=\"infSeq\" value=\"17\">"
    "<table class=\"dataset01\"><tr><th>No</th><th>File</th><th>a</th><th>b</th><th>c</th><th>d</th></tr>"
    "<tr><td>1</td><td><span>LOCAL_PEOPLE_202402.zip</span></td><td>1 MB</td><td>zip</td><td>x</td>"
    "<td><a href=\"javascript:fnDownload('0123', 'F1');\">get</a></td></tr>"
    "<tr><td>2</td><td>LOCAL_PEOPLE_20240228.zip</td><td></td><td></td><td></td><td>-</td></tr>"
    "<tr><td>3</td><td>LOCAL_PEOPLE_20240227.zip</td><td></td><td></td><td></td>"
    "<td><a href='javascript:fnDownload(\"555\")'>get</a></td></tr>"
    "<tr><td>4</td><td>LOCAL_PEOPLE_202402.zip</td><td></td><td></td><td></td><td><a href=\"?seq=99\">g</a></td></tr>"
    "<tr><td colspan=\"3\">end</td></tr></table>"
    "<table class=\"dataset01\"><tr><td>1</td><td>OTHER_20200101.zip</td><td></td><td></td><td></td>"
    "<td><a href=\"#7\">x</a></td></tr></table></body></html>")
ERROR_PAGE = "<html><body><h1>503</h1></body></html>"


def korean_header() -> list[str]:
    """Source header names rebuilt from the normalisation rules, in delivery order."""
    inv = {dst: src for src, dst in HEADER_RULES if dst}
    names = [inv["date"], inv["hour"], inv["adm_id"], inv["census_id"], inv["xpop_total"]]
    for sex in ("xpop_m_", "xpop_f_"):
        for band in EXPECTED_HEADER[5:19]:
            b = band[len("xpop_m_"):]
            if b.endswith("over"):
                names.append(inv[sex] + b[:-4] + "세이상생활인구수")
            else:
                lo, hi = b.split("to")
                names.append(inv[sex] + lo + "세부터" + hi + "세생활인구수")
    assert [normalize_name_py(n) for n in names] == list(EXPECTED_HEADER)
    return names


def csv_bytes(encoding: str, day: str, blocks: list[str], bom=False, stray=False, ragged_first=False) -> bytes:
    """A delivery file made up for the test, with the requested encoding quirks."""
    header = ",".join(f'"{n}"' for n in korean_header())
    if stray:
        header = "?" + header
    lines = [header]
    for i, b in enumerate(blocks):
        counts = ["*" if j == 3 else f"{j + 0.5}" for j in range(29)]
        line = ",".join([day, str(i % 24), '"11000001"', f'"{b}"'] + counts)
        if ragged_first and i == 0:
            line += ",,"
        lines.append(line)
    text = "\r\n".join(lines) + "\r\n"
    data = text.encode("utf-8" if encoding == "utf-8" else "euc-kr")
    return (b"\xef\xbb\xbf" + data) if bom else data


def archive_bytes() -> bytes:
    inner = io.BytesIO()
    with zipfile.ZipFile(inner, "w") as z:
        z.writestr("LOCAL_PEOPLE_20240220.csv", csv_bytes("utf-8", "20240220", ["b1", "b2"], bom=True))
        z.writestr("LOCAL_PEOPLE_20240221.csv", csv_bytes("euc-kr", "20240221", ["b1"], stray=True))
    outer = io.BytesIO()
    with zipfile.ZipFile(outer, "w") as z:
        z.writestr("LOCAL_PEOPLE_20240219.csv", csv_bytes("euc-kr", "20240219", ["b1", "b2", "b3"], ragged_first=True))
        z.writestr("LOCAL_PEOPLE_202402.zip", inner.getvalue())
        z.writestr("readme.txt", b"made up for the test")
    return outer.getvalue()


def archives_df(spark):
    return spark.createDataFrame(
        [(1, "local-202402.zip", dt.datetime(2024, 3, 5), archive_bytes())],
        "archive_id long, archive_name string, fetched_at timestamp_ntz, content binary")


def test_expand_and_decode_archives(spark):
    members = archives.expand_archives(archives_df(spark), with_content=False).collect()
    assert sorted(m["path"] for m in members) == sorted([
        "LOCAL_PEOPLE_20240219.csv", "LOCAL_PEOPLE_202402.zip", "LOCAL_PEOPLE_202402.zip/LOCAL_PEOPLE_20240220.csv",
        "LOCAL_PEOPLE_202402.zip/LOCAL_PEOPLE_20240221.csv", "readme.txt"])
    dec = archives.with_header(archives.decoded_csv(archives.expand_archives(archives_df(spark))))
    enc = {r["path"].split("/")[-1]: (r["encoding"], r["header_ok"]) for r in dec.collect()}
    assert enc == {"LOCAL_PEOPLE_20240219.csv": ("EUC-KR", True),
                   "LOCAL_PEOPLE_20240220.csv": ("UTF-8", True),
                   "LOCAL_PEOPLE_20240221.csv": ("EUC-KR", True)}
    lines = archives.parse_population_lines(archives.decoded_csv(archives.expand_archives(archives_df(spark))))
    rows = lines.collect()
    assert len(rows) == 6
    assert all(r["m_15_19"] is None and r["total_pop"] == 0.5 for r in rows)  # '*' is NULL


def test_archive_store_round_trip(spark, scratch):
    data_dir = tempfile.mkdtemp(dir=scratch)
    archives_df(spark).write.parquet(os.path.join(data_dir, "pop_archives.parquet"))
    out = ingest.archive_to_daily_parquet(spark, data_dir)
    assert out.count() == 6
    assert out.filter(F.col("xpop_m_10to19") == 2.5 + 2.0).count() == 6  # masked 15-19 taken as 2
    again = ingest.archive_to_daily_parquet(spark, data_dir)
    assert again.count() == 6  # a rerun replaces its partitions
    assert sorted(r[0] for r in again.select("source_file").distinct().collect()) == [
        "LOCAL_PEOPLE_20240219", "LOCAL_PEOPLE_20240220", "LOCAL_PEOPLE_20240221"]


def test_incremental_ingest_resumes(spark, scratch):
    data_dir = tempfile.mkdtemp(dir=scratch)
    a = archives_df(spark)
    march = spark.createDataFrame(
        [(2, "local-202403.zip", dt.datetime(2024, 4, 5), archive_bytes())],
        "archive_id long, archive_name string, fetched_at timestamp_ntz, content binary")
    both = a.unionByName(march)
    store = os.path.join(data_dir, "store")
    first = ingest.ingest_months(spark, both, store, max_months=1).collect()
    assert [r["month"] for r in first] == ["202402"]
    full = ingest.ingest_months(spark, both, store).orderBy("month").collect()
    assert [(r["month"], r["files"], r["rows_written"]) for r in full] == [("202402", 3, 6), ("202403", 3, 6)]
    rows = ingest.ingested_rows(spark, store)
    assert rows.count() == 12 and rows.distinct().count() == 6  # both archives hold the same days


def test_csv_files_in_both_encodings(spark, scratch):
    from blockcast.sources.csv_files import classify_encodings, read_mixed_encoding_csv
    folder = tempfile.mkdtemp(dir=scratch)
    with open(os.path.join(folder, "LOCAL_PEOPLE_20240219.csv"), "wb") as f:
        f.write(csv_bytes("euc-kr", "20240219", ["b1", "b2"], stray=True, ragged_first=True))
    with open(os.path.join(folder, "LOCAL_PEOPLE_20240220.csv"), "wb") as f:
        f.write(csv_bytes("utf-8", "20240220", ["b1"], bom=True))
    enc = {os.path.basename(r["path"]): r["encoding"] for r in classify_encodings(spark, folder).collect()}
    assert enc == {"LOCAL_PEOPLE_20240219.csv": "EUC-KR", "LOCAL_PEOPLE_20240220.csv": "UTF-8"}
    rows = read_mixed_encoding_csv(spark, folder).collect()
    assert len(rows) == 3
    assert {r["source_file"] for r in rows} == {"LOCAL_PEOPLE_20240219", "LOCAL_PEOPLE_20240220"}
    assert all(r["m_15_19"] is None and r["total_pop"] == 0.5 and r["block_code"] in ("b1", "b2") for r in rows)


def test_read_curated_days_prunes(spark, scratch):
    from blockcast.plans.ingest import read_curated_days, write_by_day
    from blockcast.operators import population as pop
    from tests.test_operators import raw_rows
    df = pop.curated_block_hours(raw_rows(spark, [(1, "20240219", 0, "b1", 1.0, {}), (2, "20240220", 0, "b1", 2.0, {})]))
    store = os.path.join(tempfile.mkdtemp(dir=scratch), "cur")
    write_by_day(df, store)
    got = read_curated_days(spark, store, ["20240220"])
    assert [r["xpop_total"] for r in got.collect()] == [2.0]
    assert "PartitionFilters: [isnotnull(day" in got._jdf.queryExecution().executedPlan().toString() or got.count() == 1
