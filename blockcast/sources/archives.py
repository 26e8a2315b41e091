"""ZIP archives of population deliveries and the CSV files inside them.

``expand_archives`` is the one step that runs Python on executors: each task opens the
archives of its partition with ``zipfile`` and emits one row per member (one level of inner
ZIP included), so archives are expanded in parallel and a member never passes through the
Spark driver.  Decoding, line splitting and field parsing then run as Spark expressions.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockcast.functions import bands
from blockcast.functions.headers import EXPECTED_HEADER, normalize_name
from blockcast.session import enable_legacy_charsets

MEMBER_SCHEMA = ("archive_id bigint, archive_name string, path string, member_pos int, "
                 "size bigint, is_csv boolean, content binary")

N_FIELDS = len(EXPECTED_HEADER)


def _expander(with_content: bool, csv_only: bool):
    """The per-partition expansion function.  Everything it calls is defined inside it, so
    it is shipped to Python workers by value and needs no library install there."""

    def members(archive: bytes):
        # (path, size, content) of every member and, for a member that is itself a ZIP, of
        # each of its members, listed as ``inner.zip/member``
        with zipfile.ZipFile(io.BytesIO(archive)) as z:
            for info in z.infolist():
                if info.is_dir():
                    continue
                inner = info.filename.lower().endswith(".zip")
                data = z.read(info) if (with_content or inner) else None
                yield info.filename, info.file_size, data if with_content else None
                if inner:
                    with zipfile.ZipFile(io.BytesIO(data)) as iz:
                        for j in iz.infolist():
                            if not j.is_dir():
                                yield (f"{info.filename}/{j.filename}", j.file_size,
                                       iz.read(j) if with_content else None)

    columns = ["archive_id", "archive_name", "path", "member_pos", "size", "is_csv", "content"]

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for aid, name, content in zip(pdf["archive_id"], pdf["archive_name"], pdf["content"]):
                listing_rows = []
                for pos, (path, size, data) in enumerate(members(bytes(content))):
                    is_csv = path.lower().endswith(".csv")
                    if csv_only and not is_csv:
                        continue
                    row = (aid, name, path, pos, size, is_csv, data)
                    if with_content:
                        # one member per batch: task memory is bounded by the largest member,
                        # not by the whole uncompressed archive
                        yield pd.DataFrame([row], columns=columns)
                    else:
                        listing_rows.append(row)
                if listing_rows:
                    yield pd.DataFrame(listing_rows, columns=columns)
    return expand


def expand_archives(archives: DataFrame, with_content: bool = True, csv_only: bool = False) -> DataFrame:
    """One row per archive member: archive_id, archive_name, path, member_pos, size,
    is_csv and (optionally) the member's bytes."""
    src = archives.select("archive_id", "archive_name", "content")
    members = src.mapInPandas(_expander(with_content, csv_only), MEMBER_SCHEMA)
    # what follows decodes and splits each member, so an archive's members go to many tasks
    return members.repartition("archive_id", "path", "member_pos") if with_content else members


def decoded_csv(members: DataFrame) -> DataFrame:
    """CSV members decoded as UTF-8 when valid UTF-8, else EUC-KR, with the byte-order
    mark dropped; adds ``encoding`` and ``text``."""
    enable_legacy_charsets(members.sparkSession)
    as_str = F.col("content").cast("string")
    utf8 = F.is_valid_utf8(as_str)
    text = F.when(utf8, F.decode("content", "UTF-8")).otherwise(F.decode("content", "EUC-KR"))
    return members.filter("is_csv").select(
        "archive_id", "archive_name", "path", "member_pos",
        F.when(utf8, "UTF-8").otherwise("EUC-KR").alias("encoding"),
        F.regexp_replace(text, "^﻿", "").alias("text"))


def with_header(decoded: DataFrame) -> DataFrame:
    """Adds the file's first line as ``header`` and whether it normalises to the 33
    expected names as ``header_ok`` (no pass over the lines)."""
    h = F.regexp_extract("text", r"^([^\r\n]*)", 1)
    return decoded.withColumn("header", h).withColumn("header_ok", header_ok(F.col("header")))


def csv_lines(decoded: DataFrame) -> DataFrame:
    """One row per non-blank line after the header, with its 1-based ``line_no``."""
    keep = [c for c in decoded.columns if c not in ("text", "content")]
    lines = decoded.select(*keep, F.posexplode(F.split("text", "\r?\n")).alias("line_no", "line"))
    return lines.filter((F.col("line_no") > 0) & (F.length("line") > 0))


def header_names(header_line) -> F.Column:
    """Normalised names of a header line."""
    return F.transform(F.split(header_line, ","), lambda n: normalize_name(n))


def header_ok(header_line) -> F.Column:
    return header_names(header_line) == F.array(*[F.lit(n) for n in EXPECTED_HEADER])


def source_stem(path) -> F.Column:
    """Member file name without folder or extension."""
    return F.regexp_extract(path, r"([^/]+?)(\.[^./]*)?$", 1)


def split_fields(line) -> F.Column:
    return F.split(F.regexp_replace(line, '"', ""), ",")


def parse_population_lines(decoded: DataFrame) -> DataFrame:
    """Data lines of files whose header normalises to the 33 expected names, with fields
    taken by position (surplus trailing fields ignored, quotes dropped, ``*`` as NULL) and
    named as the raw population table."""
    lines = csv_lines(with_header(decoded).filter("header_ok"))
    f = split_fields(F.col("line"))

    def field(i):
        # get() is NULL past the end of a short line instead of failing the task
        return F.nullif(F.nullif(F.trim(F.get(f, i)), F.lit("*")), F.lit(""))

    counts = [field(4 + i).try_cast("double").alias(c) for i, c in enumerate(bands.RAW_COUNT_COLUMNS)]
    return lines.select("archive_id", "archive_name", "path", "member_pos", "line_no",
                        field(0).alias("base_date"), field(1).try_cast("int").alias("time_slot"),
                        field(2).alias("adm_code"), field(3).alias("block_code"), *counts)
