"""Licence scans: a canonical digest of each whole text, looked up among those of known licences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockcast.llm.licence_texts import LICENCES, NOTICES, SPEAKS
from blockcast.llm.text import fresh_name

#: Lines that only say who holds the copyright.
COPYRIGHT_LINE = r"(?m)^[ \t*#/;-]*(copyright[ \t]+(\(c\)|©|[0-9]|by\b)|\(c\)[ \t]*[0-9]|©|all rights reserved)[^\n]*$"

#: Spellings that mean the same, as (pattern, replacement) on lower-case words.
SPELLINGS = [
    (r"\b(non|sub) (commercial|licen[cs])", "$1$2"),
    (r"\b(sub)?licence", "$1license"),
    (r"\b(authori|categori|emphasi|initiali|maximi|minimi|optimi|organi|reali|recogni|summari|utili)s(e|a|i)", "$1z$2"),
    (r"\b(acknowledg|judg)ement", "$1ment"),
    (r"\b(fav|hon|lab)our", "$1or"),
    (r"\bwhilst\b", "while"),
    (r"\bper cent\b", "percent"),
    (r"\bcopyright owner", "copyright holder"),
]


def canonical(text: Column) -> Column:
    """Lower case without copyright lines, punctuation and extra white space, in one spelling."""
    return _words(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""))


def _words(text: Column) -> Column:
    """Lower-case text without punctuation and extra white space, in one spelling."""
    words = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for pattern, replacement in SPELLINGS:
        words = F.regexp_replace(words, pattern, replacement)
    return words


def digest(text: Column) -> Column:
    """Hex SHA-256 of the canonical text; null if nothing is left of it."""
    return F.sha2(F.nullif(canonical(text), F.lit("")), 256)


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """``digest`` and ``licence`` of (licence, text) pairs, each digest once."""
    known = spark.createDataFrame(texts, "licence string, text string")
    return known.groupBy(digest(F.col("text")).alias("digest")).agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, text_col: str = "text", licences: list[tuple[str, str]] = LICENCES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``docs`` with three columns added: ``licence_digest``, the canonical digest of the whole text;
    ``licence``, the known licence whose text that is, else null; ``licence_notices``, the licences
    that lines of the text name, by name or SPDX identifier, where they speak of a licence.

    The known texts come from the caller and are few, so their digests are broadcast; no row of
    ``docs`` is shuffled. Null and empty texts match nothing. Columns of ``docs`` that have one of
    the three names are replaced. Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    docs = docs.drop("licence_digest", "licence", "licence_notices")
    naming = F.filter(F.split(F.lower(text_col), "\n"), lambda line: line.rlike(SPEAKS))
    lines = fresh_name(docs, "licence_lines")
    key = fresh_name(docs, "known_digest")
    known = known_digests(spark, licences).withColumnRenamed("digest", key)
    out = docs.withColumn("licence_digest", digest(F.col(text_col)))
    out = out.withColumn(lines, F.array_join(F.transform(naming, _words), "\n"))
    named = F.array_compact(F.array(*(F.when(F.col(lines).rlike(pattern), name) for name, pattern in notices)))
    found = F.when(F.col(lines) != "", F.sort_array(F.array_distinct(named)))
    out = out.withColumn("licence_notices", F.coalesce(found, F.array().cast("array<string>"))).drop(lines)
    return out.join(F.broadcast(known), F.col("licence_digest") == F.col(key), "left").drop(key)
