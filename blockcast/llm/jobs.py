"""The text jobs: each applies one operator to a whole table of ``data_dir``."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockcast.llm import bpe, decontaminate, html_text, jaccard, lattice, licences, quality, repetition, secrets, warc
from blockcast.session import dataset_store, qualified


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat themselves too much to learn from."""
    return repetition.repetition_profile(table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    coded = bpe.encode_texts(table(spark, data_dir, "documents"), with_decoded=True)
    return coded.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard.similar_groups(table(spark, data_dir, "documents"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are a known licence's text, and the licences that single lines name."""
    found = licences.find_licences(table(spark, data_dir, "documents"))
    return found.select("doc_id", "licence_digest", "licence", "licence_notices")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(table(spark, data_dir, "pages"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores all web pages as WARC archives and lists the records read back from them."""
    folder = qualified(spark, dataset_store(spark, data_dir, "warc", uuid4().hex))
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document, encoded ones included."""
    found = table(spark, data_dir, "documents").select("doc_id", secrets.secret_spans("text").alias("found"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(F.col(spans), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [F.size(F.expr(f"filter(found.plain, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}")
              for kind in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("found.plain"), 256).alias("base_sha256"),
                        listed("found.all").alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, from a model that never saw the quarter marked as held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold the question and answer of a benchmark item."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents, under a model that never saw the seventh marked as held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = lattice.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
