"""From raw documents to token ids: filters, near duplicates, leaks, secrets, then tokens."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockcast.llm import bpe, decontaminate, jaccard, quality, secrets
from blockcast.llm.text import fresh_name
from blockcast.session import dataset_store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from all labels of documents.

    Null and empty texts are scored like any other."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(model, "text") >= quality.KEEP_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Rows without an id or without words stay; rows that share an id stay or go together."""
    groups = jaccard.similar_groups(docs.select("doc_id", "text"))
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any test item's question and answer. Null texts stay."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew where they were.

    Null texts stay null."""
    name = fresh_name(docs, "masked")
    masked = docs.withColumn(name, secrets.mask_secrets("text"))
    n_chars = F.when(F.col(name) != F.col("text"), F.char_length(name)).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).withColumn("text", F.col(name)).drop(name)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The id and token ids of every document, ready to be packed into training sequences."""
    coded = bpe.encode_texts(docs)
    return coded.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.col("ids").alias("token_ids"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``. Each stage's rows are written and read again, so that a lost
    executor costs no more than the stage it was in."""
    folder = dataset_store(spark, sf_dir, "corpus", uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
