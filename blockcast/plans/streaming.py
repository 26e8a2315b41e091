"""The streaming ingest job over the raw population table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockcast.session import dataset_store, is_dir
from blockcast.sources.tables import POP_HOURLY_RAW, table_path
from blockcast.streaming.hourly_ingest import run_hourly_ingest


def streaming_hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines consumed as a stream into the curated block-hour store (restartable)."""
    root = dataset_store(spark, data_dir, "stream")
    table = table_path(data_dir, POP_HOURLY_RAW)
    if is_dir(spark, table):  # a table of many files is a landing folder itself
        return run_hourly_ingest(spark, table, f"{root}/curated", f"{root}/_checkpoint", file_glob="*.parquet")
    return run_hourly_ingest(spark, data_dir, f"{root}/curated", f"{root}/_checkpoint",
                             max_files_per_trigger=1, file_glob=f"{POP_HOURLY_RAW}*.parquet")
