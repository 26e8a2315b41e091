"""Streaming ingest of raw population lines into the curated block-hour store.

Lines arrive as Parquet files in a landing folder.  Each micro-batch keeps the first line of
every block-hour it holds, drops block-hours the store already has (reading only the day
partitions the batch touches) and appends the rest to the same month/day layout as the batch
job.  Progress lives in the stream checkpoint and the store itself decides what is new, so a
replayed or restarted batch never writes a block-hour twice, and a late re-delivery of an
hour already stored changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockcast.operators import population as pop
from blockcast.session import path_exists


def _append_new_block_hours(store: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cur = pop.curated_block_hours(batch).withColumn(
            "month", F.date_format("time", "yyyyMM")).withColumn("day", F.date_format("time", "yyyyMMdd"))
        cached = cur.persist()
        days = [r[0] for r in cur.select("day").distinct().collect()]  # days of one micro-batch
        if days:
            if path_exists(spark, store):
                stored = (spark.read.parquet(store).filter(F.col("day").cast("string").isin(days))
                          .select("census_id", "time"))
                cur = cur.join(stored, ["census_id", "time"], "left_anti")
            # few files a day, however many tasks the micro-batch had
            cur.repartition("month", "day").write.mode("append").partitionBy("month", "day").parquet(store)
        cached.unpersist()
    return write_batch


def start_hourly_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        file_glob: str | None = None):
    """Start the stream from the landing folder ``source`` (only files matching
    ``file_glob`` when given) into ``store``."""
    opts = {"pathGlobFilter": file_glob} if file_glob else {}
    schema = spark.read.options(**opts).parquet(source).schema
    reader = spark.readStream.schema(schema).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(_append_new_block_hours(store)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_hourly_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Process everything available in ``source`` and return the curated store."""
    q = start_hourly_ingest(spark, source, store, checkpoint, max_files_per_trigger, file_glob=file_glob)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return spark.read.parquet(store).select(*pop.CURATED_COLUMNS)
