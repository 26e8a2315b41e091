"""Input tables, one Parquet dataset per name under a data folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from blockcast.session import checkpoint_dir, store_root

POP_HOURLY_RAW = "pop_hourly_raw"
BLOCK_REGISTRY = "block_registry"
LISTING_PAGES = "listing_pages"
POP_ARCHIVES = "pop_archives"
METER_SHEETS = "meter_sheets"
METER_EXPORTS = "meter_exports"
TRAFFIC_WIDE = "traffic_wide"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def by_series(df: DataFrame, series: str = "series_id", order: str = "hours_from_start") -> DataFrame:
    """``df`` as stored in buckets of whole series, for panels that several steps reuse.

    Windows, aggregates and joins by series then need no shuffle, and a filter on one series reads one bucket. The
    files lie with the checkpoints, in the shared folder that ``spark.checkpoint.dir`` names, and are kept or cleaned
    with them."""
    spark = df.sparkSession
    name = f"by_series_{uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, series).write.bucketBy(buckets, series).sortBy(order)
     .option("path", f"{checkpoint_dir(spark) or store_root(spark)}/{name}").saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # leaves the files, which only ``stored`` needs
    return stored
