"""Dimension reads and fact writes over JDBC, for stars kept in a relational database.

Connection options (URL, user, password, driver) come from the caller; nothing is
hard-coded.  Writes are batched and run from the executors, one connection per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_dimension(spark: SparkSession, url: str, table: str = "pop_info",
                   options: dict[str, str] | None = None) -> DataFrame:
    """The dimension table (pop_id, adm_id, census_id) from a database."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**(options or {})).load().select("pop_id", "adm_id", "census_id"))


def append_rows(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
                batch_size: int = 10000) -> None:
    """Append rows with batched inserts (idempotence comes from appending only new keys)."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**(options or {})).mode("append").save())
