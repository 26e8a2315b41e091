"""Tables that grow by whole batches: what one load writes to several tables appears at once, or not at all.

Each load claims a number and writes under ``<table>/batch=<number>``. Readers see the batches that have a
commit marker, so rows of a load that stopped halfway never show, and the next load starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockcast.session import claim_file, list_dir

#: Every batch owns this many surrogate keys. The first batch's keys lie far above those that other systems give
#: out one by one, so the two never meet.
KEYS_A_BATCH, FIRST_RANGE = 1 << 32, 1 << 8


class BatchTables:
    """The tables in one folder. ``schemas`` holds their columns as DDL; those in ``monthly`` have a timestamp column,
    named there, by whose month they are partitioned."""

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, str], monthly: dict[str, str]):
        self.spark, self.folder, self.schemas, self.monthly = spark, folder, schemas, monthly

    def _marked(self, end: str) -> list[int]:
        names = list_dir(self.spark, f"{self.folder}/_batches")
        return [int(name.split(".")[0]) for name in names if name.endswith(end)]

    def begin(self, above: int = 0) -> int:
        """Claims the next batch number whose keys exceed ``above``. No two loads get the same one."""
        number = max(max(self._marked(".begun"), default=0), above // KEYS_A_BATCH - FIRST_RANGE) + 1
        while not claim_file(self.spark, f"{self.folder}/_batches/{number}.begun"):
            number += 1
        return number

    @staticmethod
    def keys_after(batch: int) -> int:
        """The number below the batch's first key."""
        return (FIRST_RANGE + batch) * KEYS_A_BATCH

    def append(self, batch: int, table: str, rows: DataFrame) -> DataFrame:
        """Writes rows of an open batch; returns them as stored."""
        path = f"{self.folder}/{table}/batch={batch}"
        if table in self.monthly:
            rows = rows.withColumn("month", F.date_format(self.monthly[table], "yyyyMM"))
            rows.write.partitionBy("month").parquet(path)
        else:
            rows.write.parquet(path)
        return self.spark.read.schema(self.schemas[table]).parquet(path)

    def commit(self, batch: int) -> None:
        claim_file(self.spark, f"{self.folder}/_batches/{batch}.done")

    def read(self, table: str, months: list[str] | None = None) -> DataFrame:
        """The table's rows of all committed batches, on request of some months (``yyyyMM``) only."""
        done = self._marked(".done")
        if not done or table not in list_dir(self.spark, self.folder):
            return self.spark.createDataFrame([], self.schemas[table])
        rows = self.spark.read.schema(f"{self.schemas[table]}, batch int, month string").parquet(f"{self.folder}/{table}")
        rows = rows.filter(F.col("batch").isin(done))
        if months is not None:
            rows = rows.filter(F.col("month").isin(months))
        return rows.drop("batch", "month")
