"""Population CSV deliveries stored as files (rather than as rows of an archive table).

Files are classified by encoding first: one ``binaryFile`` scan reads each file once and
``is_valid_utf8`` decides UTF-8 or EUC-KR (a UTF-8 file read as EUC-KR would be garbled
silently).  Each group is then read by Spark's CSV reader with an explicit schema, so
columns are taken by position, surplus trailing fields are dropped and ``*`` is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockcast.functions import bands
from blockcast.session import enable_legacy_charsets

#: Positional schema of a population CSV: date, hour, district, block, total, 14 male and
#: 14 female bands, named as the raw population table.
POPULATION_CSV_SCHEMA = T.StructType(
    [T.StructField("base_date", T.StringType()), T.StructField("time_slot", T.IntegerType()),
     T.StructField("adm_code", T.StringType()), T.StructField("block_code", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in bands.RAW_COUNT_COLUMNS])


def classify_encodings(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per file: path and ``UTF-8`` or ``EUC-KR``."""
    files = spark.read.format("binaryFile").load(paths)
    utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    return files.select("path", F.when(utf8, "UTF-8").otherwise("EUC-KR").alias("encoding"))


def read_population_csv(spark: SparkSession, paths: list[str], encoding: str) -> DataFrame:
    """CSV files of one encoding with the positional schema and the source file stem."""
    enable_legacy_charsets(spark)
    df = (spark.read.schema(POPULATION_CSV_SCHEMA).option("header", True).option("encoding", encoding)
          .option("nullValue", "*").option("mode", "PERMISSIVE").option("enforceSchema", True).csv(paths))
    name = F.col("_metadata.file_name")
    return df.select("*", F.regexp_replace(name, r"\.[^.]*$", "").alias("source_file"))


def read_mixed_encoding_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """All CSV files under ``paths`` in either encoding, as one DataFrame."""
    groups: dict[str, list[str]] = {}
    for row in classify_encodings(spark, paths).collect():  # one row per file, never per line
        groups.setdefault(row["encoding"], []).append(row["path"])
    frames = [read_population_csv(spark, files, enc) for enc, files in sorted(groups.items())]
    if not frames:
        return spark.createDataFrame([], POPULATION_CSV_SCHEMA.add("source_file", T.StringType()))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


#: Column names of prepared traffic panels: station, month and volume.
TRAFFIC_PANEL_COLUMNS = {"지점번호": "station_no", "날짜": "month", "교통량": "volume", "time_idx": "time_idx"}


def read_traffic_panel(spark: SparkSession, path: str) -> DataFrame:
    """A prepared traffic panel from UTF-8 CSV with a header line, typed and under English names.

    Columns may stand in any order, and others are ignored; a file that lacks one is refused."""
    lines = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    lines = lines.toDF(*(name.removeprefix("\ufeff") for name in lines.columns))
    if missing := [name for name in TRAFFIC_PANEL_COLUMNS if name not in lines.columns]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    kinds = {"station_no": "string", "month": "date", "volume": "double", "time_idx": "int"}
    return lines.select(*(F.col(name).cast(kinds[new]).alias(new) for name, new in TRAFFIC_PANEL_COLUMNS.items()))
