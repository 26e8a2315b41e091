"""Blocks grouped by the shape of their average day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockcast.operators import population as pop
from blockcast.session import dataset_store
from blockcast.sources.tables import POP_HOURLY_RAW, read_table

#: Independent starts, of which the tightest grouping is kept: a single one can end in a poor place.
STARTS = 8


def day_profiles(hours: DataFrame, series: str = "census_id", time: str = "time", value: str = "xpop_total") -> DataFrame:
    """Per series, the share of each hour of day in its average day. Series without any row at some hour, or
    without people, are left out."""
    means = hours.groupBy(series, F.hour(time).alias("hour")).agg(F.avg(value).alias("mean"))
    days = means.groupBy(series).agg(F.sort_array(F.collect_list(F.struct("hour", "mean"))).alias("day"), F.sum("mean").alias("whole"))
    return days.filter((F.size("day") == 24) & (F.col("whole") > 0)).select(
        series, F.transform("day", lambda h: h["mean"] / F.col("whole")).alias("profile"))


def group_profiles(profiles: DataFrame, groups: int) -> tuple[DataFrame, list[list[float]]]:
    """``profiles`` with the place of the group each belongs to, and the groups' mean profiles."""
    distinct = [r[0] for r in profiles.select("profile").distinct().limit(groups + 1).collect()]
    if len(distinct) <= groups:  # each profile is its own group
        centers = distinct
    else:
        rows = profiles.select(array_to_vector("profile").alias("features")).persist()
        fits = [KMeans(k=groups, maxIter=300, tol=0.0, seed=seed).fit(rows) for seed in range(STARTS)]
        centers = [c.tolist() for c in min(fits, key=lambda m: m.summary.trainingCost).clusterCenters()]
        rows.unpersist()
    away = [F.struct(F.aggregate(F.zip_with("profile", F.array(*map(F.lit, center)), lambda a, b: (a - b) * (a - b)),
                                 F.lit(0.0), lambda a, b: a + b, F.sqrt).alias("distance"), F.lit(i).alias("place"))
            for i, center in enumerate(centers)]
    near = F.array_min(F.array(*away)) if away else F.lit(None).cast("struct<distance: double, place: int>")
    return profiles.withColumn("near", near).select("*", "near.place", "near.distance").drop("near"), centers


def block_profile_groups(spark: SparkSession, data_dir: str, groups: int = 3) -> DataFrame:
    """Every block's average day and the group of similar blocks it belongs to, the largest group first; the groups'
    mean profiles and sizes are stored."""
    hours = pop.curated_block_hours(read_table(spark, data_dir, POP_HOURLY_RAW)).select("census_id", "time", "xpop_total")
    placed, centers = group_profiles(day_profiles(hours).checkpoint(), groups)
    placed = placed.checkpoint()
    sizes = sorted(((-r["count"], r["place"]) for r in placed.groupBy("place").count().collect()))
    ranked = [(place, number, -size, centers[place]) for number, (size, place) in enumerate(sizes, 1)]
    table = spark.createDataFrame(ranked, "place int, group_no int, blocks bigint, mean_profile array<double>")
    table.drop("place").write.mode("overwrite").parquet(dataset_store(spark, data_dir, "reports", "profile_groups"))
    return placed.join(F.broadcast(table), "place").select("census_id", "profile", "group_no", "distance")
