"""Channel leaderboards kept current from saved totals instead of from all history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.plans.statistics_job import in_partitions
from trendlake.schemas import SILVER_PARTITIONS
from trendlake.sinks.catalog import partition_values, point_partitions

REGION, DAY = SILVER_PARTITIONS
TOTALS = f"channel_title string, cumulative_views bigint, day_views bigint, day_rows bigint, {REGION} string, {DAY} date"


def create_totals_table(spark: SparkSession, name: str, folder: str) -> str:
    """An empty table of every channel's total after each day of its region, stored by region and day."""
    database = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    location = folder.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({TOTALS}) USING parquet PARTITIONED BY ({REGION}, {DAY}) LOCATION '{location}/empty'")
    return name


def add_days(spark: SparkSession, name: str, folder: str, snapshots: DataFrame) -> list[tuple]:
    """Take in all snapshots of some days, new or corrected; returns the (region, day) partitions rewritten.

    The totals start from those saved for the last day before the first one given,
    so earlier history isn't read. A day taken in again replaces what it added
    before. After a corrected day the later days' totals are carried forward from
    their saved daily views. All channels are saved, those without views that day too.
    """
    given = (snapshots.groupBy(REGION, DAY, "channel_title").agg(F.sum("views").alias("day_views"), F.count(F.lit(1)).alias("day_rows")))
    staged = f"{folder}/days-{uuid.uuid4().hex[:12]}"
    given.write.parquet(staged)
    given = spark.read.schema(given.schema).parquet(staged)
    days = {}
    for region, day in given.select(REGION, DAY).distinct().collect():   # one entry for each partition
        days.setdefault(region, set()).add(day)
    if not days:
        return []
    table, known = spark.table(name), {}
    for region, day in partition_values(spark, name, SILVER_PARTITIONS).select(REGION, F.col(DAY).cast("date")).collect():
        known.setdefault(region, set()).add(day)
    starts, later, covered = [], [], []
    for region, found in days.items():
        old, first = known.get(region, set()), min(found)
        starts += [(region, max(d for d in old if d < first))] if any(d < first for d in old) else []
        later += [(region, d) for d in old if d > first and d not in found]
        covered.append((region, sorted(found | {d for d in old if d > first})))
    columns = [REGION, "channel_title", DAY]
    steps = given.select(*columns, F.col("day_views").alias("views"), "day_views", "day_rows")
    if later:
        steps = steps.unionByName(in_partitions(table, later).where("day_rows > 0").select(*columns, F.col("day_views").alias("views"), "day_views", "day_rows"))
    if starts:
        steps = steps.unionByName(in_partitions(table, starts).select(*columns, F.col("cumulative_views").alias("views"), "day_views", "day_rows"))
    channel = Window.partitionBy(REGION, "channel_title").orderBy(DAY)
    spans = steps.select(*columns, F.lead(DAY).over(channel).alias("_until"), "day_views", "day_rows",
                         F.sum("views").over(channel.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_views"))
    dates = spark.createDataFrame(covered, f"{REGION} string, _dates array<date>")
    own = F.col("_date") == F.col(DAY)
    totals = (spans.join(dates, REGION)
              .withColumn("_date", F.explode(F.filter("_dates", lambda d: (d >= F.col(DAY)) & (F.col("_until").isNull() | (d < F.col("_until"))))))
              .select("channel_title", "cumulative_views", F.when(own, F.col("day_views")).otherwise(0).alias("day_views"),
                      F.when(own, F.col("day_rows")).otherwise(0).alias("day_rows"), REGION, F.col("_date").alias(DAY)))
    written = f"{folder}/totals-{uuid.uuid4().hex[:12]}"
    totals.hint("rebalance", REGION, DAY).write.partitionBy(REGION, DAY).parquet(written)
    return point_partitions(spark, name, written)


def leaderboard(spark: SparkSession, name: str, k: int = 10) -> DataFrame:
    """The k channels with most views so far, for each region and day."""
    order = Window.partitionBy(REGION, DAY).orderBy(F.col("cumulative_views").desc(), F.col("channel_title").asc_nulls_last())
    ranked = spark.table(name).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(REGION, F.col(DAY).alias("as_of_date"), "rank", "channel_title", "cumulative_views", "day_views")
