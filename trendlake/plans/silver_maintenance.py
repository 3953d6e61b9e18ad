"""Upkeep of the silver table: superseded and expired rows go, small files are merged."""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.cleaning import latest_snapshots, latest_snapshots_sql
from trendlake.schemas import SILVER_COLUMNS, SNAPSHOT_KEY
from trendlake.sinks.catalog import empty_partitions, partition_columns, point_partitions

ROWS_PER_FILE = 500_000


def clean_up_table(spark: SparkSession, name: str, folder: str, now: dt.datetime, keep_days: int = 180,
                   rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Remove superseded and expired rows from the silver table ``name`` and merge its small files.

    A row is superseded if a later version of its snapshot exists, and expired if
    it was processed over ``keep_days`` times 24 hours before ``now``. Only
    partitions with such rows, or with several files of less than a quarter of
    ``rows_per_file``, are written anew, under ``folder``. The catalog then
    switches each of them in one step, so readers by name find a partition as it
    was before or after. The replaced files stay for queries that still read them.

    The table must be partitioned by region, or by region and trending day.
    Returns, for each region, the rows before, removed and left, and the sum of their views.
    """
    columns = partition_columns(spark, name)
    if "region" not in columns or not set(columns) <= set(SNAPSHOT_KEY):
        raise ValueError(f"{name} must be partitioned by region, or by region and trending day")
    oldest = now - dt.timedelta(days=keep_days)
    found = _partition_counts(spark.table(name), columns, oldest, rows_per_file).collect()
    changed = [p for p in found if p["superseded"] + p["expired"] > 0 or p["small_files"] > 1]
    if changed:
        cleaned = f"{folder.rstrip('/')}/clean-up-{uuid.uuid4().hex[:12]}"
        files = [(p["partition"], math.ceil(_rows_left(p) / rows_per_file)) for p in changed]
        _write_cleaned(spark.table(name), columns, oldest, files, cleaned)
        point_partitions(spark, name, cleaned)
        empty_partitions(spark, name, [tuple(p[c] for c in columns) for p in changed if not _rows_left(p)], f"{cleaned}-empty")
    return _report(spark, name, found)


def _rows_left(partition) -> int:
    return partition["rows_before"] - partition["superseded"] - partition["expired"]


def _partition_text(columns):
    """A partition's values as one text, nulls included; scans skip partitions by it."""
    return F.to_json(F.struct(*columns))


def _partition_counts(table: DataFrame, columns: list[str], oldest: dt.datetime, rows_per_file: int) -> DataFrame:
    """Rows, removable rows and small files of each partition, from the key columns alone.

    Of each key one row stays, the one processed last, so counts and the latest time tell what goes.
    """
    keys = table.groupBy(*SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("versions"), F.max("_processed_at").alias("latest"))
    rows = keys.groupBy(*columns).agg(F.sum("versions").alias("rows_before"), F.sum(F.col("versions") - 1).alias("superseded"),
                                      F.count_if(F.col("latest") < F.lit(oldest)).alias("expired"))
    files = table.groupBy(_partition_text(columns).alias("partition"), F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    small = files.groupBy("partition").agg(F.count_if(F.col("rows") < rows_per_file / 4).alias("small_files"))
    return rows.withColumn("partition", _partition_text(columns)).join(small, "partition")


def _write_cleaned(table: DataFrame, columns: list[str], oldest: dt.datetime, files: list[tuple], folder: str) -> None:
    """Write the rows that stay of the given partitions, each in the given number of files.

    ``files`` has one entry for each partition to write, which the driver lists anyway.
    """
    chosen = table.where(_partition_text(columns).isin([partition for partition, _ in files]))
    kept = latest_snapshots(chosen).where(F.coalesce(F.col("_processed_at") >= F.lit(oldest), F.lit(True)))
    sizes = F.broadcast(table.sparkSession.createDataFrame(files, "partition string, files long"))
    placed = kept.withColumn("partition", _partition_text(columns)).join(sizes, "partition")
    placed = placed.repartition(*columns, F.pmod(F.xxhash64("video_id"), "files"))
    placed.select(*SILVER_COLUMNS).write.partitionBy(*columns).parquet(folder)


def _report(spark: SparkSession, name: str, found: list) -> DataFrame:
    counts = spark.createDataFrame([(p["region"], p["rows_before"], p["superseded"], p["expired"], _rows_left(p)) for p in found],
                                   "region string, rows_before long, superseded long, expired long, rows_after long")
    regions = counts.groupBy("region").agg(*[F.sum(c).alias(c) for c in counts.columns[1:]])
    views = spark.table(name).groupBy(F.col("region").alias("_region")).agg(F.sum("views").alias("views_after"))
    return (regions.join(views, F.col("region").eqNullSafe(F.col("_region")), "left")
            .select(*counts.columns, F.coalesce("views_after", F.lit(0)).alias("views_after")))


# The same report stated in SQL (DuckDB dialect) over silver_snapshots.
def clean_up_report_sql(now: dt.datetime, keep_days: int = 180) -> str:
    """Rows before and after the clean-up of each region."""
    oldest = (now - dt.timedelta(days=keep_days)).isoformat()
    return f"""
WITH latest AS ({latest_snapshots_sql()}),
judged AS (SELECT region, views, coalesce(_processed_at < TIMESTAMPTZ '{oldest}', false) AS expired FROM latest),
stored AS (SELECT region, count(*) AS rows_before FROM silver_snapshots GROUP BY region),
left_over AS (
  SELECT region, count(*) AS keys, count(*) FILTER (expired) AS expired,
         coalesce(sum(views) FILTER (NOT expired), 0)::BIGINT AS views_after
  FROM judged GROUP BY region)
SELECT s.region, rows_before, rows_before - keys AS superseded, expired, keys - expired AS rows_after, views_after
FROM stored s JOIN left_over l ON s.region IS NOT DISTINCT FROM l.region
"""
