"""Category documents to the silver category table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions import region_from_path
from trendlake.operators.categories import field_warnings, file_load_report, flatten_category_items, has_items
from trendlake.schemas import CATEGORY_SILVER_COLUMNS
from trendlake.sinks.writers import register_table, write_partitioned

log = logging.getLogger(__name__)


def latest_versions(docs: DataFrame) -> DataFrame:
    """The latest version (by modified_at) of each file path."""
    w = Window.partitionBy("path").orderBy(F.col("modified_at").desc())
    return docs.withColumn("_v", F.row_number().over(w)).where("_v = 1").drop("_v")


def newest_file_per_region(docs: DataFrame) -> DataFrame:
    """Of the valid files, the newest per path-derived region (date, then
    modified_at, then path); that file's rows replace the region whole."""
    w = Window.partitionBy("_path_region").orderBy(
        F.col("date").desc(), F.col("modified_at").desc(), F.col("path").desc())
    valid = docs.where(has_items()).withColumn("_path_region", region_from_path("path"))
    return valid.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "_path_region")


def warn_of_missing_fields(docs: DataFrame) -> DataFrame:
    """Log one warning for each file with items that lack an id or a title; such files load all the same."""
    found = field_warnings(docs)
    for r in found.toLocalIterator():
        log.warning("category file %s: %d of %d items lack an id, %d a title", r["path"], r["without_id"], r["items"], r["without_title"])
    return found


def category_rows_for_date(docs: DataFrame, date: str, run_ts=None):
    """Silver category rows and the per-file load report for one date.

    Raises when the date is missing or has no file, and when every file
    failed; single bad files are reported and skipped.
    """
    if not date:
        raise ValueError("a date (yyyy-MM-dd) is required")
    day = latest_versions(docs.where(F.col("date") == F.lit(date)))
    report = file_load_report(day)
    summary = report.agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("status") == "ok").alias("ok")).first()
    if summary["files"] == 0:
        raise FileNotFoundError(f"no category files for date {date}")
    if summary["ok"] == 0:
        raise RuntimeError(f"every category file of {date} failed to load")
    for bad in report.where(F.col("status") != "ok").select("path", "error").collect():
        log.warning("category file %s: %s", bad["path"], bad["error"])
    warn_of_missing_fields(day)
    rows = flatten_category_items(newest_file_per_region(day), run_ts)
    return rows.select(*CATEGORY_SILVER_COLUMNS), report


def write_category_partitions(spark: SparkSession, rows: DataFrame, path: str, database: str | None = "cleansed",
                              table: str = "clean_reference_data") -> DataFrame:
    """Replace the region partitions present in ``rows``, keep the others, and
    read the table back with merged schemas (new columns read as null in old
    partitions)."""
    write_partitioned(rows, path, ["region"], replace_partitions=True)
    if database:
        register_table(spark, database, table, path)
    return spark.read.option("mergeSchema", "true").parquet(path)
