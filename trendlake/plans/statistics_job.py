"""Raw-to-silver statistics jobs: the full load, merges, replay-safe batches and backfills."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import utc_date, utc_midnight
from trendlake.operators.cleaning import (DEFAULT_JOB_NAME, DEFAULT_REGIONS, clean_snapshots,
                                          latest_per_key)
from trendlake.operators.conform import conform_all
from trendlake.operators.quality import warning_profile
from trendlake.schemas import SILVER_COLUMNS, SILVER_PARTITIONS, SILVER_SCHEMA, SNAPSHOT_KEY
from trendlake.sinks.writers import register_table, write_partitioned

log = logging.getLogger(__name__)

RECENCY = "_recency_ts"
BATCH = "_batch"


def silver_rows_with_recency(conformed: DataFrame, regions=DEFAULT_REGIONS, run_ts=None,
                             job_name: str = DEFAULT_JOB_NAME, extra_key=()) -> DataFrame:
    """Cleaned, deduplicated silver rows that keep their recency as ``_recency_ts``.

    Keeping the recency lets later batches and merges pick the latest version
    across runs. ``extra_key`` adds key columns (such as a batch id).
    """
    cleaned = clean_snapshots(conformed, regions, run_ts, job_name).withColumnRenamed("recency_ts", RECENCY)
    tie = [c for c in SILVER_COLUMNS if c not in ("_processed_at", "_job_name")]
    latest = latest_per_key(cleaned, SNAPSHOT_KEY + list(extra_key), RECENCY, tie)
    return latest.select(*SILVER_COLUMNS, RECENCY, *extra_key)


def latest_across_batches(stored: DataFrame) -> DataFrame:
    """Silver as readers see it: one row per key, latest recency across all
    batches, ties to the greatest row; helper columns dropped."""
    tie = [c for c in SILVER_COLUMNS if c not in ("_processed_at", "_job_name")]
    return latest_per_key(stored, SNAPSHOT_KEY, RECENCY, tie).select(*SILVER_COLUMNS)


def run_statistics_to_silver(spark: SparkSession, csv_lines: DataFrame | None, documents: DataFrame | None,
                             silver_path: str, regions=DEFAULT_REGIONS, run_ts=None,
                             job_name: str = DEFAULT_JOB_NAME, database: str | None = "cleansed",
                             table: str = "clean_statistics") -> dict:
    """Conform, clean and deduplicate both feeds and append them to the silver table.

    Row accounting and the warning profile are observed during the write
    itself (no extra scans). An empty input writes nothing. The table is
    registered with its partitions when ``database`` is given. Returns the
    counts and warnings.
    """
    return load_conformed(spark, conform_all(csv_lines, documents), silver_path, regions, run_ts, job_name, database, table)


def load_conformed(spark: SparkSession, conformed: DataFrame, silver_path: str, regions=DEFAULT_REGIONS, run_ts=None,
                   job_name: str = DEFAULT_JOB_NAME, database: str | None = "cleansed", table: str = "clean_statistics") -> dict:
    """``run_statistics_to_silver`` for rows that are conformed already."""
    regions = [r.strip().lower() for r in regions]
    in_scope = F.col("region").isin(regions)
    read_obs = Observation("silver_read")
    counted = conformed.observe(
        read_obs, F.count(F.lit(1)).alias("read"), F.count_if(in_scope).alias("region_kept"),
        F.count_if(in_scope & F.col("video_id").isNotNull()).alias("key_kept"))
    silver = silver_rows_with_recency(counted, regions, run_ts, job_name).select(*SILVER_COLUMNS)
    written_obs = Observation("silver_written")
    profile = warning_profile(silver).columns
    observed = silver.observe(written_obs, F.count(F.lit(1)).alias("written"), *[
        F.count_if(F.col(c.replace("null_", "")).isNull()).alias(c) for c in profile if c.startswith("null_")],
        F.count_if(F.col("views") < 0).alias("negative_views"))
    if conformed.where(in_scope & F.col("video_id").isNotNull()).isEmpty():
        log.info("statistics_to_silver: no row to keep, nothing written")
        kept = conformed.agg(F.count(F.lit(1)).alias("read"), F.count_if(in_scope).alias("region_kept")).first()
        return {**kept.asDict(), "key_kept": 0, "deduplicated": 0, "written": 0, "path": None}
    write_partitioned(observed, silver_path, SILVER_PARTITIONS, mode="append")
    counts = dict(read_obs.get)
    out = dict(written_obs.get)
    counts["deduplicated"] = out["written"]
    counts["written"] = out.pop("written")
    warnings = {k: v for k, v in out.items()}
    if any(warnings.values()):
        log.warning("silver warnings (not blocking): %s", json.dumps(warnings))
    if database:
        counts["table"] = register_table(spark, database, table, silver_path)
    counts["warnings"] = warnings
    counts["path"] = silver_path
    return counts


def accounting_rows(spark: SparkSession, counts: dict) -> DataFrame:
    """The per-stage row accounting of one run as a small DataFrame."""
    stages = ["read", "region_kept", "key_kept", "deduplicated", "written"]
    rows, prev = [], None
    for s in stages:
        n = int(counts.get(s, 0))
        rows.append((s, n, 0 if prev is None else prev - n))
        prev = n
    return spark.createDataFrame(rows, "stage string, rows bigint, removed bigint")


def merge_latest(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union of existing and new silver rows, one per key: the largest
    ``_processed_at``, ties to the greatest row."""
    both = existing.select(*SILVER_COLUMNS).unionByName(new_rows.select(*SILVER_COLUMNS))
    return latest_per_key(both, SNAPSHOT_KEY, "_processed_at")


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The silver table at ``silver_path`` with its declared column types
    (partition values never change type), in table column order."""
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_path).select(*SILVER_COLUMNS)


def write_silver(df: DataFrame, silver_path: str, mode: str = "append", replace_partitions: bool = False) -> None:
    """Write silver rows partitioned by region and trending day."""
    write_partitioned(df.select(*SILVER_COLUMNS), silver_path, SILVER_PARTITIONS, mode=mode,
                      replace_partitions=replace_partitions)


def touched_partitions(new_rows: DataFrame) -> list[tuple]:
    """The (region, trending day) pairs of the rows: one entry per folder, which is what the driver lists anyway."""
    return [tuple(r) for r in new_rows.select(*SILVER_PARTITIONS).distinct().collect()]


def in_same_partitions(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The rows of a table stored by region and trending day whose partition has new rows."""
    return in_partitions(table, touched_partitions(new_rows))


def in_partitions(table: DataFrame, touched: list[tuple]) -> DataFrame:
    """The rows of a table in the given (region, trending day) partitions; the scan skips all others."""
    region, day = SILVER_PARTITIONS
    days = {}
    for name, found in touched:
        days.setdefault(name, []).append(found)
    touched = F.lit(False)
    for name, found in days.items():
        dated = [d for d in found if d is not None]
        in_days = (F.col(day).isin(dated) if dated else F.lit(False)) | (F.col(day).isNull() if None in found else F.lit(False))
        touched = touched | (F.col(region).eqNullSafe(F.lit(name)) & in_days)
    return table.where(touched)


def end_of_day(day_col) -> F.Column:
    """The instant a UTC day ends (the next midnight)."""
    return utc_midnight(F.date_add(day_col, 1))


def write_batches(csv_lines: DataFrame, silver_path: str, regions=DEFAULT_REGIONS,
                  job_name: str = DEFAULT_JOB_NAME) -> None:
    """Write batches of raw lines to silver, partitioned by region and batch.

    A line's batch is its UTC landing date; each batch is cleaned and
    deduplicated on its own, with the end of that day as run time. A batch
    written again replaces its own partitions (dynamic overwrite), so a
    replay after a failure leaves no duplicates. All batches given to one
    call are written by one job.
    """
    conformed = conform_all(csv_lines, None).withColumn(BATCH, utc_date("recency_ts"))
    rows = clean_snapshots(conformed, regions, None, job_name).withColumn(
        "_processed_at", end_of_day(F.col(BATCH))).withColumnRenamed("recency_ts", RECENCY)
    tie = [c for c in SILVER_COLUMNS if c not in ("_processed_at", "_job_name")]
    latest = latest_per_key(rows, SNAPSHOT_KEY + [BATCH], RECENCY, tie)
    write_partitioned(latest.select(*SILVER_COLUMNS, RECENCY, BATCH), silver_path, ["region", BATCH],
                      replace_partitions=True)


def stage_daily_batches(csv_lines: DataFrame, path: str, regions=DEFAULT_REGIONS,
                        job_name: str = DEFAULT_JOB_NAME) -> None:
    """Clean and deduplicate every landing day's lines in one pass.

    Each day is cleaned on its own, with the end of that day as run time,
    and written under ``_batch=<day>``, so later steps read one day's
    partition instead of rescanning the raw lines.
    """
    conformed = conform_all(csv_lines, None).withColumn(BATCH, utc_date("recency_ts"))
    rows = clean_snapshots(conformed, regions, None, job_name).withColumn(
        "_processed_at", end_of_day(F.col(BATCH))).withColumnRenamed("recency_ts", RECENCY)
    tie = [c for c in SILVER_COLUMNS if c not in ("_processed_at", "_job_name")]
    latest = latest_per_key(rows, SNAPSHOT_KEY + [BATCH], RECENCY, tie)
    write_partitioned(latest.select(*SILVER_COLUMNS, BATCH), path, [BATCH], mode="overwrite")
