"""Cleaning and deduplication of conformed snapshots into silver rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import ratio_or_zero
from trendlake.schemas import COUNTERS, SILVER_COLUMNS, SNAPSHOT_KEY

DEFAULT_REGIONS = ("us", "gb", "ca", "in")
DEFAULT_JOB_NAME = "bronze-to-silver-statistics"


def as_timestamp(value) -> Column:
    """A run time (datetime, ISO text or None for now) as a timestamp literal."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def clean_snapshots(conformed: DataFrame, regions=DEFAULT_REGIONS, run_ts=None,
                    job_name: str = DEFAULT_JOB_NAME) -> DataFrame:
    """Keep rows of the listed regions with a video id, zero-fill counters and
    derive the two ratios (exact, half up, 4 places; 0.0 without views).

    The region filter is a plain ``isin`` on the normalised column, so on a
    partitioned table Catalyst still prunes partitions.
    """
    regions = [r.strip().lower() for r in regions]
    kept = conformed.where(F.col("region").isin(regions) & F.col("video_id").isNotNull())
    filled = kept.fillna(0, subset=COUNTERS)
    engaged = F.col("likes") + F.col("dislikes") + F.col("comment_count")
    return filled.withColumns({
        "like_ratio": ratio_or_zero(F.col("likes"), "views"),
        "engagement_rate": ratio_or_zero(engaged, "views"),
        "_processed_at": as_timestamp(run_ts),
        "_job_name": F.lit(job_name),
    })


def latest_per_key(rows: DataFrame, key=SNAPSHOT_KEY, recency: str = "_processed_at",
                   tie_columns=None) -> DataFrame:
    """Keep one row per key: the latest ``recency``, remaining ties going to the
    greatest row comparing ``tie_columns`` in order, nulls lowest.

    A null key part is a key value like any other. Planned as a shuffle on the
    key with a partial top-1 (``WindowGroupLimit``) before the exchange, so
    repeated versions are reduced map-side.
    """
    if tie_columns is None:
        tie_columns = [c for c in rows.columns if c != recency]
    order = [F.col(recency).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_columns]
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def statistics_silver_rows(conformed: DataFrame, regions=DEFAULT_REGIONS, run_ts=None,
                           job_name: str = DEFAULT_JOB_NAME) -> DataFrame:
    """Clean conformed rows and keep the latest version of each snapshot key."""
    cleaned = clean_snapshots(conformed, regions, run_ts, job_name)
    tie = [c for c in SILVER_COLUMNS if c not in ("_processed_at", "_job_name")]
    latest = latest_per_key(cleaned, SNAPSHOT_KEY, "recency_ts", tie)
    return latest.select(*SILVER_COLUMNS)


def latest_snapshots(silver: DataFrame) -> DataFrame:
    """Silver reduced to the latest version of each (video, region, date)."""
    return latest_per_key(silver.select(*SILVER_COLUMNS), SNAPSHOT_KEY, "_processed_at")


def dated(silver_latest: DataFrame) -> DataFrame:
    """Only snapshots with a parsed trending date."""
    return silver_latest.where(F.col("trending_date_parsed").isNotNull())


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# The same results stated in SQL over the tables registered as views; tests compare them.

def _desc_nulls_last(cols) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def latest_snapshots_sql(source: str = "silver_snapshots") -> str:
    """S: a silver source reduced to the latest version per (video_id, region, trending_date_parsed)."""
    return f"""
SELECT * EXCLUDE (_v) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY video_id, region, trending_date_parsed
    ORDER BY _processed_at DESC NULLS LAST,
             {_desc_nulls_last([c for c in SILVER_COLUMNS if c != "_processed_at"])}) AS _v
  FROM {source}) WHERE _v = 1
"""


LATEST_SNAPSHOTS_SQL = latest_snapshots_sql()
