"""Silver-to-gold publishing: gated full rebuilds and incremental refreshes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import gold
from trendlake.operators.categories import with_category_names
from trendlake.operators.cleaning import latest_snapshots
from trendlake.operators.quality import DEFAULT_MAX_VIEWS, run_quality_suite
from trendlake.plans.gold_releases import publish_release, release_rows
from trendlake.plans.statistics_job import in_partitions
from trendlake.sinks.writers import write_partitioned

log = logging.getLogger(__name__)

GOLD_DATABASE = "aggregated"
DAY = ["region", "trending_date_parsed"]
REPORT = "table_name string, published boolean, rows_written bigint, total_views bigint"


def build_gold(snapshots: DataFrame, dimension: DataFrame, run_ts) -> dict:
    """The three gold tables from the latest silver snapshots, sharing one run time."""
    named = with_category_names(snapshots, dimension)
    return {
        "trending_analytics": gold.trending_daily_summary(snapshots, run_ts),
        "channel_analytics": gold.channel_rankings(named, run_ts),
        "category_analytics": gold.category_view_share(named, run_ts),
    }


def publish_gold(spark: SparkSession, tables: dict, gold_root: str, run_ts, database: str = GOLD_DATABASE) -> DataFrame:
    """Publish the gold tables together as a new release, which their names then give.

    A failed write leaves readers with the release before. Returns one row per table."""
    release, rows = publish_release(spark, tables, gold_root, database), []
    for name in tables:
        written = release_rows(spark, database, name, release).agg(F.count(F.lit(1)), F.sum("total_views")).first()
        rows.append((name, True, *written))
    return spark.createDataFrame(rows, REPORT) \
        .withColumn("aggregated_at", F.lit(run_ts).cast("timestamp"))


def gated_publish(spark: SparkSession, silver_loader, snapshots: DataFrame, dimension: DataFrame,
                  gold_root: str, run_ts, gate_limits: dict | None = None,
                  database: str = GOLD_DATABASE):
    """Run the quality gate on silver; publish gold only when it passes.

    A failed gate writes nothing and reports every table as not published;
    silver is never rolled back. Returns (publish report, gate summary).
    """
    _, summary = run_quality_suite(spark, {"clean_statistics": silver_loader}, **(gate_limits or {}))
    if not summary["quality_passed"]:
        log.warning("quality gate failed; gold left untouched")
        report = spark.createDataFrame(
            [(name, False, 0, None) for name in ("trending_analytics", "channel_analytics", "category_analytics")],
            REPORT).withColumn(
            "aggregated_at", F.lit(None).cast("timestamp"))
        return report, summary
    tables = build_gold(snapshots, dimension, run_ts)
    return publish_gold(spark, tables, gold_root, run_ts, database), summary


def repair_and_publish(spark: SparkSession, silver: DataFrame, dimension: DataFrame, quarantine_path: str,
                       gold_root: str, run_ts, max_views: int = DEFAULT_MAX_VIEWS, gate_limits: dict | None = None,
                       database: str = GOLD_DATABASE) -> DataFrame:
    """Set rows with impossible view counts aside, then check the rest and publish gold from it.

    An earlier sound version of a quarantined snapshot counts again. One row per
    gold table: whether it was published, its rows and total views, and how
    many rows were quarantined.
    """
    bad = F.coalesce((F.col("views") < 0) | (F.col("views") > max_views), F.lit(False))
    silver.where(bad).write.mode("errorifexists").parquet(quarantine_path)
    sound = silver.where(~bad)
    report, _ = gated_publish(spark, lambda: sound, latest_snapshots(sound), dimension, gold_root, run_ts,
                              {"max_views": max_views, **(gate_limits or {})}, database)
    return report.withColumn("quarantined_rows", F.lit(spark.read.parquet(quarantine_path).count()).cast("bigint"))


def refresh_category_share(spark: SparkSession, gold_path: str, silver: DataFrame, dimension: DataFrame,
                           touched: list[tuple], run_ts) -> None:
    """Recompute the category share table only for the region-days in ``touched``.

    ``silver`` is the merged silver table with one row per key; only its touched
    partitions are read. The
    table is partitioned by region and day; recomputed days replace their
    partitions (dynamic overwrite), and every other day keeps its rows and
    original run time.
    """
    named = with_category_names(in_partitions(silver, touched), dimension)
    write_partitioned(gold.category_view_share(named, run_ts), gold_path, DAY, replace_partitions=True)
