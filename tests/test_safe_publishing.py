"""Merges, the quality suite and gold publishing leave readers with whole tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle_compare import normalise
from trendlake import queries as Q
from trendlake.plans import gold_job, statistics_job
from trendlake.session import new_run_folder
from trendlake.sources.tables import read_table


def bag(df):
    return Counter(tuple(normalise(v) for v in r) for r in df.collect())


def test_gold_is_published_whole_or_not_at_all(spark, sf001):
    report = {r.table_name: r for r in Q.silver_repair_publish(spark, sf001).collect()}
    assert all(r.published and r.rows_written > 0 and r.quarantined_rows > 0 for r in report.values())
    assert len({r.total_views for r in report.values()}) == 1
    sound = read_table(spark, sf001, "silver_snapshots").where("views >= 0 and views <= 50000000000")
    from trendlake.operators.cleaning import latest_snapshots
    tables = gold_job.build_gold(latest_snapshots(sound), Q.dimension(spark, sf001), Q.RUN_TS)
    published = {name: bag(spark.table(f"aggregated.{name}").select(df.columns)) for name, df in tables.items()}
    assert published == {name: bag(df) for name, df in tables.items()}

    broken = dict(tables, category_analytics=tables["category_analytics"].withColumn("total_views", F.raise_error(F.lit("write fails")).cast("long")))
    with pytest.raises(Exception, match="write fails"):
        gold_job.publish_gold(spark, broken, new_run_folder(spark, "gold-again"), Q.RUN_TS)
    assert {name: bag(spark.table(f"aggregated.{name}").select(df.columns)) for name, df in tables.items()} == published


def test_the_daily_run_reports_every_step(spark, sf001):
    steps = {r[0]: r for r in Q.daily_run_end_to_end(spark, sf001).collect()}
    assert {"ingest", "land_raw", "silver_statistics", "silver_categories", "quality_gate", "publish_gold", "notify"} == set(steps)


def test_run_that_keeps_nothing_still_counts_what_it_read(spark, sf001):
    lines = read_table(spark, sf001, "trend_csv_rows").withColumn("region", F.lit("xx"))
    counts = statistics_job.run_statistics_to_silver(spark, lines, None, new_run_folder(spark, "none"), database=None)
    assert counts["read"] == lines.count() and counts["written"] == 0
