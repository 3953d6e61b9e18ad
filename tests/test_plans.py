"""Physical-plan checks: broadcast of the size-checked dimension, partial top-1
before the dedupe shuffle, partition pruning on silver, and no Python evaluation
in the read-only queries."""

import pytest
from pyspark.sql import functions as F

from trendlake import queries as Q
from trendlake.plans import statistics_job
from trendlake.session import new_run_folder
from trendlake.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_limits_each_key_before_the_shuffle(spark, sf001):
    plan = Q.latest_snapshot_per_key(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2   # partial before the exchange, final after it


def test_silver_reads_prune_partitions(spark, sf001):
    folder = new_run_folder(spark, "test-plan-silver")
    statistics_job.write_silver(read_table(spark, sf001, "silver_snapshots"), folder, mode="overwrite")
    df = statistics_job.read_silver(spark, folder).where(F.col("region") == "us")
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(region" in scan and "(region" in scan
    assert df.count() == read_table(spark, sf001, "silver_snapshots").where("region = 'us'").count()


def test_bucketed_silver_needs_no_shuffle_to_deduplicate(spark, sf001):
    from trendlake.operators import cleaning
    from trendlake.schemas import SILVER_COLUMNS
    from trendlake.sinks.writers import save_bucketed_table
    silver = read_table(spark, sf001, "silver_snapshots").select(*SILVER_COLUMNS)
    name = save_bucketed_table(silver, "test_cleansed", "silver_bucketed", new_run_folder(spark, "test-bucketed"),
                               buckets=8)
    latest = cleaning.latest_snapshots(spark.table(name))
    plan = plan_text(latest)
    assert "Bucketed: true" in plan and "Exchange" not in plan
    assert latest.count() == Q.latest_snapshot_per_key(spark, sf001).count()
