"""Clean-up of the silver table: what goes, what is rewritten and what readers find."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle_compare import normalise
from trendlake.operators.cleaning import latest_snapshots
from trendlake.plans.silver_maintenance import clean_up_table
from trendlake.schemas import SILVER_SCHEMA
from trendlake.session import new_run_folder
from trendlake.sinks.writers import register_table

NOW = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)


def rows(spark, *made):
    """Silver rows made up for the test: (region, video, day, days since the run, views)."""
    df = spark.createDataFrame(made, "region string, video_id string, trending_date_parsed string, age int, views long")
    df = (df.withColumn("trending_date_parsed", F.to_date("trending_date_parsed"))
          .withColumn("_processed_at", F.lit(NOW) - F.make_dt_interval("age")).drop("age"))
    return df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields])


def bag(df):
    return Counter(tuple(normalise(v) for v in r) for r in df.collect())


@pytest.fixture(params=[["region"], ["region", "trending_date_parsed"]], ids=len)
def table(spark, request):
    folder = new_run_folder(spark, "test-upkeep")
    runs = [
        rows(spark, ("us", "a", "2024-01-01", 9, 1), ("us", "a", "2024-01-01", 9, 1), ("us", "b", None, 10, 5), ("gb", "a", "2024-01-01", 11, 3),
             ("old", "x", "2024-01-01", 99, 7), (None, "n", "2024-01-01", 10, None), ("tidy", "t", "2024-01-01", 10, 4)),
        rows(spark, ("us", "a", "2024-01-01", 8, 2), ("us", "c", "2024-01-02", 11, 6), ("gb", "b", "2024-01-01", None, 4)),
    ]
    for run in runs:
        run.coalesce(1).write.mode("append").partitionBy(*request.param).parquet(f"{folder}/runs")
    return register_table(spark, "test_cleansed", f"upkeep_{folder[-12:]}", f"{folder}/runs"), folder


def test_superseded_and_expired_rows_go(spark, table):
    name, folder = table
    kept = bag(latest_snapshots(spark.table(name)).where("_processed_at IS NULL OR region <> 'old' OR region IS NULL"))
    report = clean_up_table(spark, name, folder, NOW, keep_days=10)
    assert {tuple(r) for r in report.collect()} == {
        ("us", 5, 2, 1, 2, 7), ("gb", 2, 0, 1, 1, 4), ("old", 1, 0, 1, 0, 0), (None, 1, 0, 0, 1, 0), ("tidy", 1, 0, 0, 1, 4)}
    left = bag(latest_snapshots(spark.table(name)))
    assert sum(left.values()) == spark.table(name).count() == 5 and not left - kept


def test_only_partitions_in_need_are_rewritten_and_once(spark, table):
    name, folder = table
    before = set(spark.table(name).inputFiles())
    clean_up_table(spark, name, folder, NOW, keep_days=10)
    cleaned = set(spark.table(name).inputFiles())
    assert {f for f in before & cleaned if "tidy" in f} == {f for f in before if "tidy" in f}
    assert not any("region=gb" in f for f in before & cleaned)
    again = clean_up_table(spark, name, folder, NOW, keep_days=10)
    assert again.selectExpr("sum(superseded + expired)").first()[0] == 0
    assert set(spark.table(name).inputFiles()) == cleaned


def test_small_files_are_merged_into_files_of_the_wanted_size(spark):
    folder = new_run_folder(spark, "test-upkeep")
    many = rows(spark, *[("us", f"v{i}", "2024-01-01", 1, i) for i in range(1000)])
    many.repartition(20).write.partitionBy("region").parquet(f"{folder}/runs")
    name = register_table(spark, "test_cleansed", f"upkeep_{folder[-12:]}", f"{folder}/runs")
    before = bag(spark.table(name))
    clean_up_table(spark, name, folder, NOW, rows_per_file=400)
    merged = set(spark.table(name).inputFiles())
    assert 1 <= len(merged) <= 3 and bag(spark.table(name)) == before
    clean_up_table(spark, name, folder, NOW, rows_per_file=400)
    assert set(spark.table(name).inputFiles()) == merged


def test_other_partitions_are_refused(spark):
    folder = new_run_folder(spark, "test-upkeep")
    rows(spark, ("us", "a", "2024-01-01", 1, 1)).write.partitionBy("_job_name").parquet(folder)
    with pytest.raises(ValueError, match="partitioned by region"):
        clean_up_table(spark, register_table(spark, "test_cleansed", f"upkeep_{folder[-12:]}", folder), folder, NOW)
