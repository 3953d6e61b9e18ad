"""Behaviour the jobs promise beyond their result rows: errors, alerts,
registration of new columns, file replacement and empty inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from trendlake.operators import categories
from trendlake.operators.cleaning import latest_snapshots
from trendlake.plans import categories_job, io_jobs, statistics_job
from trendlake.session import new_run_folder
from trendlake.sinks.writers import register_table, write_partitioned
from trendlake.sources.tables import read_table

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
DOC_SCHEMA = ("path string, region string, date string, modified_at timestamp, "
              "items array<struct<kind string, etag string, id string, "
              "snippet struct<channelId string, title string, assignable boolean, localizedTitle string>>>")


def test_one_day_files_fail_without_files(spark, sf001):
    docs = read_table(spark, sf001, "category_docs")
    with pytest.raises(FileNotFoundError):
        categories.one_day_files(docs, "1999-01-01")
    with pytest.raises(ValueError):
        categories.one_day_files(docs, "")


def test_category_load_fails_only_when_every_file_failed(spark):
    docs = spark.createDataFrame([("region=us/d/us.json", "us", "d", T0, None),
                                  ("region=gb/d/gb.json", "gb", "d", T0, [])], DOC_SCHEMA)
    with pytest.raises(RuntimeError):
        categories_job.category_rows_for_date(docs, "d")
    good = docs.unionByName(spark.createDataFrame(
        [("region=ca/d/ca.json", "ca", "d", T0, [("k", "e", "1", ("c", "Music", True, None))])], DOC_SCHEMA))
    rows, report = categories_job.category_rows_for_date(good, "d")
    assert [r.region for r in rows.collect()] == ["ca"]
    assert sorted(r.status for r in report.collect()) == ["error", "error", "ok"]


def test_registration_shows_partitions_and_new_columns(spark):
    path = new_run_folder(spark, "test-registration")
    first = spark.createDataFrame([("a", "us"), ("b", "gb")], "id string, region string")
    write_partitioned(first, path, ["region"], mode="overwrite")
    name = register_table(spark, "test_cleansed", "reference_rows", path)
    assert spark.table(name).count() == 2
    second = spark.createDataFrame([("c", "x", "ca")], "id string, extra string, region string")
    write_partitioned(second, path, ["region"], mode="append")
    register_table(spark, "test_cleansed", "reference_rows", path)
    got = {r.id: r.extra for r in spark.sql(f"SELECT id, extra FROM {name}").collect()}
    assert got == {"a": None, "b": None, "c": "x"}


def test_same_day_category_file_is_replaced(spark, sf001):
    root = new_run_folder(spark, "test-raw-categories")
    docs = categories_job.latest_versions(read_table(spark, sf001, "category_docs")).limit(3)
    io_jobs.land_category_documents(docs, root)
    files = spark.read.text(root, wholetext=True).select(F.input_file_name().alias("f")).distinct().count()
    io_jobs.land_category_documents(docs, root)
    assert spark.read.text(root, wholetext=True).select(F.input_file_name().alias("f")).distinct().count() == files


def test_empty_input_writes_nothing(spark, sf001):
    path = new_run_folder(spark, "test-empty-silver")
    lines = read_table(spark, sf001, "trend_csv_rows").limit(0)
    counts = statistics_job.run_statistics_to_silver(spark, lines, None, path, database=None)
    assert counts["written"] == 0
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    assert not hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def test_stream_replay_of_a_batch_replaces_its_output(spark, sf001):
    from trendlake.streaming.jobs import write_batch
    path = new_run_folder(spark, "test-replay")
    rows = read_table(spark, sf001, "silver_snapshots").limit(50)
    write_batch(rows, path, 7, ["region"])
    write_batch(rows, path, 7, ["region"])
    assert spark.read.parquet(path).count() == 50
