"""Totals, releases, streams and raw files that later runs build on: corrections, replays, failures and expiry."""

import datetime as dt
import json
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle_compare import normalise
from trendlake import queries as Q
from trendlake.operators import categories
from trendlake.plans import channel_totals, gold_releases, io_jobs
from trendlake.session import new_run_folder
from trendlake.sinks.documents import write_documents
from trendlake.sources.tables import read_table
from trendlake.streaming import jobs

SNAPSHOT = "region string, trending_date_parsed date, channel_title string, views bigint"


def bag(df):
    return Counter(tuple(normalise(v) for v in r) for r in df.collect())


def day(n):
    return dt.date(2024, 3, n)


# ---------------------------------------------------------------- saved channel totals

def test_corrected_and_repeated_days_reach_later_totals(spark):
    folder = new_run_folder(spark, "test-totals")
    name = channel_totals.create_totals_table(spark, f"test_aggregated.totals_{folder[-12:]}", folder)
    add = lambda rows: channel_totals.add_days(spark, name, folder, spark.createDataFrame(rows, SNAPSHOT))
    board = lambda: {(r.region, r.as_of_date.day): [] for r in channel_totals.leaderboard(spark, name).collect()} | {
        key: [tuple(r)[3:] for r in sorted(rows, key=lambda r: r.rank)]
        for key, rows in _by_day(channel_totals.leaderboard(spark, name).collect()).items()}

    add([("us", day(1), "a", 5), ("us", day(1), None, 5), ("us", day(3), "b", 9), ("gb", day(1), "a", 1)])
    assert board() == {("us", 1): [("a", 5, 5), (None, 5, 5)], ("us", 3): [("b", 9, 9), ("a", 5, 0), (None, 5, 0)], ("gb", 1): [("a", 1, 1)]}
    touched = add([("us", day(4), "a", 7), ("us", day(4), "b", -9)])
    assert touched == [("us", day(4))]                     # a new day leaves earlier ones alone
    assert board()[("us", 4)] == [("a", 12, 7), (None, 5, 0), ("b", 0, -9)]
    once = board()
    add([("us", day(4), "a", 7), ("us", day(4), "b", -9)])  # the same day again
    assert board() == once
    add([("us", day(2), "c", 2)])                           # a day that was missing
    assert board()[("us", 4)] == [("a", 12, 7), (None, 5, 0), ("c", 2, 0), ("b", 0, -9)]
    touched = add([("us", day(1), "a", 1)])                 # a correction without the unnamed channel
    assert {d.day for _, d in touched} == {1, 2, 3, 4}
    assert board()[("us", 1)] == [("a", 1, 1)] and board()[("us", 4)] == [("a", 8, 7), ("c", 2, 0), ("b", 0, -9)]
    assert add([]) == []


def _by_day(rows):
    out = {}
    for r in rows:
        out.setdefault((r.region, r.as_of_date.day), []).append(r)
    return out


def test_a_later_run_reads_only_the_last_saved_day(spark):
    folder = new_run_folder(spark, "test-totals")
    name = channel_totals.create_totals_table(spark, f"test_aggregated.totals_{folder[-12:]}", folder)
    channel_totals.add_days(spark, name, folder, spark.createDataFrame([("us", day(n), "a", n) for n in range(1, 9)], SNAPSHOT))
    before = set(spark.table(name).inputFiles())
    channel_totals.add_days(spark, name, folder, spark.createDataFrame([("us", day(9), "a", 9)], SNAPSHOT))
    assert before < set(spark.table(name).inputFiles())
    assert channel_totals.leaderboard(spark, name).where("as_of_date = '2024-03-09'").first()["cumulative_views"] == 45


# ---------------------------------------------------------------- gold releases

def gold(spark, views, at="2024-04-01"):
    return {name: spark.createDataFrame([(name, views, "us"), (name, views, "gb")], "kind string, total_views bigint, region string")
            .withColumn("_aggregated_at", F.lit(at).cast("timestamp")) for name in ("first_gold", "second_gold")}


def test_all_names_switch_together_and_back(spark):
    root = new_run_folder(spark, "test-releases")
    database = f"test_gold_{root[-12:]}"
    views = lambda: {spark.table(f"{database}.{n}").agg(F.max("total_views")).first()[0] for n in ("first_gold", "second_gold")}
    assert gold_releases.publish_release(spark, gold(spark, 1), root, database) == 1 and views() == {1}
    assert gold_releases.publish_release(spark, gold(spark, 2), root, database) == 2 and views() == {2}
    broken = gold(spark, 3)
    broken["second_gold"] = broken["second_gold"].withColumn("total_views", F.raise_error(F.lit("write fails")).cast("long"))
    with pytest.raises(Exception, match="write fails"):
        gold_releases.publish_release(spark, broken, root, database)
    assert views() == {2}
    gold_releases.switch_release(spark, database, 1)
    assert views() == {1}
    assert gold_releases.release_rows(spark, database, "first_gold", 2).first()["total_views"] == 2
    assert gold_releases.publish_release(spark, gold(spark, 4), root, database) == 3 and views() == {4}


def test_readers_scan_the_current_release_only(spark):
    root = new_run_folder(spark, "test-releases")
    database = f"test_gold_{root[-12:]}"
    for n in (1, 2):
        gold_releases.publish_release(spark, gold(spark, n), root, database)
    plan = spark.table(f"{database}.first_gold").where("region = 'us'")._jdf.queryExecution().executedPlan().toString()
    assert "(release" in plan.split("PartitionFilters: [")[1].split("]")[0] and "= 2)" in plan and "Subquery" not in plan


# ---------------------------------------------------------------- streams

ARRIVAL = "arrival_id long, received_at timestamp, payload string"
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_arrival_state_expires_and_survives_restarts(spark):
    landing, root = new_run_folder(spark, "arrivals"), new_run_folder(spark, "dedupe")

    def arrive(window, *rows):
        rows = [(i, T0 + dt.timedelta(seconds=s), "p") for i, s in rows]
        spark.createDataFrame(rows, ARRIVAL).coalesce(1).write.mode("append").parquet(landing)
        stream = jobs.file_stream(spark, landing, "*.parquet", spark.read.parquet(landing).schema)
        return Counter(r.arrival_id for r in jobs.arrival_dedupe_stream(spark, stream, root, window).collect())

    def ids_held():
        reader = spark.read.format("statestore").load(f"{root}/checkpoint")
        return {r[0] for r in reader.select("key.arrival_id").collect()}

    assert arrive(20, (1, 0), (1, 20), (1, 21), (2, 5), (2, 6)) == {1: 2, 2: 1}
    assert arrive(20, (1, 41), (2, 26), (3, 30)) == {1: 2, 2: 2, 3: 1}   # a restart knows what was kept
    assert ids_held() == {1, 2, 3}
    time.sleep(21)
    arrive(20, (4, 90))
    assert ids_held() == {4}


@pytest.mark.parametrize("name, table", [
    ("streaming_region_day_summary", "trend_csv_rows"), ("sliding_landing_counts", "trend_csv_rows"), ("streaming_category_share", "trend_csv_rows"),
    ("streaming_arrival_dedupe", "file_arrivals"), ("streaming_fetch_failure_windows", "fetch_log"), ("category_refresh_on_arrival", "file_arrivals")])
def test_an_empty_first_batch_gives_an_empty_result(spark, sf001, name, table):
    folder = new_run_folder(spark, "nothing")
    read_table(spark, sf001, "category_docs").write.parquet(f"{folder}/category_docs.parquet")
    read_table(spark, sf001, table).limit(0).write.parquet(f"{folder}/{table}.parquet")
    assert getattr(Q, name)(spark, folder).collect() == []


def test_a_first_batch_that_names_no_known_file_changes_nothing(spark, sf001):
    folder = new_run_folder(spark, "unknown")
    payload = '{"s3": {"bucket": {"name": "raw"}, "object": {"key": "region=us/none.json"}}}'
    spark.createDataFrame([(1, T0, payload), (2, T0, "{")], ARRIVAL).write.parquet(f"{folder}/file_arrivals.parquet")
    read_table(spark, sf001, "category_docs").write.parquet(f"{folder}/category_docs.parquet")
    assert Q.category_refresh_on_arrival(spark, folder).collect() == []


# ---------------------------------------------------------------- raw documents

def files_below(folder):
    return {os.path.relpath(os.path.join(at, f), folder): open(os.path.join(at, f), encoding="utf-8").read()
            for at, _, names in os.walk(folder) for f in names}


def test_a_write_that_fails_leaves_earlier_files_alone(spark):
    root = new_run_folder(spark, "documents").removeprefix("file:")
    docs = lambda *rows: spark.createDataFrame(rows, "path string, body string").repartition(3)
    assert write_documents(docs(("a/1.json", "é"), ("b/2.json", "two")), root, "path", "body") == 2
    assert files_below(root) == {"a/1.json": "é", "b/2.json": "two"}
    bad = docs(("a/1.json", "new"), ("c/3.json", "three"), ("d/4.json", None)).withColumn("body", F.coalesce("body", F.raise_error(F.lit("broken off")).cast("string")))
    with pytest.raises(Exception):
        write_documents(bad, root, "path", "body")
    assert files_below(root) == {"a/1.json": "é", "b/2.json": "two"}
    write_documents(docs(("a/1.json", "new")), root, "path", "body")
    assert files_below(root) == {"a/1.json": "new", "b/2.json": "two"}


def test_landed_category_files_hold_the_newest_documents(spark, data_root):
    root = new_run_folder(spark, "categories").removeprefix("file:")
    docs = read_table(spark, f"{data_root}/odd", "category_docs")
    landed = {r.landed_path: r for r in io_jobs.land_category_documents(docs, root).collect()}
    files = files_below(root)
    assert files.keys() == landed.keys() and any(r.replaced for r in landed.values())
    for path, text in files.items():
        document = json.loads(text)
        assert document.get("etag") == landed[path].etag
        assert (len(document["items"]) if "items" in document else None) == landed[path].item_count == document["_pipeline_metadata"].get("item_count")


# ---------------------------------------------------------------- category names

def test_ids_that_give_one_number_take_the_smallest_name(spark):
    items = [("12", "Zeta"), ("12.7", "Beta"), ("12", "Delta"), (" 12", None), ("x", "Alpha"), (None, "None")]
    docs = spark.createDataFrame([("p", "US ", "2024-03-01", T0, [("k", "e", i, ("c", t, True, None)) for i, t in items])],
                                 "path string, region string, date string, modified_at timestamp, items array<struct<kind string, etag string, id string, "
                                 "snippet struct<channelId string, title string, assignable boolean, localizedTitle string>>>")
    assert [tuple(r) for r in categories.category_dimension(docs).collect()] == [(12, "us", "Beta")]
