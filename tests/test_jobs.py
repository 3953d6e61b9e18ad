"""Jobs that write files and tables: round trips, replays, merges and streams."""

from collections import Counter

from pyspark.sql import functions as F

from oracle_compare import normalise
from trendlake import queries as Q
from trendlake.schemas import CSV_COLUMNS, SILVER_COLUMNS
from trendlake.session import new_run_folder
from trendlake.sources.tables import read_table
from trendlake.streaming import jobs as streaming_jobs


def bag(df, cols=None):
    df = df.select(*(cols or df.columns))
    return Counter(tuple(normalise(v) for v in r) for r in df.collect())


def without_processed_at(df):
    return [c for c in df.columns if c != "_processed_at"]


def test_csv_roundtrip_is_lossless(spark, sf001):
    back = Q.csv_roundtrip_scan(spark, sf001)
    assert bag(back) == bag(read_table(spark, sf001, "trend_csv_rows"), CSV_COLUMNS + ["region"])


def test_json_roundtrip_matches_documents(spark, sf001):
    back = {r.path: r for r in Q.json_document_roundtrip(spark, sf001).collect()}
    docs = read_table(spark, sf001, "api_responses").select(
        "path", F.array_size("items").alias("n"), F.get("items", 0)["id"].alias("first")).collect()
    assert len(back) == len(docs)
    for d in docs:
        assert (back[d.path].item_count, back[d.path].first_item_id) == (d.n, d.first)


def test_landing_lists_every_document(spark, sf001):
    landed = Q.land_bronze_documents(spark, sf001)
    assert landed.count() == read_table(spark, sf001, "api_responses").count()
    assert landed.where(~F.col("landed_path").rlike(r"^region=[a-z ]*/date=\d{4}-\d\d-\d\d/hour=\d\d/\d{8}_\d{6}\.json$")).count() == 0


def test_silver_job_and_accounting(spark, sf001):
    silver = Q.statistics_to_silver(spark, sf001)
    assert silver.columns == SILVER_COLUMNS
    assert silver.groupBy("video_id", "region", "trending_date_parsed").count().where("count > 1").count() == 0
    stages = {r.stage: (r.rows, r.removed) for r in Q.row_accounting(spark, sf001).collect()}
    assert stages["written"][0] == stages["deduplicated"][0] == silver.count()
    assert stages["read"][0] - stages["region_kept"][0] == stages["region_kept"][1]


def test_replay_safe_batches_equal_one_run(spark, sf001):
    replayed = Q.silver_replay_safe_append(spark, sf001)
    from trendlake.operators import cleaning, conform
    once = cleaning.statistics_silver_rows(conform.conform_csv(read_table(spark, sf001, "trend_csv_rows")))
    assert bag(replayed) == bag(once, replayed.columns)


def test_stream_equals_batch_and_restart_writes_nothing(spark, sf001):
    root = new_run_folder(spark, "test-stream")
    csv = streaming_jobs.table_stream(spark, sf001, "trend_csv_rows")
    api = streaming_jobs.table_stream(spark, sf001, "api_responses")
    streamed = streaming_jobs.silver_stream(spark, csv, api, root)
    batch = Q.statistics_to_silver(spark, sf001)
    cols = without_processed_at(batch)
    assert bag(streamed, cols) == bag(batch, cols)
    files_before = spark.read.parquet(f"{root}/checkpoint/table").inputFiles()
    streaming_jobs.silver_stream(spark, streaming_jobs.table_stream(spark, sf001, "trend_csv_rows"),
                                 streaming_jobs.table_stream(spark, sf001, "api_responses"), root)
    assert sorted(spark.read.parquet(f"{root}/checkpoint/table").inputFiles()) == sorted(files_before)


def test_partition_replace_keeps_other_regions(spark, sf001):
    table = Q.partition_replace_evolution(spark, sf001)
    us = table.where("region = 'us'")
    assert us.where(F.col("_source_file").contains("2024-03-25")).count() == us.count() > 0
    others = table.where("region <> 'us'")
    assert others.count() > 0 and others.where(F.col("snippet_localizedTitle").isNotNull()).count() == 0


def test_gold_totals_agree(spark, sf001):
    assert Q.gold_totals_reconcile(spark, sf001).where(~F.col("consistent")).count() == 0


def test_registered_table_counts(spark, sf001):
    counts = {r.region: r.rows for r in Q.table_registration_catalog(spark, sf001).collect()}
    expected = {r.region: r["count"] for r in read_table(spark, sf001, "silver_snapshots").groupBy("region").count().collect()}
    assert counts == expected


def test_arrival_dedupe_keeps_one_per_arrival(spark, sf001):
    kept = Q.streaming_arrival_dedupe(spark, sf001)
    raw = read_table(spark, sf001, "file_arrivals")
    assert kept.select("arrival_id").distinct().count() == raw.select("arrival_id").distinct().count()
    assert kept.count() <= raw.count()
