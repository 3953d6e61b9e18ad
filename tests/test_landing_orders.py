"""Streams give the same result for one file, a folder of parts, and files that land out of order."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle_compare import normalise
from trendlake import queries as Q
from trendlake.session import new_run_folder
from trendlake.sources.tables import read_table
from trendlake.streaming import jobs

STREAMS = {
    "silver_incremental_stream": ("trend_csv_rows", "api_responses"), "streaming_region_day_summary": ("trend_csv_rows",),
    "streaming_arrival_dedupe": ("file_arrivals",), "streaming_fetch_failure_windows": ("fetch_log",),
    "sliding_landing_counts": ("trend_csv_rows",), "streaming_category_share": ("trend_csv_rows",),
    "category_refresh_on_arrival": ("file_arrivals",),
}
WRITTEN_AT = {"_processed_at", "_aggregated_at", "_ingestion_timestamp"}
ORDER = {"trend_csv_rows": "landed_at", "api_responses": "path", "file_arrivals": "received_at", "fetch_log": "fetched_at"}


def bag(df):
    return Counter(tuple(normalise(v) for v in r) for r in df.select(*[c for c in df.columns if c not in WRITTEN_AT]).collect())


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_folder_tables_and_late_files(spark, data_root, sf001, name, monkeypatch):
    whole = bag(getattr(Q, name)(spark, sf001))
    folder = new_run_folder(spark, "parts")
    for table in ("category_docs",):
        read_table(spark, sf001, table).write.parquet(f"{folder}/{table}.parquet")
    for table in STREAMS[name]:
        rows = read_table(spark, sf001, table)
        middle = rows.select(F.percentile_approx(F.col(ORDER[table]).cast("timestamp").cast("long"), 0.5)).first()[0] if table != "api_responses" else None
        late = F.col(ORDER[table]).cast("long") <= middle if middle else F.xxhash64("path") % 2 == 0
        # The older half lands second, except where a stream is told to expect its files in order.
        for part in ((late, ~late) if name == "streaming_arrival_dedupe" else (~late, late)):
            rows.where(F.coalesce(part, F.lit(True)) if part is not late else part).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    stream = jobs.table_stream
    monkeypatch.setattr(jobs, "table_stream", lambda s, d, t: stream(s, d, t, max_files_per_trigger=1))
    assert os.path.isdir(f"{folder}/{STREAMS[name][0]}.parquet".removeprefix("file:"))
    assert bag(getattr(Q, name)(spark, folder)) == whole


def test_an_empty_first_increment_gives_an_empty_table(spark, sf001):
    folder = new_run_folder(spark, "nothing")
    read_table(spark, sf001, "trend_csv_rows").limit(0).write.parquet(f"{folder}/trend_csv_rows.parquet")
    silver = jobs.silver_stream(spark, jobs.table_stream(spark, folder, "trend_csv_rows"), None, new_run_folder(spark, "empty-stream"))
    assert silver.count() == 0 and "video_id" in silver.columns


def test_a_rewritten_category_file_is_loaded_again(spark, sf001):
    docs = read_table(spark, sf001, "category_docs").where("size(items) > 0").orderBy(F.desc("date"), "path").limit(1)
    path = docs.first()["path"]
    title = F.transform("items", lambda x: x.withField("snippet", x["snippet"].withField("title", F.lit("New"))))
    newer = docs.withColumn("items", title).withColumn("modified_at", F.col("modified_at") + F.expr("INTERVAL 1 HOUR"))
    landing, root = new_run_folder(spark, "arrivals"), new_run_folder(spark, "refresh")

    def arrive(n, known):
        payload = '{"s3": {"bucket": {"name": "raw"}, "object": {"key": "%s"}}}' % path
        spark.createDataFrame([(n, payload)], "arrival_id long, payload string").withColumn("received_at", F.current_timestamp()).write.mode("append").parquet(landing)
        stream = jobs.file_stream(spark, landing, "*.parquet", spark.read.parquet(landing).schema)
        return {r[0] for r in jobs.category_refresh_stream(spark, stream, known, root).select("snippet_title").distinct().collect()}

    assert "New" not in arrive(1, docs)
    assert arrive(2, docs.unionByName(newer)) == {"New"}
