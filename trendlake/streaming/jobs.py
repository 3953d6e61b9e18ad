"""Structured Streaming jobs over landed files.

Every job reads a folder of files as a stream with a declared schema and a
checkpoint, so each file is processed once and a restart resumes where the
last committed batch ended. Batches are written idempotently: each batch
replaces only its own partitions (``_batch=<id>``), so a batch replayed after a
failure leaves no duplicates. A job's tables lie in its checkpoint folder, so
that removing the checkpoint to start over removes them too.
"""

from __future__ import annotations

import datetime as dt
import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendlake.functions import region_from_path, region_key, utc_date, utc_midnight
from trendlake.operators import gold
from trendlake.operators.categories import file_load_report, flatten_category_items, has_items, with_category_names
from trendlake.operators.cleaning import DEFAULT_JOB_NAME, DEFAULT_REGIONS, latest_per_key
from trendlake.operators.conform import conform_api, conform_csv
from trendlake.operators.ingestion import arrival_records
from trendlake.plans.categories_job import latest_versions
from trendlake.plans.statistics_job import BATCH, RECENCY, in_same_partitions, latest_across_batches, silver_rows_with_recency
from trendlake.schemas import CATEGORY_SILVER_COLUMNS, SILVER_COLUMNS, SILVER_PARTITIONS, SILVER_SCHEMA, SNAPSHOT_KEY
from trendlake.session import is_folder, new_run_folder, path_exists, remove_own_folder
from trendlake.sinks.writers import write_partitioned

log = logging.getLogger(__name__)


def file_stream(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` matching ``file_glob``, read as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of its files: one file, or a folder of part files."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return file_stream(spark, path, "*", schema, max_files_per_trigger)
    return file_stream(spark, data_dir, f"{table}.parquet", schema, max_files_per_trigger)


def run_until_caught_up(stream: DataFrame, process_batch, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    The checkpoint records committed batches; calling again resumes after
    the last one and, with no new files, runs no batch at all. Returns the
    finished query.
    """
    spark, setting = stream.sparkSession, "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    # Timers would ask for one empty batch after the other. They run with the next data instead.
    spark.conf.set(setting, "false")
    try:
        query = (stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(setting, before)
    query.awaitTermination()
    return query


def _now():
    return dt.datetime.now(dt.timezone.utc)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols=()) -> None:
    """Write one micro-batch's rows under ``_batch=<id>``, replacing a replayed batch."""
    write_partitioned(df.withColumn(BATCH, F.lit(batch_id)), path, [*partition_cols, BATCH],
                      replace_partitions=True)


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The given columns of a table that batches write; empty before the first batch with rows."""
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns) if path_exists(spark, path) else empty


# ---------------------------------------------------------------- raw to silver

def silver_stream(spark: SparkSession, csv_stream: DataFrame | None, api_stream: DataFrame | None,
                  root: str, regions=DEFAULT_REGIONS, job_name: str = DEFAULT_JOB_NAME) -> DataFrame:
    """Raw-to-silver as a file stream; returns silver as readers see it.

    Each micro-batch is conformed, cleaned and deduplicated with the batch's
    run time, then written to ``root/table`` by region and batch. Reading
    applies the latest-version rule across batches.
    """
    parts = []
    if csv_stream is not None:
        parts.append(conform_csv(csv_stream))
    if api_stream is not None:
        parts.append(conform_api(api_stream))
    conformed = parts[0]
    for p in parts[1:]:
        conformed = conformed.unionByName(p)
    table = f"{root}/checkpoint/table"

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = silver_rows_with_recency(batch, regions, _now(), job_name)
        write_batch(rows, table, batch_id, ["region"])

    run_until_caught_up(conformed, process, f"{root}/checkpoint")
    return read_silver_stream_table(spark, table)


def read_silver_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """Silver as readers see it; empty before the first batch."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], SILVER_SCHEMA).select(*SILVER_COLUMNS)
    return latest_across_batches(spark.read.parquet(table))


# ---------------------------------------------------------------- monitoring streams

def region_day_summary_stream(spark: SparkSession, csv_stream: DataFrame, root: str,
                              lateness_hours: int = 48) -> DataFrame:
    """Per (region, trending day) lines, distinct videos and peak views from on-time lines.

    A line is late when it lands more than ``lateness_hours`` after the end
    of its trending day; late lines go to their own table, ``late``. On-time lines are
    pre-aggregated per (region, day, video) in each batch; the final counts
    combine the batches.
    """
    conformed = conform_csv(csv_stream).where(
        F.col("trending_date_parsed").isNotNull() & F.col("video_id").isNotNull())
    deadline = utc_midnight(F.date_add("trending_date_parsed", 1)) + F.expr(
        f"INTERVAL {int(lateness_hours)} HOURS")
    partial_path, late_path = f"{root}/checkpoint/partial", f"{root}/checkpoint/late"

    def process(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_late", F.col("recency_ts") > deadline)
        write_batch(flagged.where("_late").drop("_late"), late_path, batch_id)
        partial = flagged.where(~F.col("_late")).groupBy("region", "trending_date_parsed", "video_id").agg(
            F.count(F.lit(1)).alias("lines"), F.max("views").alias("max_views"))
        write_batch(partial, partial_path, batch_id)

    run_until_caught_up(conformed, process, f"{root}/checkpoint")
    partials = "region string, trending_date_parsed date, video_id string, lines bigint, max_views bigint"
    return read_stored(spark, partial_path, partials).groupBy("region", "trending_date_parsed").agg(
        F.sum("lines").alias("lines"), F.count_distinct("video_id").alias("videos"),
        F.max("max_views").alias("max_views"))


_KEPT = T.StructType([T.StructField("arrival_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
                      T.StructField("payload", T.StringType())])


def first_deliveries(window_seconds: int):
    """The rule for one arrival_id: keep a notification unless one kept before it came at most ``window_seconds`` earlier.

    The state is the time of the last kept one. A timer removes it after the
    window, as by then no later notification can be a redelivery.
    """
    def keep(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches)).sort_values(["received_at", "payload"], kind="stable")
        last = state.get[0] if state.exists else None
        kept = []
        for received in rows["received_at"].astype("datetime64[us]").astype("int64"):
            first = last is None or received - last > window_seconds * 1_000_000
            kept.append(first)
            last = received if first else last
        state.update((last,))
        state.setTimeoutDuration(window_seconds * 1000)
        if any(kept):
            yield rows[kept]
    return keep


def arrival_dedupe_stream(spark: SparkSession, arrivals_stream: DataFrame, root: str,
                          window_seconds: int = 24 * 3600) -> DataFrame:
    """Notifications with redeliveries dropped; files are expected in the order of ``received_at``.

    Spark keeps one time for each arrival_id in the checkpoint, for as long as
    the window lasts after the last notification of that id was handled. So the state
    doesn't grow with the history, and a restarted stream knows what it has seen.
    A notification that lands late is kept unless it follows a kept one within the window.
    """
    out = f"{root}/checkpoint/arrivals"
    kept = arrivals_stream.select(*_KEPT.names).groupBy("arrival_id").applyInPandasWithState(
        first_deliveries(window_seconds), _KEPT, "last_kept long", "append", "ProcessingTimeTimeout")
    run_until_caught_up(kept, lambda batch, batch_id: write_batch(batch, out, batch_id), f"{root}/checkpoint")
    return read_stored(spark, out, _KEPT)


def fetch_failure_windows_stream(spark: SparkSession, log_stream: DataFrame, root: str) -> DataFrame:
    """Hourly per-region attempts and failures from the fetch log stream.

    Each batch stores its rows by day and recomputes the days that it touched,
    so rows count however late they arrive. Identical rows count once.
    """
    rows_path, out = f"{root}/checkpoint/rows", f"{root}/checkpoint/windows"

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_batch(batch.withColumn("_day", utc_date("fetched_at")), rows_path, batch_id, ["_day"])
        rows = spark.read.parquet(rows_path)
        touched = rows.where(F.col(BATCH) == batch_id).select("_day").distinct()
        hour = F.window("fetched_at", "1 hour").start
        windows = (rows.join(touched, "_day").drop(BATCH).dropDuplicates().groupBy("_day", hour.alias("window_start"), "region").agg(
            F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("ok")).alias("failures"),
            F.sort_array(F.collect_set(F.when(~F.col("ok"), F.col("feed")))).alias("feeds_failed")))
        write_partitioned(windows, out, ["_day"], replace_partitions=True)

    run_until_caught_up(log_stream, process, f"{root}/checkpoint")
    columns = "window_start timestamp, region string, attempts bigint, failures bigint, feeds_failed array<string>"
    return read_stored(spark, out, columns).where("failures > 0")


def sliding_landing_stream(spark: SparkSession, csv_stream: DataFrame, root: str,
                           size_hours: int = 6, slide_hours: int = 1) -> DataFrame:
    """Lines and distinct videos landed per region in sliding windows of landed_at."""
    windowed = csv_stream.select(
        F.window("landed_at", f"{size_hours} hours", f"{slide_hours} hours").start.alias("window_start"),
        region_key("region").alias("region"), "video_id")
    out = f"{root}/checkpoint/partial"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("window_start", "region", "video_id").agg(F.count(F.lit(1)).alias("lines")),
                    out, batch_id)

    run_until_caught_up(windowed, process, f"{root}/checkpoint")
    return read_stored(spark, out, "window_start timestamp, region string, video_id string, lines bigint").groupBy("window_start", "region").agg(
        F.sum("lines").alias("lines"), F.count_distinct("video_id").alias("videos"))


# ---------------------------------------------------------------- continuously maintained gold

_STATE_SCHEMA = T.StructType(SILVER_SCHEMA.fields + [T.StructField(RECENCY, T.TimestampType())])


def category_share_stream(spark: SparkSession, csv_stream: DataFrame, dimension: DataFrame, root: str,
                          regions=DEFAULT_REGIONS, job_name: str = DEFAULT_JOB_NAME) -> DataFrame:
    """Category view shares kept current as raw lines stream in.

    Each batch is cleaned and merged into a silver state table that keeps the
    latest version per key across batches. The state is partitioned by
    region and trending day, so only the partitions holding the batch's keys
    are read and rewritten (staged, then swapped in). The share table is then
    recomputed for exactly those region-days.
    """
    silver_path, gold_path = f"{root}/checkpoint/silver", f"{root}/checkpoint/gold"
    conformed = conform_csv(csv_stream)
    tie = [c for c in SILVER_COLUMNS if c not in ("_processed_at", "_job_name")]

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        now = _now()
        added = new_run_folder(spark, f"share-stream-new-{batch_id}")
        silver_rows_with_recency(batch, regions, now, job_name).write.parquet(added)
        new = merged = spark.read.schema(_STATE_SCHEMA).parquet(added)
        if path_exists(spark, silver_path):
            state = spark.read.schema(_STATE_SCHEMA).parquet(silver_path)
            merged = in_same_partitions(state, new).select(*SILVER_COLUMNS, RECENCY).unionByName(new)
        latest = latest_per_key(merged, SNAPSHOT_KEY, RECENCY, tie)
        staging = new_run_folder(spark, f"share-stream-staging-{batch_id}")
        write_partitioned(latest, staging, SILVER_PARTITIONS, mode="overwrite")
        write_partitioned(spark.read.schema(_STATE_SCHEMA).parquet(staging).select(*SILVER_COLUMNS, RECENCY),
                          silver_path, SILVER_PARTITIONS, replace_partitions=True)
        remove_own_folder(spark, staging)
        state = spark.read.schema(_STATE_SCHEMA).parquet(silver_path)
        affected = in_same_partitions(state, new)
        shares = gold.category_view_share(with_category_names(affected.select(*SILVER_COLUMNS), dimension), now)
        write_partitioned(shares, gold_path, SILVER_PARTITIONS, replace_partitions=True)
        remove_own_folder(spark, added)

    run_until_caught_up(conformed, process, f"{root}/checkpoint")
    if not path_exists(spark, gold_path):
        return gold.category_view_share(with_category_names(spark.createDataFrame([], SILVER_SCHEMA), dimension), _now())
    return spark.read.parquet(gold_path)


def category_refresh_stream(spark: SparkSession, arrivals_stream: DataFrame, category_docs: DataFrame,
                            root: str) -> DataFrame:
    """Keep the silver category table current from file-arrival notifications.

    Each batch matches the notified keys to known category files (their
    latest version), records the matched files, and for every region whose
    newest matched valid file changed, replaces that region's partition with
    the file's rows. Unknown keys and unparseable payloads are ignored; bad
    files are reported and skipped; redeliveries change nothing.
    """
    versions = latest_versions(category_docs)
    matched_path, table_path, loaded_path = (f"{root}/checkpoint/{name}" for name in ("matched", "table", "loaded"))

    def process(batch: DataFrame, batch_id: int) -> None:
        keys = arrival_records(batch).select(F.col("object_key").alias("path")).distinct()
        hits = versions.join(keys, "path", "left_semi")
        report = file_load_report(hits)
        for bad in report.where(F.col("status") != "ok").select("path", "error").collect():
            log.warning("category file %s: %s", bad["path"], bad["error"])
        write_batch(hits.where(has_items()).select("path", "date", "modified_at"), matched_path, batch_id)
        matched = read_stored(spark, matched_path, "path string, date string, modified_at timestamp").distinct()
        w = Window.partitionBy("_region").orderBy(F.col("date").desc(), F.col("modified_at").desc(),
                                                  F.col("path").desc())
        newest = (matched.withColumn("_region", region_from_path("path"))
                  .withColumn("_n", F.row_number().over(w)).where("_n = 1"))
        chosen = versions.join(newest.select("path", "modified_at"), ["path", "modified_at"], "left_semi")
        if path_exists(spark, loaded_path):
            # Regions whose newest version is loaded are left alone. A rewritten file keeps its path.
            chosen = chosen.join(spark.read.parquet(loaded_path), ["path", "modified_at"], "left_anti")
        rows = flatten_category_items(chosen, _now()).select(*CATEGORY_SILVER_COLUMNS)
        if not rows.isEmpty():
            write_partitioned(rows, table_path, ["region"], replace_partitions=True)
            write_batch(chosen.select("path", "modified_at"), loaded_path, batch_id)

    run_until_caught_up(arrivals_stream, process, f"{root}/checkpoint")
    if path_exists(spark, table_path):
        return spark.read.parquet(table_path).select(*CATEGORY_SILVER_COLUMNS)
    return flatten_category_items(category_docs.limit(0)).select(*CATEGORY_SILVER_COLUMNS)
