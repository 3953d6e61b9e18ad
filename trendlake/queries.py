"""Named queries: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``. Queries that run
with a run time use the fixed ``RUN_TS`` so their results are reproducible;
jobs that write tables do so under a fresh folder of the session's checkpoint
root and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import utc_date
from trendlake.operators import (analytics, categories, changes, cleaning, conform, forecast,
                                  raw_reports)
from trendlake.plans import categories_job, channel_totals, gold_changes, gold_job, gold_releases, io_jobs, statistics_job
from trendlake.schemas import CATEGORY_SILVER_COLUMNS, GOLD_TABLES
from trendlake.session import new_run_folder
from trendlake.sinks.writers import register_table, save_bucketed_table, write_partitioned
from trendlake.sources.tables import read_table
from trendlake.streaming import jobs as streaming_jobs

# Run time used by the named queries (just after the data's last day).
RUN_TS = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
# Run time of the gold tables that an incremental refresh starts from.
EARLIER_RUN_TS = dt.datetime(2024, 3, 21, tzinfo=dt.timezone.utc)
# Time at which the quality gate judges freshness.
GATE_NOW = dt.datetime(2024, 3, 23, tzinfo=dt.timezone.utc)

# Time up to which the regional catch-up loads raw lines.
CATCH_UP_TS = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- shared inputs

def latest_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """S: the silver table reduced to the latest version per snapshot key."""
    return cleaning.latest_snapshots(read_table(spark, data_dir, "silver_snapshots"))


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """D: the regional category dimension from the newest valid documents."""
    return categories.category_dimension(read_table(spark, data_dir, "category_docs"))


def silver_from_raw(spark: SparkSession, data_dir: str, run_ts=RUN_TS) -> DataFrame:
    """statistics_to_silver rows (default regions), computed without writing."""
    conformed = conform.conform_all(read_table(spark, data_dir, "trend_csv_rows"),
                                    read_table(spark, data_dir, "api_responses"))
    return cleaning.statistics_silver_rows(conformed, run_ts=run_ts)


def named_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """S with the regional category name attached."""
    return categories.with_category_names(latest_silver(spark, data_dir), dimension(spark, data_dir))


# ---------------------------------------------------------------- conform and clean

def conform_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines typed into canonical snapshot columns; nothing is dropped."""
    return conform.conform_csv(read_table(spark, data_dir, "trend_csv_rows"))


def conform_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical snapshot row per video listed in each fetched document."""
    return conform.conform_api(read_table(spark, data_dir, "api_responses"))


def latest_snapshot_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver reduced to the latest version of each (video, region, day)."""
    return latest_silver(spark, data_dir)


# ---------------------------------------------------------------- categories and gold

def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region category names from each region's newest valid document."""
    return dimension(spark, data_dir)


def facts_with_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest snapshot with its regional category name (or the fallback label)."""
    return named_silver(spark, data_dir).select(
        "video_id", "region", "trending_date_parsed", "category_id", "category_name",
        "channel_title", "views", "likes", "comment_count", "engagement_rate")


# ---------------------------------------------------------------- trend analytics

def next_day_view_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    """Each trending video's views to expect on the day after ``as_of``, from how videos have grown until then."""
    days = forecast.daily_views(conform_csv_records(spark, data_dir), as_of)
    return forecast.forecast_views(days, forecast.fit_growth(days), as_of)


def _dated(spark, data_dir):
    return cleaning.dated(latest_silver(spark, data_dir))


def video_trending_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last trending day, days trending, peak and gained views per video and region."""
    return analytics.video_trending_lifetime(_dated(spark, data_dir))


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive trending days per video and region."""
    return analytics.trending_streaks(_dated(spark, data_dir))


def day_over_day_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in views, likes and comments since each video's previous trending day."""
    return analytics.day_over_day_growth(_dated(spark, data_dir))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots whose counters went down since the previous trending day."""
    return analytics.counter_regressions(analytics.day_over_day_growth(_dated(spark, data_dir)))


def new_entries_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """New versus returning videos per region and day."""
    return analytics.new_entries_per_day(_dated(spark, data_dir))


def cross_region_trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos trending in two or more regions on the same day."""
    return analytics.cross_region_videos(_dated(spark, data_dir))


def top_videos_per_region_day(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most viewed videos of each region and day."""
    return analytics.top_videos(latest_silver(spark, data_dir), k)


def tag_frequency_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos and snapshots per normalised tag and region."""
    return analytics.tag_frequency(latest_silver(spark, data_dir))


def publish_to_trend_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from publication to the first trending day per video and region."""
    return analytics.publish_latency(_dated(spark, data_dir))


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots more than three standard deviations above their region-day's mean engagement."""
    return analytics.engagement_outliers(_dated(spark, data_dir))


def channel_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (ISO week) trending totals per channel and region."""
    return analytics.channel_weekly_rollup(_dated(spark, data_dir))


def video_latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per video from its latest snapshot."""
    return analytics.video_latest_attributes(latest_silver(spark, data_dir))


def channel_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each channel's views in a region split across categories."""
    return analytics.channel_category_mix(named_silver(spark, data_dir))


def channel_rank_history(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Daily top-k channels per region by views accumulated up to each day."""
    return analytics.channel_rank_history(_dated(spark, data_dir), k)


def channel_rank_history_incremental(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The daily leaderboard from saved totals: the days up to 10 March first, then the later ones on top of them."""
    folder = new_run_folder(spark, "channel-totals")
    name = channel_totals.create_totals_table(spark, f"{gold_job.GOLD_DATABASE}.channel_totals_{folder[-12:]}", folder)
    snapshots = _dated(spark, data_dir)
    first = F.col("trending_date_parsed") <= "2024-03-10"
    for days in (first, ~first):
        channel_totals.add_days(spark, name, folder, snapshots.where(days))
    return channel_totals.leaderboard(spark, name, k)


def region_overlap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared videos and Jaccard similarity of each region pair's daily trending lists."""
    return analytics.region_overlap(_dated(spark, data_dir))


def disabled_flags_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with comments or ratings disabled or the video removed, per region and day."""
    return analytics.disabled_flags(latest_silver(spark, data_dir))


def views_rollup_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and rows by region and category, with region subtotals and a total."""
    return analytics.views_rollup(named_silver(spark, data_dir))


def category_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category ids used by snapshots that the region's dimension does not name."""
    return analytics.category_coverage_gaps(latest_silver(spark, data_dir), dimension(spark, data_dir))


def approx_unique_channels_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct channels and videos per region and day (HyperLogLog++)."""
    return analytics.approx_unique_daily(latest_silver(spark, data_dir))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of views per region."""
    return analytics.approx_view_quantiles(latest_silver(spark, data_dir))


def approx_heavy_hitter_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels with at least 1% of a region's raw lines."""
    return analytics.heavy_hitter_channels(read_table(spark, data_dir, "trend_csv_rows"))


# ---------------------------------------------------------------- raw-feed reports

def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw CSV lines into a quarantine table (with reasons) and good lines; returns the quarantine."""
    folder = new_run_folder(spark, "quarantine")
    lines = raw_reports.quarantine_reasons(read_table(spark, data_dir, "trend_csv_rows"))
    bad = F.size("reasons") > 0
    lines.where(bad).select("video_id", "region", "trending_date", "source_file", "landed_at", "reasons") \
        .write.mode("overwrite").parquet(f"{folder}/quarantine")
    lines.where(~bad).drop("reasons").write.mode("overwrite").parquet(f"{folder}/accepted")
    return spark.read.parquet(f"{folder}/quarantine")


def counter_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each numeric text column of the raw lines parses."""
    return raw_reports.counter_cast_profile(read_table(spark, data_dir, "trend_csv_rows"))


def duplicate_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot keys landed more than once, split into exact repeats and differing versions."""
    return raw_reports.duplicate_snapshots(read_table(spark, data_dir, "trend_csv_rows"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per region and days between trending date and landing."""
    return raw_reports.late_arrivals(read_table(spark, data_dir, "trend_csv_rows"))


def document_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetched document: declared versus actual items, repeated ids, missing statistics."""
    return raw_reports.document_validation(read_table(spark, data_dir, "api_responses"))


def channel_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel names written in several ways that differ only in case or white space."""
    return raw_reports.channel_title_variants(read_table(spark, data_dir, "trend_csv_rows"))


def feed_overlap_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """View counts of the CSV and API feeds for keys both report."""
    return raw_reports.feed_overlap(read_table(spark, data_dir, "trend_csv_rows"),
                                    read_table(spark, data_dir, "api_responses"))


def partition_discovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and rows per raw partition of both statistics feeds."""
    return raw_reports.partition_summary(read_table(spark, data_dir, "trend_csv_rows"),
                                         read_table(spark, data_dir, "api_responses"))


# ---------------------------------------------------------------- ingestion and categories


def category_file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category file version: rows it yields, or why it failed."""
    return categories.file_load_report(read_table(spark, data_dir, "category_docs"))


def category_field_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category files with items that lack an id or a title, each logged as a warning."""
    return categories_job.warn_of_missing_fields(read_table(spark, data_dir, "category_docs"))


def category_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each category name per region."""
    return categories.category_name_history(read_table(spark, data_dir, "category_docs"))


def one_day_category_files(spark: SparkSession, data_dir: str, date: str = "2024-03-15") -> DataFrame:
    """The category files of one date, newest version per path; fails when there are none."""
    return categories.one_day_files(read_table(spark, data_dir, "category_docs"), date)


# ---------------------------------------------------------------- quality


def quality_sample_rowcount(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """An arbitrary bounded sample of the published silver table; only its size is reported."""
    read_table(spark, data_dir, "silver_snapshots").createOrReplaceTempView("clean_statistics")
    return spark.sql(f"SELECT 'clean_statistics' AS table_name, count(*) AS rows_fetched "
                     f"FROM (SELECT * FROM clean_statistics LIMIT {int(n)})")


# ---------------------------------------------------------------- jobs that write tables

def _raw(spark, data_dir):
    return read_table(spark, data_dir, "trend_csv_rows"), read_table(spark, data_dir, "api_responses")


def statistics_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw-to-silver job into a fresh silver table and read it back."""
    folder = new_run_folder(spark, "silver")
    csv_lines, documents = _raw(spark, data_dir)
    statistics_job.run_statistics_to_silver(spark, csv_lines, documents, folder, run_ts=RUN_TS)
    return statistics_job.read_silver(spark, folder)


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept and written by one raw-to-silver run, observed during its write."""
    folder = new_run_folder(spark, "silver")
    csv_lines, documents = _raw(spark, data_dir)
    counts = statistics_job.run_statistics_to_silver(spark, csv_lines, documents, folder, run_ts=RUN_TS,
                                                     database=None)
    return statistics_job.accounting_rows(spark, counts)


def _silver_copy(spark, data_dir, latest: bool = True) -> str:
    """A silver table loaded from silver_snapshots, with the latest version of each key or with all."""
    folder = new_run_folder(spark, "silver")
    rows = latest_silver(spark, data_dir) if latest else read_table(spark, data_dir, "silver_snapshots")
    statistics_job.write_silver(rows, folder, mode="overwrite")
    return folder


def _new_silver_rows(spark, data_dir):
    """Cleaned rows of both raw feeds, run at RUN_TS."""
    return silver_from_raw(spark, data_dir, RUN_TS)


def silver_replay_safe_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every landing day as a silver batch, replay the third, read back the latest rows."""
    folder = new_run_folder(spark, "silver-batches")
    lines = read_table(spark, data_dir, "trend_csv_rows")
    statistics_job.write_batches(lines, folder)
    days = [r[0] for r in lines.select(utc_date("landed_at").alias("d")).distinct().orderBy("d").limit(3).collect()]
    if len(days) >= 3:
        statistics_job.write_batches(lines.where(utc_date("landed_at") == F.lit(days[2])), folder)
    latest = statistics_job.latest_across_batches(spark.read.parquet(folder))
    return latest.select("video_id", "region", "trending_date_parsed", "views", "likes", "dislikes",
                         "comment_count", "engagement_rate")


GOLD_CATEGORY_COLUMNS = ["category_name", "category_id", "region", "trending_date_parsed", "video_count",
                         "total_views", "total_likes", "total_comments", "avg_engagement_rate",
                         "unique_channels", "view_share_pct", "_aggregated_at"]


def gated_gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three gold tables only when the quality gate passes."""
    silver = read_table(spark, data_dir, "silver_snapshots")
    report, _ = gold_job.gated_publish(
        spark, lambda: silver, cleaning.latest_snapshots(silver), dimension(spark, data_dir),
        new_run_folder(spark, "gold"), RUN_TS, {"now": GATE_NOW})
    return report.select("table_name", "published", "rows_written", "aggregated_at")


def silver_repair_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine silver rows with impossible view counts and publish gold from the rest."""
    folder = new_run_folder(spark, "gold-repair")
    report = gold_job.repair_and_publish(
        spark, read_table(spark, data_dir, "silver_snapshots"), dimension(spark, data_dir), f"{folder}/quarantine",
        f"{folder}/gold", RUN_TS, gate_limits={"now": GATE_NOW})
    return report.select("table_name", "published", "rows_written", "total_views", "quarantined_rows", "aggregated_at")


def bucketed_silver_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver bucketed by video, build the three gold tables from it and return the daily summary."""
    folder = new_run_folder(spark, "bucketed")
    name = save_bucketed_table(read_table(spark, data_dir, "silver_snapshots"), "cleansed", f"silver_{folder[-12:]}", f"{folder}/silver",
                               buckets=8, partition_cols=())
    tables = gold_job.build_gold(cleaning.latest_snapshots(spark.table(name)), dimension(spark, data_dir), RUN_TS)
    gold_job.publish_gold(spark, tables, f"{folder}/gold", RUN_TS)
    return spark.table(f"{gold_job.GOLD_DATABASE}.trending_analytics").select(tables["trending_analytics"].columns)


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which snapshots a merge into silver added or changed, and in which columns."""
    before = latest_silver(spark, data_dir)
    feed = changes.change_feed(before, statistics_job.merge_latest(before, _new_silver_rows(spark, data_dir)))
    folder = new_run_folder(spark, "silver-changes")
    feed.write.parquet(folder)
    return spark.read.parquet(folder).select("video_id", "region", "trending_date_parsed", "change", "changed_columns",
                                             "views_before", F.col("views").alias("views_after"))


def daily_summary_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each daily regional total was restated by later silver runs."""
    return changes.daily_restatements(read_table(spark, data_dir, "silver_snapshots"))


def gold_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total views per region in each gold table, and whether they agree."""
    snapshots = latest_silver(spark, data_dir)
    tables = gold_job.build_gold(snapshots, dimension(spark, data_dir), RUN_TS)

    def per_region(name, alias):
        return tables[name].groupBy("region").agg(F.sum("total_views").alias(alias))

    joined = (per_region("trending_analytics", "daily_views")
              .join(per_region("channel_analytics", "channel_views"), "region", "full")
              .join(per_region("category_analytics", "category_views"), "region", "full"))
    same = F.col("daily_views").eqNullSafe(F.col("channel_views")) & F.col("daily_views").eqNullSafe(
        F.col("category_views"))
    return joined.withColumn("consistent", same)


def categories_to_silver(spark: SparkSession, data_dir: str, date: str = "2024-03-15") -> DataFrame:
    """Load one date's category files into the silver category table, replacing their regions."""
    rows, _ = categories_job.category_rows_for_date(read_table(spark, data_dir, "category_docs"), date, RUN_TS)
    table = categories_job.write_category_partitions(spark, rows, new_run_folder(spark, "categories"))
    return table.select(*CATEGORY_SILVER_COLUMNS)


def partition_replace_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one day's categories without the newest column, then replace region 'us' with a later day."""
    docs = read_table(spark, data_dir, "category_docs")
    folder = new_run_folder(spark, "categories")
    first, _ = categories_job.category_rows_for_date(docs, "2024-03-10", RUN_TS)
    categories_job.write_category_partitions(spark, first.drop("snippet_localizedTitle"), folder, database=None)
    second, _ = categories_job.category_rows_for_date(docs, "2024-03-25", RUN_TS)
    table = categories_job.write_category_partitions(spark, second.where(F.col("region") == "us"), folder,
                                                     database=None)
    return table.select(*CATEGORY_SILVER_COLUMNS)


def table_registration_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the silver table by name with its partitions and count rows per region through it."""
    name = register_table(spark, "cleansed", "clean_statistics", _silver_copy(spark, data_dir, latest=False))
    return spark.sql(f"SELECT region, count(*) AS rows FROM {name} GROUP BY region")


def land_bronze_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every fetched document as one JSON file in the raw zone and list what landed."""
    root = new_run_folder(spark, "raw-statistics")
    io_jobs.land_documents(read_table(spark, data_dir, "api_responses"), root)
    return io_jobs.landed_listing(spark, root)


def land_category_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land category documents in the raw zone, one file for each region and day, and list what landed."""
    return io_jobs.land_category_documents(read_table(spark, data_dir, "category_docs"), new_run_folder(spark, "raw-categories"))


def json_document_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document as a multi-line JSON file at its path and scan them back."""
    return io_jobs.json_roundtrip(spark, read_table(spark, data_dir, "api_responses"),
                                  new_run_folder(spark, "raw-json"))


def csv_roundtrip_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines as headed CSV files in region folders and scan them back as text."""
    return io_jobs.csv_roundtrip(spark, read_table(spark, data_dir, "trend_csv_rows"),
                                 new_run_folder(spark, "raw-csv"))


# ---------------------------------------------------------------- streaming jobs

def silver_incremental_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-to-silver as a checkpointed file stream over both feeds."""
    return streaming_jobs.silver_stream(spark, streaming_jobs.table_stream(spark, data_dir, "trend_csv_rows"),
                                        streaming_jobs.table_stream(spark, data_dir, "api_responses"),
                                        new_run_folder(spark, "silver-stream"))


def streaming_region_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and trending day, on-time lines, videos and peak views from the line stream."""
    return streaming_jobs.region_day_summary_stream(spark, streaming_jobs.table_stream(spark, data_dir, "trend_csv_rows"),
                                                    new_run_folder(spark, "region-day-stream"))


def streaming_arrival_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notification stream with redeliveries (within 24 hours of a kept one) dropped."""
    return streaming_jobs.arrival_dedupe_stream(spark, streaming_jobs.table_stream(spark, data_dir, "file_arrivals"),
                                                new_run_folder(spark, "arrival-dedupe"))


def streaming_fetch_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-region fetch failures from the fetch-log stream."""
    return streaming_jobs.fetch_failure_windows_stream(spark, streaming_jobs.table_stream(spark, data_dir, "fetch_log"),
                                                       new_run_folder(spark, "fetch-failures"))


def sliding_landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and videos landed per region in six-hour windows sliding by one hour."""
    return streaming_jobs.sliding_landing_stream(spark, streaming_jobs.table_stream(spark, data_dir, "trend_csv_rows"),
                                                 new_run_folder(spark, "landing-windows"))


def streaming_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category view shares kept current as raw lines stream in."""
    out = streaming_jobs.category_share_stream(spark, streaming_jobs.table_stream(spark, data_dir, "trend_csv_rows"),
                                               dimension(spark, data_dir), new_run_folder(spark, "share-stream"))
    return out.select(*GOLD_CATEGORY_COLUMNS)


def category_refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver category table kept current from file-arrival notifications."""
    return streaming_jobs.category_refresh_stream(spark, streaming_jobs.table_stream(spark, data_dir, "file_arrivals"),
                                                  read_table(spark, data_dir, "category_docs"),
                                                  new_run_folder(spark, "category-refresh"))


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily run into a fresh folder; one row per step."""
    from trendlake.plans.daily_run import run_daily
    return run_daily(spark, read_table(spark, data_dir, "fetch_log"), read_table(spark, data_dir, "api_responses"),
                     read_table(spark, data_dir, "trend_csv_rows"), read_table(spark, data_dir, "category_docs"),
                     read_table(spark, data_dir, "silver_snapshots"), new_run_folder(spark, "daily-run"), RUN_TS,
                     {"now": RUN_TS})
