"""Streaming jobs against batch computations of the same result, and
approximate queries against exact brute force within their stated bounds."""

import datetime as dt
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from oracle_compare import normalise
from trendlake import queries as Q
from trendlake.functions import region_key, utc_date
from trendlake.operators import cleaning, conform
from trendlake.sources.tables import read_table


def bag(df, cols=None):
    df = df.select(*(cols or df.columns))
    return Counter(tuple(normalise(v) for v in r) for r in df.collect())


def test_region_day_summary_stream_equals_batch(spark, sf001):
    streamed = Q.streaming_region_day_summary(spark, sf001)
    rows = conform.conform_csv(read_table(spark, sf001, "trend_csv_rows")).where(
        F.col("trending_date_parsed").isNotNull() & F.col("video_id").isNotNull())
    deadline = F.date_add("trending_date_parsed", 3).cast("timestamp")
    on_time = rows.where(F.col("recency_ts") <= deadline)
    expected = on_time.groupBy("region", "trending_date_parsed").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("video_id").alias("videos"), F.max("views").alias("max_views"))
    assert bag(streamed) == bag(expected, streamed.columns)
    assert rows.count() > on_time.count()   # the data has late lines, which were diverted


def test_sliding_counts_equal_brute_force(spark, sf001):
    streamed = {(r.window_start, r.region): (r.lines, r.videos)
                for r in Q.sliding_landing_counts(spark, sf001).collect()}
    lines = read_table(spark, sf001, "trend_csv_rows").select(region_key("region").alias("r"), "video_id",
                                                              "landed_at").collect()
    counts, videos = Counter(), defaultdict(set)
    for r in lines:
        hour = r.landed_at.replace(minute=0, second=0, microsecond=0)
        for back in range(6):
            start = hour - dt.timedelta(hours=back)
            counts[(start, r.r)] += 1
            if r.video_id is not None:
                videos[(start, r.r)].add(r.video_id)
    expected = {k: (n, len(videos[k])) for k, n in counts.items()}
    assert streamed == expected


def test_fetch_failure_windows_equal_batch(spark, sf001):
    streamed = Q.streaming_fetch_failure_windows(spark, sf001)
    log = read_table(spark, sf001, "fetch_log").dropDuplicates()
    expected = (log.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start"), "region")
                .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("ok")).alias("failures"),
                     F.sort_array(F.collect_set(F.when(~F.col("ok"), F.col("feed")))).alias("feeds_failed"))
                .where("failures > 0"))
    assert bag(streamed) == bag(expected, streamed.columns)


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {(r.region, r.trending_date_parsed): (r.approx_channels, r.approx_videos)
              for r in Q.approx_unique_channels_daily(spark, sf001).collect()}
    exact = {(r.region, r.trending_date_parsed): (r.c, r.v) for r in Q.latest_silver(spark, sf001).groupBy(
        "region", "trending_date_parsed").agg(F.count_distinct("channel_title").alias("c"),
                                              F.count_distinct("video_id").alias("v")).collect()}
    assert approx.keys() == exact.keys()
    for k, (c, v) in exact.items():
        assert abs(approx[k][0] - c) <= 0.05 * c and abs(approx[k][1] - v) <= 0.05 * v


def test_quantiles_within_rank_bound(spark, sf001):
    got = {r.region: r for r in Q.approx_view_quantiles(spark, sf001).collect()}
    views = defaultdict(list)
    for r in Q.latest_silver(spark, sf001).select("region", "views").collect():
        views[r.region].append(r.views)
    for region, vs in views.items():
        vs.sort()
        n = len(vs)
        assert got[region].rows == n
        for q, value in ((0.5, got[region].p50), (0.9, got[region].p90), (0.99, got[region].p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vs) if x == value]
            assert any(abs(p - target) <= 0.01 * n for p in positions)


def test_heavy_hitters_cover_every_one_percent_channel(spark, sf001):
    got = {(r.region, r.channel_title): r.approx_lines for r in Q.approx_heavy_hitter_channels(spark, sf001).collect()}
    lines = read_table(spark, sf001, "trend_csv_rows").select(region_key("region").alias("r"), "channel_title").collect()
    totals, per = Counter(r.r for r in lines), Counter((r.r, r.channel_title) for r in lines if r.channel_title is not None)
    for (region, channel), n in per.items():
        share = n / totals[region]
        if share >= 0.01:
            assert abs(got[(region, channel)] - n) <= 0.001 * totals[region]
        if share < 0.009:
            assert (region, channel) not in got


def test_silver_stream_over_many_batches_and_a_restart(spark, sf001):
    from trendlake.schemas import SILVER_COLUMNS
    from trendlake.session import new_run_folder
    from trendlake.streaming import jobs as streaming_jobs
    lines = read_table(spark, sf001, "trend_csv_rows")
    days = [r[0] for r in lines.select(utc_date("landed_at").alias("d")).distinct().orderBy("d").collect()]
    source, root = new_run_folder(spark, "test-landing"), new_run_folder(spark, "test-stream")

    def land(selected_days):
        for day in selected_days:   # one landed file per day, as the raw zone would receive them
            lines.where(utc_date("landed_at") == F.lit(day)).coalesce(1).write.mode("append").parquet(source)

    def run():
        stream = streaming_jobs.file_stream(spark, source, "*.parquet", lines.schema, max_files_per_trigger=3)
        return streaming_jobs.silver_stream(spark, stream, None, root)

    land(days[:5])
    run()
    land(days[5:])
    streamed = run()
    batches = spark.read.parquet(f"{root}/checkpoint/table").select("_batch").distinct().count()
    assert batches >= 3
    expected = cleaning.statistics_silver_rows(conform.conform_csv(lines))
    cols = [c for c in SILVER_COLUMNS if c != "_processed_at"]
    assert bag(streamed, cols) == bag(expected, cols)
