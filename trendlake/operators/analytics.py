"""Trend analytics over the latest silver snapshots.

Every function takes S (one row per video, region and date) or its named form
and returns a DataFrame. Per-video work is partitioned by video and region;
per-day work by region and date; nothing is gathered per region as a whole
except already-aggregated channel rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions import iso_instant, region_key, rounded_percentage, utc_date

DATE = "trending_date_parsed"
_VIDEO = ["video_id", "region"]


def video_trending_lifetime(dated: DataFrame) -> DataFrame:
    """Per (video, region): first/last day, days trending, peak views, views gained."""
    return dated.groupBy(*_VIDEO).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count_distinct(DATE).alias("days_trending"),
        F.max("views").alias("peak_views"),
        (F.max_by("views", DATE) - F.min_by("views", DATE)).alias("views_gained"),
        F.max_by("channel_title", DATE).alias("last_channel_title"))


def trending_streaks(dated: DataFrame) -> DataFrame:
    """Longest run of consecutive days per (video, region), its start and the run count.

    Gaps and islands: date minus its row number is constant within a run.
    """
    w = Window.partitionBy(*_VIDEO).orderBy(DATE)
    islands = dated.select(*_VIDEO, DATE).withColumn(
        "_island", F.date_sub(F.col(DATE), F.row_number().over(w)))
    runs = islands.groupBy(*_VIDEO, "_island").agg(
        F.min(DATE).alias("_start"), F.count(F.lit(1)).alias("_len"))
    return runs.groupBy(*_VIDEO).agg(
        F.min_by("_start", F.struct((-F.col("_len")).alias("l"), F.col("_start").alias("s"))).alias("streak_start"),
        F.max("_len").cast(T.IntegerType()).alias("streak_days"),
        F.count(F.lit(1)).cast(T.IntegerType()).alias("runs"))


def day_over_day_growth(dated: DataFrame) -> DataFrame:
    """Per snapshot, the change since the same video's previous trending day in the region."""
    w = Window.partitionBy(*_VIDEO).orderBy(DATE)

    def prev(c):
        return F.lag(c).over(w)

    return dated.select(
        *_VIDEO, DATE, "views",
        prev(DATE).alias("prev_date"),
        F.datediff(F.col(DATE), prev(DATE)).alias("gap_days"),
        (F.col("views") - prev("views")).alias("views_delta"),
        (F.col("likes") - prev("likes")).alias("likes_delta"),
        (F.col("comment_count") - prev("comment_count")).alias("comments_delta"))


def counter_regressions(growth: DataFrame) -> DataFrame:
    """Snapshots where views, likes or comments went down since the previous day."""
    names = F.array_compact(F.array(
        F.when(F.col("views_delta") < 0, F.lit("views")),
        F.when(F.col("likes_delta") < 0, F.lit("likes")),
        F.when(F.col("comments_delta") < 0, F.lit("comment_count"))))
    return (growth.where(F.col("prev_date").isNotNull())
            .select(*_VIDEO, DATE, "prev_date", names.alias("decreased"))
            .where(F.size("decreased") > 0))


def new_entries_per_day(dated: DataFrame) -> DataFrame:
    """Per region-day: videos, those on their first day in the region, and returning ones.

    S has one row per (video, region, date), so counting rows counts distinct videos.
    """
    first = F.min(DATE).over(Window.partitionBy(*_VIDEO))
    flagged = dated.select("region", DATE, "video_id", (F.col(DATE) == first).alias("_new"))
    return (flagged.groupBy("region", DATE).agg(
        F.count("video_id").alias("videos"),
        F.count(F.when(F.col("_new"), F.col("video_id"))).alias("new_videos"))
        .withColumn("returning_videos", F.col("videos") - F.col("new_videos")))


def cross_region_videos(dated: DataFrame) -> DataFrame:
    """Videos trending in two or more regions on the same day."""
    return (dated.groupBy("video_id", DATE).agg(
        F.sort_array(F.collect_set("region")).alias("regions"),
        F.sum("views").alias("total_views"))
        .withColumn("region_count", F.size("regions"))
        .where(F.col("region_count") >= 2)
        .select("video_id", DATE, "regions", "region_count", "total_views"))


def top_videos(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """The k most viewed videos per region-day (views desc, then video id)."""
    w = Window.partitionBy("region", DATE).orderBy(F.col("views").desc_nulls_last(),
                                                   F.col("video_id").asc_nulls_last())
    return (snapshots.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("region", DATE, "rank", "video_id", "channel_title", "views"))


def normalised_tags(tags_col="tags"):
    """Distinct normalised tags of a row: split on '|', trim, strip one pair of
    surrounding double quotes, trim, lower-case; drop empty and '[none]'."""
    def clean(piece):
        t = F.regexp_replace(piece, r"(?U)^\s+|\s+$", "")
        t = F.regexp_replace(t, r'(?s)^"(.*)"\z', "$1")
        return F.lower(F.regexp_replace(t, r"(?U)^\s+|\s+$", ""))
    pieces = F.transform(F.split(F.col(tags_col), r"\|"), clean)
    return F.array_distinct(F.filter(pieces, lambda p: (p != "") & (p != "[none]")))


def tag_frequency(snapshots: DataFrame) -> DataFrame:
    """Per (region, tag): distinct videos and rows carrying the normalised tag."""
    tagged = snapshots.select("region", "video_id", F.explode(normalised_tags()).alias("tag"))
    return tagged.groupBy("region", "tag").agg(
        F.count_distinct("video_id").alias("videos"), F.count(F.lit(1)).alias("snapshots"))


def publish_latency(dated: DataFrame) -> DataFrame:
    """Days from publication to the first trending day, per (video, region)."""
    parsed = dated.withColumn("_published", iso_instant("publish_time")).where(F.col("_published").isNotNull())
    first = parsed.groupBy(*_VIDEO).agg(
        F.min_by("_published", DATE).alias("published_at"), F.min(DATE).alias("first_trending_date"))
    return first.withColumn(
        "latency_days", F.datediff("first_trending_date", utc_date("published_at")))


def engagement_outliers(dated: DataFrame) -> DataFrame:
    """Snapshots more than three population standard deviations above their region-day mean.

    The four-place rates are summed as scaled integers, so mean and deviation
    are exact up to the final division and square root. Each region-day is
    reduced to one row before it meets its snapshots, so none is gathered in one task.
    """
    x = F.round(F.col("engagement_rate") * 10000).cast("decimal(19,0)")
    n, s1, s2 = F.count(x), F.sum(x), F.sum(x * x)
    per_day = dated.groupBy("region", DATE).agg(
        (s1.cast("double") / n / 10000.0).alias("group_mean"),
        (F.sqrt((n * s2 - s1 * s1).cast("double")) / n / 10000.0).alias("group_std"))
    return (dated.join(per_day, ["region", DATE]).where((F.col("group_std") > 0)
                        & (F.col("engagement_rate") > F.col("group_mean") + 3 * F.col("group_std")))
            .select(*_VIDEO, DATE, "engagement_rate", "group_mean", "group_std"))


def week_start(date_col=DATE):
    """The Monday on or before the date."""
    d = F.col(date_col)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def channel_weekly_rollup(dated: DataFrame) -> DataFrame:
    """Per (channel, region, ISO week): videos, trending days, rows, total and peak views."""
    return dated.withColumn("week_start", week_start()).groupBy("channel_title", "region", "week_start").agg(
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct(DATE).alias("trending_days"),
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("views").alias("total_views"),
        F.max("views").alias("peak_views"))


def video_latest_attributes(snapshots: DataFrame) -> DataFrame:
    """One record per video from its latest snapshot (date desc with nulls last,
    then processing time desc, then region asc), plus its regions and row count."""
    order = F.struct(
        F.col(DATE).isNull().alias("undated"),
        (-F.unix_date(DATE)).alias("d"),
        (-F.unix_micros("_processed_at")).alias("p"),
        F.col("region").alias("r"))
    latest = F.min_by(F.struct("title", "channel_title", "category_id", DATE), order)
    return snapshots.groupBy("video_id").agg(
        latest.alias("_latest"),
        F.sort_array(F.collect_set("region")).alias("regions"),
        F.count(F.lit(1)).alias("snapshots")).select(
        "video_id", "_latest.title", "_latest.channel_title", "_latest.category_id",
        F.col(f"_latest.{DATE}").alias("last_seen_date"), "regions", "snapshots")


def channel_category_mix(named: DataFrame) -> DataFrame:
    """How each channel's views in a region split across category names."""
    mix = named.groupBy("channel_title", "region", "category_name").agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum("views").alias("views"))
    total = F.sum("views").over(Window.partitionBy("channel_title", "region"))
    return mix.withColumn("view_share_pct", rounded_percentage(F.col("views"), total, 2))


def channel_rank_history(dated: DataFrame, k: int = 10) -> DataFrame:
    """Daily top-k channels per region by views accumulated up to each day.

    Views are summed per channel and day, then a running sum per (region,
    channel) gives the cumulative total on each day the channel was active,
    valid until its next active day. Each such row expands into the region's
    dates it covers (the per-region date lists are a small lookup), after the
    shuffle, so the channel-by-date rows are never shuffled. The top k per
    region-day are taken with a partial top-k before the final exchange.
    """
    daily = dated.groupBy("region", "channel_title", DATE).agg(F.sum("views").alias("_v"))
    w = Window.partitionBy("region", "channel_title").orderBy(DATE)
    spans = daily.select(
        "region", "channel_title", F.col(DATE).alias("_from"), F.lead(DATE).over(w).alias("_until"),
        F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_views"))
    region_dates = daily.groupBy("region").agg(F.array_sort(F.collect_set(DATE)).alias("_dates"))
    covered = spans.join(region_dates, "region").select(
        "region", "channel_title", "cumulative_views",
        F.explode(F.filter("_dates", lambda d: (d >= F.col("_from"))
                           & (F.col("_until").isNull() | (d < F.col("_until"))))).alias(DATE))
    rank_w = Window.partitionBy("region", DATE).orderBy(
        F.col("cumulative_views").desc(), F.col("channel_title").asc_nulls_last())
    return (covered.withColumn("rank", F.row_number().over(rank_w)).where(F.col("rank") <= k)
            .select("region", F.col(DATE).alias("as_of_date"), "rank", "channel_title", "cumulative_views"))


def region_overlap(dated: DataFrame) -> DataFrame:
    """Shared videos and Jaccard similarity of each region pair's trending lists per day.

    Videos are first reduced to their set of regions per day and counted per
    distinct set, so pairs are generated per distinct region set, not per video.
    """
    sets = dated.groupBy(DATE, "video_id").agg(F.array_sort(F.collect_set("region")).alias("_set"))
    set_counts = sets.groupBy(DATE, "_set").agg(F.count(F.lit(1)).alias("_n"))

    def pairs(frame, arr):
        a = frame.select("*", F.explode(arr).alias("region_a"))
        return a.select("*", F.explode(arr).alias("region_b")).where(F.col("region_a") < F.col("region_b"))

    shared = pairs(set_counts, F.col("_set")).groupBy(DATE, "region_a", "region_b").agg(
        F.sum("_n").alias("shared"))
    per_region = dated.groupBy(DATE, "region").agg(F.count_distinct("video_id").alias("_videos"))
    present = per_region.groupBy(DATE).agg(
        F.array_sort(F.collect_list(F.struct("region", "_videos"))).alias("_regions"))
    all_pairs = (present.select(DATE, F.explode("_regions").alias("a"), "_regions")
                 .select(DATE, "a", F.explode("_regions").alias("b"))
                 .where(F.col("a.region") < F.col("b.region"))
                 .select(DATE, F.col("a.region").alias("region_a"), F.col("b.region").alias("region_b"),
                         (F.col("a._videos") + F.col("b._videos")).alias("_both")))
    joined = all_pairs.join(shared, [DATE, "region_a", "region_b"], "left").fillna(0, ["shared"])
    return joined.select(
        DATE, "region_a", "region_b", "shared",
        (F.col("_both") - F.col("shared")).alias("union_count"),
        (F.col("shared") / (F.col("_both") - F.col("shared"))).alias("jaccard"))


def disabled_flags(snapshots: DataFrame) -> DataFrame:
    """Per region-day: snapshots and how many had each flag set."""
    return snapshots.groupBy("region", DATE).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("comments_disabled") == F.lit(True)).alias("comments_disabled"),
        F.count_if(F.col("ratings_disabled") == F.lit(True)).alias("ratings_disabled"),
        F.count_if(F.col("video_error_or_removed") == F.lit(True)).alias("removed"))


def views_rollup(named: DataFrame) -> DataFrame:
    """Views and rows by (region, category name), per region and in total (a ROLLUP)."""
    level = F.grouping_id("region", "category_name")
    rolled = named.rollup("region", "category_name").agg(
        level.alias("_g"), F.count(F.lit(1)).alias("snapshots"), F.sum("views").alias("total_views"))
    return rolled.select(
        F.when(F.col("_g") == 0, F.lit("region_category")).when(F.col("_g") == 1, F.lit("region"))
        .otherwise(F.lit("total")).alias("level"),
        "region", "category_name", "snapshots", "total_views")


def category_share_momentum(shares: DataFrame) -> DataFrame:
    """Day-over-day change of each category's share of regional views."""
    w = Window.partitionBy("category_name", "category_id", "region").orderBy(DATE)
    return (shares.where(F.col(DATE).isNotNull()).select(
        "category_name", "category_id", "region", DATE, "view_share_pct",
        F.lag(DATE).over(w).alias("prev_date"),
        F.lag("view_share_pct").over(w).alias("prev_share"))
        .withColumn("share_change", F.col("view_share_pct") - F.col("prev_share")))


def category_coverage_gaps(snapshots: DataFrame, dimension: DataFrame) -> DataFrame:
    """Category ids used by snapshots that the region's dimension does not name."""
    named = dimension.where(F.col("category_name").isNotNull()).select("category_id", "region").distinct()
    used = snapshots.where(F.col("category_id").isNotNull())
    missing = used.join(named, ["category_id", "region"], "left_anti")
    return missing.groupBy("category_id", "region").agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum("views").alias("views"),
        F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"))


# ---------------------------------------------------------------- approximate

def approx_unique_daily(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct channels and videos per region-day."""
    return snapshots.groupBy("region", DATE).agg(
        F.approx_count_distinct("channel_title", rsd).cast("double").alias("approx_channels"),
        F.approx_count_distinct("video_id", rsd).cast("double").alias("approx_videos"))


def approx_view_quantiles(snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of views per region (rank error about 1/accuracy)."""
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return snapshots.groupBy("region").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "region", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def heavy_hitter_channels(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Channels with at least ``min_share`` of a region's lines.

    Counted with a partial (map-side) aggregation per (region, channel), so a
    dominant channel is reduced before the shuffle; the counts are exact, which
    is within any error bound. A region's total is the sum of its channels' counts, so
    the lines are read once.
    """
    keyed = lines.select(region_key("region").alias("region"), "channel_title")
    per_channel = keyed.groupBy("region", "channel_title").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = F.sum("approx_lines").over(Window.partitionBy("region"))
    return (per_channel.withColumn("_n", total)
            .where(F.col("channel_title").isNotNull() & (F.col("approx_lines") >= F.lit(min_share) * F.col("_n")))
            .select("region", "channel_title", "approx_lines"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def _over_latest(body: str) -> str:
    from trendlake.operators.cleaning import LATEST_SNAPSHOTS_SQL
    return f"WITH S AS ({LATEST_SNAPSHOTS_SQL}), SD AS (SELECT * FROM S WHERE trending_date_parsed IS NOT NULL) {body}"


def _over_named(body: str) -> str:
    from trendlake.operators.categories import with_named_inputs
    return with_named_inputs(body)


VIDEO_TRENDING_LIFETIME_SQL = _over_latest("""
SELECT video_id, region, min(trending_date_parsed) AS first_date, max(trending_date_parsed) AS last_date,
       count(DISTINCT trending_date_parsed) AS days_trending, max(views) AS peak_views,
       arg_max(views, trending_date_parsed) - arg_min(views, trending_date_parsed) AS views_gained,
       arg_max(channel_title, trending_date_parsed) AS last_channel_title
FROM SD GROUP BY video_id, region
""")

TRENDING_STREAKS_SQL = _over_latest("""
, I AS (SELECT video_id, region, trending_date_parsed,
               trending_date_parsed - CAST(row_number() OVER (PARTITION BY video_id, region
                                          ORDER BY trending_date_parsed) AS INTEGER) AS island FROM SD),
R AS (SELECT video_id, region, island, min(trending_date_parsed) AS s, count(*) AS n FROM I
      GROUP BY video_id, region, island)
SELECT video_id, region, arg_min(s, (-n, s)) AS streak_start, CAST(max(n) AS INTEGER) AS streak_days,
       CAST(count(*) AS INTEGER) AS runs
FROM R GROUP BY video_id, region
""")

DAY_OVER_DAY_VIEW_GROWTH_SQL = _over_latest("""
SELECT video_id, region, trending_date_parsed, views,
       lag(trending_date_parsed) OVER w AS prev_date,
       CAST(trending_date_parsed - lag(trending_date_parsed) OVER w AS INTEGER) AS gap_days,
       views - lag(views) OVER w AS views_delta, likes - lag(likes) OVER w AS likes_delta,
       comment_count - lag(comment_count) OVER w AS comments_delta
FROM SD WINDOW w AS (PARTITION BY video_id, region ORDER BY trending_date_parsed)
""")

COUNTER_REGRESSIONS_SQL = _over_latest("""
, G AS (SELECT video_id, region, trending_date_parsed, lag(trending_date_parsed) OVER w AS prev_date,
               views - lag(views) OVER w AS dv, likes - lag(likes) OVER w AS dl,
               comment_count - lag(comment_count) OVER w AS dc
        FROM SD WINDOW w AS (PARTITION BY video_id, region ORDER BY trending_date_parsed))
SELECT video_id, region, trending_date_parsed, prev_date,
       list_filter([CASE WHEN dv < 0 THEN 'views' END, CASE WHEN dl < 0 THEN 'likes' END,
                    CASE WHEN dc < 0 THEN 'comment_count' END], lambda x: x IS NOT NULL) AS decreased
FROM G WHERE prev_date IS NOT NULL AND (dv < 0 OR dl < 0 OR dc < 0)
""")

NEW_ENTRIES_PER_DAY_SQL = _over_latest("""
, F AS (SELECT *, min(trending_date_parsed) OVER (PARTITION BY video_id, region) AS first FROM SD)
SELECT region, trending_date_parsed, count(DISTINCT video_id) AS videos,
       count(DISTINCT video_id) FILTER (WHERE trending_date_parsed = first) AS new_videos,
       count(DISTINCT video_id) - count(DISTINCT video_id) FILTER (WHERE trending_date_parsed = first)
         AS returning_videos
FROM F GROUP BY region, trending_date_parsed
""")

CROSS_REGION_TRENDING_VIDEOS_SQL = _over_latest("""
SELECT video_id, trending_date_parsed, list_sort(list(DISTINCT region)) AS regions,
       CAST(count(DISTINCT region) AS INTEGER) AS region_count, CAST(sum(views) AS BIGINT) AS total_views
FROM SD GROUP BY video_id, trending_date_parsed HAVING count(DISTINCT region) >= 2
""")

TOP_VIDEOS_PER_REGION_DAY_SQL = _over_latest("""
SELECT region, trending_date_parsed, rank, video_id, channel_title, views FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region, trending_date_parsed
                                    ORDER BY views DESC NULLS LAST, video_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM S) WHERE rank <= 5
""")

DISABLED_FLAGS_SUMMARY_SQL = _over_latest("""
SELECT region, trending_date_parsed, count(*) AS snapshots,
       count(*) FILTER (WHERE comments_disabled) AS comments_disabled,
       count(*) FILTER (WHERE ratings_disabled) AS ratings_disabled,
       count(*) FILTER (WHERE video_error_or_removed) AS removed
FROM S GROUP BY region, trending_date_parsed
""")

CHANNEL_WEEKLY_ROLLUP_SQL = _over_latest("""
SELECT channel_title, region, CAST(date_trunc('week', trending_date_parsed) AS DATE) AS week_start,
       count(DISTINCT video_id) AS videos, count(DISTINCT trending_date_parsed) AS trending_days,
       count(*) AS snapshots, CAST(sum(views) AS BIGINT) AS total_views, max(views) AS peak_views
FROM SD GROUP BY channel_title, region, week_start
""")

VIDEO_LATEST_ATTRIBUTES_SQL = _over_latest("""
, L AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY trending_date_parsed DESC NULLS LAST,
                                     _processed_at DESC, region ASC) AS _r FROM S),
A AS (SELECT video_id, list_sort(list(DISTINCT region)) AS regions, count(*) AS snapshots FROM S GROUP BY video_id)
SELECT L.video_id, title, channel_title, category_id, trending_date_parsed AS last_seen_date, regions, snapshots
FROM L JOIN A USING (video_id) WHERE _r = 1
""")

TAG_FREQUENCY_BY_REGION_SQL = _over_latest("""
, P AS (SELECT region, video_id, _row, lower(trim(regexp_replace(trim(p, ' \t\n\r'), '^"(.*)"$', '\\1', 's'),
                                                 ' \t\n\r')) AS tag
        FROM (SELECT *, row_number() OVER () AS _row, unnest(string_split(tags, '|')) AS p FROM S)),
T AS (SELECT DISTINCT region, video_id, _row, tag FROM P WHERE tag <> '' AND tag <> '[none]')
SELECT region, tag, count(DISTINCT video_id) AS videos, count(*) AS snapshots FROM T GROUP BY region, tag
""")

def _channel_category_mix_sql() -> str:
    from trendlake.operators.gold import sql_rounded_percentage
    return _over_named(f"""
, M AS (SELECT channel_title, region, category_name, count(*) AS snapshots, CAST(sum(views) AS BIGINT) AS views
        FROM N GROUP BY channel_title, region, category_name)
SELECT *, {sql_rounded_percentage("views", "sum(views) OVER (PARTITION BY channel_title, region)", 2)}
       AS view_share_pct FROM M
""")


CHANNEL_CATEGORY_MIX_SQL = _channel_category_mix_sql()

VIEWS_ROLLUP_REGION_CATEGORY_SQL = _over_named("""
SELECT CASE grouping(region, category_name) WHEN 0 THEN 'region_category' WHEN 1 THEN 'region' ELSE 'total' END
         AS level, region, category_name, count(*) AS snapshots, CAST(sum(views) AS BIGINT) AS total_views
FROM N GROUP BY ROLLUP (region, category_name)
""")

CATEGORY_COVERAGE_GAPS_SQL = _over_named("""
SELECT category_id, region, count(*) AS snapshots, CAST(sum(views) AS BIGINT) AS views,
       min(trending_date_parsed) AS first_date, max(trending_date_parsed) AS last_date
FROM S WHERE category_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM D WHERE D.category_id = S.category_id AND D.region = S.region AND D.category_name IS NOT NULL)
GROUP BY category_id, region
""")

REGION_OVERLAP_DAILY_SQL = _over_latest("""
, R AS (SELECT DISTINCT trending_date_parsed, region, video_id FROM SD),
C AS (SELECT trending_date_parsed, region, count(*) AS n FROM R GROUP BY ALL),
P AS (SELECT a.trending_date_parsed, a.region AS region_a, b.region AS region_b, a.n + b.n AS both_n
      FROM C a JOIN C b ON a.trending_date_parsed = b.trending_date_parsed AND a.region < b.region),
X AS (SELECT a.trending_date_parsed, a.region AS region_a, b.region AS region_b, count(*) AS shared
      FROM R a JOIN R b ON a.trending_date_parsed = b.trending_date_parsed AND a.video_id = b.video_id
                       AND a.region < b.region GROUP BY ALL)
SELECT P.trending_date_parsed, P.region_a, P.region_b, coalesce(shared, 0) AS shared,
       both_n - coalesce(shared, 0) AS union_count,
       CAST(coalesce(shared, 0) AS DOUBLE) / (both_n - coalesce(shared, 0)) AS jaccard
FROM P LEFT JOIN X USING (trending_date_parsed, region_a, region_b)
""")

CHANNEL_RANK_HISTORY_SQL = _over_latest("""
, DT AS (SELECT DISTINCT region, trending_date_parsed AS d FROM SD),
CH AS (SELECT region, channel_title, trending_date_parsed, CAST(sum(views) AS BIGINT) AS v FROM SD GROUP BY ALL),
CUM AS (SELECT DT.region, DT.d, CH.channel_title, CAST(sum(CH.v) AS BIGINT) AS cumulative_views
        FROM DT JOIN CH ON DT.region = CH.region AND CH.trending_date_parsed <= DT.d
        GROUP BY DT.region, DT.d, CH.channel_title)
SELECT region, d AS as_of_date, rank, channel_title, cumulative_views FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region, d ORDER BY cumulative_views DESC,
                                    channel_title ASC NULLS LAST) AS INTEGER) AS rank FROM CUM)
WHERE rank <= 10
""")

# The same with the views of the day itself.
CHANNEL_RANK_HISTORY_WITH_DAY_SQL = _over_latest("""
, DT AS (SELECT DISTINCT region, trending_date_parsed AS d FROM SD),
CUM AS (SELECT DT.region, DT.d AS as_of_date, SD.channel_title, CAST(sum(SD.views) AS BIGINT) AS cumulative_views,
               CAST(coalesce(sum(SD.views) FILTER (WHERE SD.trending_date_parsed = DT.d), 0) AS BIGINT) AS day_views
        FROM DT JOIN SD ON DT.region = SD.region AND SD.trending_date_parsed <= DT.d
        GROUP BY DT.region, DT.d, SD.channel_title)
SELECT region, as_of_date,
       CAST(row_number() OVER (PARTITION BY region, as_of_date ORDER BY cumulative_views DESC, channel_title ASC NULLS LAST) AS INTEGER) AS rank,
       channel_title, cumulative_views, day_views
FROM CUM QUALIFY rank <= 10
""")

ENGAGEMENT_OUTLIERS_SQL = _over_latest("""
, X AS (SELECT *, CAST(round(engagement_rate * 10000) AS HUGEINT) AS x FROM SD),
G AS (SELECT *, count(x) OVER d AS n, sum(x) OVER d AS s1, sum(x * x) OVER d AS s2 FROM X
      WINDOW d AS (PARTITION BY region, trending_date_parsed)),
M AS (SELECT *, CAST(s1 AS DOUBLE) / n / 10000.0 AS group_mean,
             sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE)) / n / 10000.0 AS group_std FROM G)
SELECT video_id, region, trending_date_parsed, engagement_rate, group_mean, group_std FROM M
WHERE group_std > 0 AND engagement_rate > group_mean + 3 * group_std
""")

PUBLISH_TO_TREND_LATENCY_SQL = _over_latest("""
, P AS (SELECT *, TRY_CAST(publish_time AS TIMESTAMPTZ) AS published FROM SD),
F AS (SELECT video_id, region, arg_min(published, trending_date_parsed) AS published_at,
             min(trending_date_parsed) AS first_trending_date
      FROM P WHERE published IS NOT NULL GROUP BY video_id, region)
SELECT video_id, region, published_at, first_trending_date,
       CAST(first_trending_date - CAST(timezone('UTC', published_at) AS DATE) AS INTEGER) AS latency_days
FROM F
""")


def category_share_momentum_sql(run_ts) -> str:
    from trendlake.operators.gold import category_view_share_sql
    return f"""
WITH V AS ({category_view_share_sql(run_ts)})
SELECT category_name, category_id, region, trending_date_parsed, view_share_pct,
       lag(trending_date_parsed) OVER w AS prev_date, lag(view_share_pct) OVER w AS prev_share,
       view_share_pct - lag(view_share_pct) OVER w AS share_change
FROM V WHERE trending_date_parsed IS NOT NULL
WINDOW w AS (PARTITION BY category_name, category_id, region ORDER BY trending_date_parsed)
"""
