"""Reports over the raw feeds: validation, quarantine, duplicates, lateness, parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions import (has_fraction, path_segment_value, region_key, trend_date, utc_date,
                                 whole_number)
from trendlake.operators.cleaning import latest_per_key
from trendlake.operators.conform import conform_api, conform_csv
from trendlake.schemas import CSV_COLUMNS, SNAPSHOT_KEY, WHOLE_NUMBER_COLUMNS

# Every region the ingestion fetches.
ALL_REGIONS = ["us", "gb", "ca", "de", "fr", "in", "jp", "kr", "mx", "ru"]
MAX_VIEWS = 50_000_000_000


def quarantine_reasons(lines: DataFrame, regions=ALL_REGIONS, max_views: int = MAX_VIEWS) -> DataFrame:
    """Raw CSV lines with the sorted array of rules they break (empty when good)."""
    views = whole_number("views")
    bad_counter = F.lit(False)
    for c in WHOLE_NUMBER_COLUMNS:
        text = F.trim(F.col(c))
        bad_counter = bad_counter | (text.isNotNull() & (text != "") & whole_number(c).isNull())
    reasons = F.array_compact(F.array(
        F.when(F.col("video_id").isNull() | (F.col("video_id") == ""), F.lit("null_key")),
        F.when(~F.coalesce(region_key("region").isin(list(regions)), F.lit(False)), F.lit("bad_region")),
        F.when(trend_date("trending_date").isNull(), F.lit("bad_date")),
        F.when(bad_counter, F.lit("bad_counter")),
        F.when(views < 0, F.lit("negative_views")),
        F.when(views > F.lit(max_views), F.lit("views_over_max"))))
    return lines.withColumn("reasons", F.array_sort(reasons))


def quarantine_bad_rows(lines: DataFrame) -> DataFrame:
    """The failing lines with their raw identity columns and reason codes."""
    return (quarantine_reasons(lines).where(F.size("reasons") > 0)
            .select("video_id", "region", "trending_date", "source_file", "landed_at", "reasons"))


def counter_cast_profile(lines: DataFrame) -> DataFrame:
    """One row per numeric text column: how its values parse.

    All five columns are profiled in a single aggregation (one scan); the
    one-row result is then unpivoted.
    """
    aggs = []
    for c in WHOLE_NUMBER_COLUMNS:
        raw = F.col(c)
        parsed = whole_number(c)
        empty = raw.isNotNull() & (F.trim(raw) == "")
        aggs += [
            F.count_if(raw.isNull()).alias(f"{c}__null_values"),
            F.count_if(empty).alias(f"{c}__empty_values"),
            F.count_if(raw.isNotNull() & ~empty & parsed.isNull()).alias(f"{c}__unparseable"),
            F.count_if(parsed.isNotNull() & has_fraction(c)).alias(f"{c}__fractional"),
            F.count_if(parsed < 0).alias(f"{c}__negative"),
            F.count_if(parsed.isNotNull()).alias(f"{c}__parsed"),
        ]
    one = lines.agg(*aggs)
    measures = ["null_values", "empty_values", "unparseable", "fractional", "negative", "parsed"]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              *[F.col(f"{c}__{m}").alias(m) for m in measures])
                     for c in WHOLE_NUMBER_COLUMNS])
    return one.select(F.inline(rows))


def duplicate_snapshots(lines: DataFrame) -> DataFrame:
    """Snapshot keys that arrive more than once, with exact repeats and versions.

    Counted in three aggregation steps (full rows, raw versions, keys), each a
    partial/final hash aggregate, so a repeated key never collects its lines.
    """
    raw_cols = CSV_COLUMNS + ["region"]
    # the conformed key, computed next to the raw text it came from
    with_key = lines.where(F.col("video_id").isNotNull()).select(
        *[F.col(c) for c in raw_cols], "source_file", "landed_at",
        region_key("region").alias("_region"), trend_date("trending_date").alias("_date"))
    key = ["video_id", "_region", "_date"]
    version_cols = [c for c in raw_cols if c != "video_id"]
    full = with_key.groupBy(*key, *version_cols, "source_file", "landed_at").agg(F.count(F.lit(1)).alias("_n"))
    versions = full.groupBy(*key, *version_cols).agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_full"),
        F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last"))
    per_key = versions.groupBy(*key).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"), F.sum("_full").alias("_full"),
        F.min("_first").alias("first_landed"), F.max("_last").alias("last_landed"))
    return per_key.where(F.col("rows") > 1).select(
        "video_id", F.col("_region").alias("region"), F.col("_date").alias("trending_date_parsed"),
        "rows", "versions", (F.col("rows") - F.col("_full")).alias("exact_repeats"),
        "first_landed", "last_landed")


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Lines per region and days between the trending date and the landing date."""
    conformed = conform_csv(lines)
    dated = conformed.where(F.col("trending_date_parsed").isNotNull()).withColumn(
        "lateness_days", F.datediff(utc_date("recency_ts"), F.col("trending_date_parsed")))
    return dated.groupBy("region", "lateness_days").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos"))


def document_validation(documents: DataFrame) -> DataFrame:
    """Per fetched document: declared vs actual items, repeated ids, items without statistics."""
    ids = F.transform(F.filter("items", lambda x: x["id"].isNotNull()), lambda x: x["id"])
    actual = F.array_size("items").cast("bigint")
    declared = F.col("_pipeline_metadata.item_count")
    status = (F.when(F.coalesce(actual, F.lit(0)) == 0, F.lit("no_items"))
              .when(~declared.eqNullSafe(actual), F.lit("count_mismatch")).otherwise(F.lit("ok")))
    return documents.select(
        "path", declared.alias("declared_items"), actual.alias("actual_items"),
        F.coalesce(F.size(ids) - F.size(F.array_distinct(ids)), F.lit(0)).cast("bigint").alias("repeated_ids"),
        F.coalesce(F.size(F.filter("items", lambda x: x["statistics"].isNull())), F.lit(0))
        .cast("bigint").alias("missing_statistics"),
        status.alias("status"))


def normalised_title(c="channel_title"):
    """Channel title with outer white space trimmed, inner runs collapsed, lower-cased."""
    t = F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(t, r"(?U)\s+", " "))


def channel_title_variants(lines: DataFrame) -> DataFrame:
    """Normalised channel names written in two or more distinct ways.

    Lines are first counted per raw title, so each variant is one row before
    the names are grouped.
    """
    per_title = lines.where(F.col("channel_title").isNotNull()).groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("_n"))
    grouped = per_title.groupBy(normalised_title().alias("normalised_title")).agg(
        F.sort_array(F.collect_list("channel_title")).alias("variants"), F.sum("_n").alias("rows"))
    return grouped.where(F.size("variants") >= 2)


def latest_per_feed(conformed: DataFrame) -> DataFrame:
    """One row per snapshot key of one feed: the latest recency, then the greatest row."""
    keyed = conformed.where(F.col("video_id").isNotNull())
    tie = [c for c in keyed.columns if c != "recency_ts"]
    return latest_per_key(keyed, SNAPSHOT_KEY, "recency_ts", tie)


def feed_overlap(csv_lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Keys reported by both feeds, with both view counts and their difference."""
    csv_rows = latest_per_feed(conform_csv(csv_lines)).select(*SNAPSHOT_KEY, F.col("views").alias("csv_views"))
    api_rows = latest_per_feed(conform_api(documents)).select(
        *[F.col(c).alias(f"_a_{c}") for c in SNAPSHOT_KEY], F.col("views").alias("api_views"))
    cond = [csv_rows[c].eqNullSafe(api_rows[f"_a_{c}"]) for c in SNAPSHOT_KEY]
    joined = csv_rows.join(api_rows, cond, "inner")
    return joined.select(*SNAPSHOT_KEY, "csv_views", "api_views",
                         (F.col("api_views") - F.col("csv_views")).alias("views_diff"))


def partition_summary(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Files and rows per raw partition (region/date/hour) of both statistics feeds."""
    csv_parts = lines.select(
        path_segment_value("source_file", "region").alias("region"),
        path_segment_value("source_file", "date").alias("date"),
        path_segment_value("source_file", "hour").alias("hour"), "source_file").groupBy(
        "region", "date", "hour").agg(F.count_distinct("source_file").alias("files"),
                                      F.count(F.lit(1)).alias("rows"))
    api_parts = documents.groupBy("region", "date", "hour").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.coalesce(F.array_size("items"), F.lit(0))).cast("bigint").alias("rows"))
    return (csv_parts.select(F.lit("csv").alias("feed"), "*")
            .unionByName(api_parts.select(F.lit("api").alias("feed"), "*")))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def sql_trend_date(e: str) -> str:
    """The snapshot-date rule in DuckDB SQL."""
    return (f"(CASE WHEN regexp_full_match({e}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{2}}') "
            f"THEN CAST(try_strptime('20' || {e}, '%Y.%d.%m') AS DATE) "
            f"WHEN regexp_full_match({e}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ].*)?', 's') "
            f"THEN CAST(try_strptime(substr({e}, 1, 10), '%Y-%m-%d') AS DATE) END)")


def sql_flag(e: str) -> str:
    t = f"lower(trim({e}, ' '))"
    return (f"(CASE WHEN {t} IN ('true', 't', 'yes', 'y', '1') THEN true "
            f"WHEN {t} IN ('false', 'f', 'no', 'n', '0') THEN false END)")


def _conformed_csv_sql() -> str:
    from trendlake.operators.categories import sql_whole_number as w
    return f"""
SELECT video_id, trending_date, title, channel_title, {w("category_id")} AS category_id, publish_time, tags,
       {w("views")} AS views, {w("likes")} AS likes, {w("dislikes")} AS dislikes,
       {w("comment_count")} AS comment_count, thumbnail_link,
       {sql_flag("comments_disabled")} AS comments_disabled, {sql_flag("ratings_disabled")} AS ratings_disabled,
       {sql_flag("video_error_or_removed")} AS video_error_or_removed, description,
       lower(trim(region, ' ')) AS region, {sql_trend_date("trending_date")} AS trending_date_parsed,
       landed_at AS recency_ts
FROM trend_csv_rows
"""


CONFORM_CSV_RECORDS_SQL = _conformed_csv_sql()

LATE_ARRIVAL_REPORT_SQL = f"""
WITH C AS ({CONFORM_CSV_RECORDS_SQL})
SELECT region, CAST(CAST(timezone('UTC', recency_ts) AS DATE) - trending_date_parsed AS INTEGER) AS lateness_days,
       count(*) AS rows, count(DISTINCT video_id) AS videos
FROM C WHERE trending_date_parsed IS NOT NULL GROUP BY ALL
"""


def _counter_cast_failures_sql() -> str:
    from trendlake.operators.categories import sql_whole_number as w
    parts = []
    for c in WHOLE_NUMBER_COLUMNS:
        empty = f"({c} IS NOT NULL AND trim({c}, ' ') = '')"
        parts.append(f"""
SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_values,
       count(*) FILTER (WHERE {empty}) AS empty_values,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {empty} AND {w(c)} IS NULL) AS unparseable,
       count(*) FILTER (WHERE {w(c)} IS NOT NULL AND contains(trim({c}, ' '), '.')) AS fractional,
       count(*) FILTER (WHERE {w(c)} < 0) AS negative,
       count(*) FILTER (WHERE {w(c)} IS NOT NULL) AS parsed
FROM trend_csv_rows""")
    return " UNION ALL ".join(parts)


COUNTER_CAST_FAILURES_SQL = _counter_cast_failures_sql()


def _quarantine_sql() -> str:
    from trendlake.operators.categories import sql_whole_number as w
    bad_counter = " OR ".join(
        f"(trim({c}, ' ') IS NOT NULL AND trim({c}, ' ') <> '' AND {w(c)} IS NULL)" for c in WHOLE_NUMBER_COLUMNS)
    regions = ", ".join(f"'{r}'" for r in ALL_REGIONS)
    return f"""
WITH R AS (
  SELECT video_id, region, trending_date, source_file, landed_at,
         list_sort(list_filter([
           CASE WHEN video_id IS NULL OR video_id = '' THEN 'null_key' END,
           CASE WHEN coalesce(lower(trim(region, ' ')) IN ({regions}), false) THEN NULL ELSE 'bad_region' END,
           CASE WHEN {sql_trend_date("trending_date")} IS NULL THEN 'bad_date' END,
           CASE WHEN {bad_counter} THEN 'bad_counter' END,
           CASE WHEN {w("views")} < 0 THEN 'negative_views' END,
           CASE WHEN {w("views")} > {MAX_VIEWS} THEN 'views_over_max' END], lambda x: x IS NOT NULL)) AS reasons
  FROM trend_csv_rows)
SELECT * FROM R WHERE len(reasons) > 0
"""


QUARANTINE_BAD_ROWS_SQL = _quarantine_sql()

DOCUMENT_VALIDATION_REPORT_SQL = """
SELECT path, _pipeline_metadata.item_count AS declared_items, CAST(len(items) AS BIGINT) AS actual_items,
       CAST(coalesce(len(list_filter(list_transform(items, lambda x: x.id), lambda i: i IS NOT NULL))
                     - len(list_distinct(list_transform(items, lambda x: x.id))), 0) AS BIGINT) AS repeated_ids,
       CAST(coalesce(len(list_filter(items, lambda x: x.statistics IS NULL)), 0) AS BIGINT) AS missing_statistics,
       CASE WHEN coalesce(len(items), 0) = 0 THEN 'no_items'
            WHEN _pipeline_metadata.item_count IS DISTINCT FROM len(items) THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM api_responses
"""

PARTITION_DISCOVERY_SUMMARY_SQL = """
SELECT 'csv' AS feed, regexp_extract('/' || source_file, '/region=([^/]*)', 1) AS region,
       regexp_extract('/' || source_file, '/date=([^/]*)', 1) AS date,
       regexp_extract('/' || source_file, '/hour=([^/]*)', 1) AS hour,
       count(DISTINCT source_file) AS files, count(*) AS rows
FROM trend_csv_rows GROUP BY ALL
UNION ALL
SELECT 'api', region, date, hour, count(*), CAST(sum(coalesce(len(items), 0)) AS BIGINT)
FROM api_responses GROUP BY ALL
"""


def _conformed_api_sql() -> str:
    from trendlake.operators.categories import sql_whole_number as w
    return f"""
SELECT item.id AS video_id, strftime(CAST(date AS DATE), '%y.%d.%m') AS trending_date,
       item.snippet.title AS title, item.snippet.channelTitle AS channel_title,
       {w("item.snippet.categoryId")} AS category_id, item.snippet.publishedAt AS publish_time,
       array_to_string(item.snippet.tags, '|') AS tags,
       {w("item.statistics.viewCount")} AS views, {w("item.statistics.likeCount")} AS likes,
       {w("item.statistics.dislikeCount")} AS dislikes, {w("item.statistics.commentCount")} AS comment_count,
       item.snippet.thumbnails."default".url AS thumbnail_link, false AS comments_disabled,
       false AS ratings_disabled, false AS video_error_or_removed, item.snippet.description AS description,
       lower(trim(region, ' ')) AS region, CAST(date AS DATE) AS trending_date_parsed,
       TRY_CAST(_pipeline_metadata.ingestion_timestamp AS TIMESTAMPTZ) AS recency_ts
FROM (SELECT region, date, _pipeline_metadata, unnest(items) AS item FROM api_responses)
"""


CONFORM_API_RECORDS_SQL = _conformed_api_sql()


def statistics_to_silver_sql(run_ts, regions=("us", "gb", "ca", "in"),
                             job_name: str = "bronze-to-silver-statistics", include_api: bool = True) -> str:
    """The raw-to-silver rows: both feeds (or only the CSV lines) conformed,
    cleaned and deduplicated."""
    from trendlake.operators.gold import sql_rounded_percentage, sql_timestamp
    from trendlake.schemas import SILVER_COLUMNS
    region_list = ", ".join(f"'{r}'" for r in regions)
    tie = ", ".join(f"{c} DESC NULLS LAST" for c in SILVER_COLUMNS if c not in ("_processed_at", "_job_name"))
    engaged = "(likes + dislikes + comment_count)"
    return f"""
WITH U AS ({CONFORM_CSV_RECORDS_SQL} {"UNION ALL " + CONFORM_API_RECORDS_SQL if include_api else ""}),
K AS (SELECT * REPLACE (coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
                        coalesce(dislikes, 0) AS dislikes, coalesce(comment_count, 0) AS comment_count)
      FROM U WHERE region IN ({region_list}) AND video_id IS NOT NULL),
R AS (SELECT *, CASE WHEN views > 0 THEN {sql_rounded_percentage("likes", "views", 4)} ELSE 0.0 END AS like_ratio,
             CASE WHEN views > 0 THEN {sql_rounded_percentage(engaged, "views", 4)} ELSE 0.0 END AS engagement_rate
      FROM K)
SELECT {", ".join(SILVER_COLUMNS[:-2])}, {sql_timestamp(run_ts)} AS _processed_at, '{job_name}' AS _job_name
FROM (SELECT *, row_number() OVER (PARTITION BY video_id, region, trending_date_parsed
                                   ORDER BY recency_ts DESC NULLS LAST, {tie}) AS _v FROM R)
WHERE _v = 1
"""


CSV_ROUNDTRIP_SCAN_SQL = f"SELECT {', '.join(CSV_COLUMNS)}, region FROM trend_csv_rows"

JSON_DOCUMENT_ROUNDTRIP_SQL = """
SELECT path, region, date, hour, kind, etag, CAST(len(items) AS BIGINT) AS item_count,
       items[1].id AS first_item_id, _pipeline_metadata.ingestion_id AS ingestion_id
FROM api_responses
"""

LAND_BRONZE_DOCUMENTS_SQL = """
WITH E AS (SELECT lower(trim(_pipeline_metadata.region, ' ')) AS region, _pipeline_metadata.ingestion_id AS ingestion_id,
                  strptime(_pipeline_metadata.ingestion_id, '%Y%m%d_%H%M%S') AS t, _pipeline_metadata.source AS source,
                  CAST(len(items) AS BIGINT) AS item_count
           FROM api_responses)
SELECT 'region=' || region || '/date=' || strftime(t, '%Y-%m-%d') || '/hour=' || strftime(t, '%H') || '/'
         || ingestion_id || '.json' AS landed_path,
       region, strftime(t, '%Y-%m-%d') AS date, strftime(t, '%H') AS hour, ingestion_id, source, item_count
FROM E
"""


def silver_replay_safe_append_sql(run_ts) -> str:
    return f"""
SELECT video_id, region, trending_date_parsed, views, likes, dislikes, comment_count, engagement_rate
FROM ({statistics_to_silver_sql(run_ts, include_api=False)})
"""


def silver_merge_upsert_sql(run_ts) -> str:
    from trendlake.schemas import SILVER_COLUMNS
    cols = ", ".join(SILVER_COLUMNS)
    tie = ", ".join(f"{c} DESC NULLS LAST" for c in SILVER_COLUMNS if c != "_processed_at")
    return f"""
WITH U AS (SELECT {cols} FROM silver_snapshots UNION ALL SELECT {cols} FROM ({statistics_to_silver_sql(run_ts)}))
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id, region, trending_date_parsed
                               ORDER BY _processed_at DESC NULLS LAST, {tie}) AS _v FROM U)
WHERE _v = 1
"""


def row_accounting_sql(regions=("us", "gb", "ca", "in")) -> str:
    region_list = ", ".join(f"'{r}'" for r in regions)
    return f"""
WITH U AS ({CONFORM_CSV_RECORDS_SQL} UNION ALL {CONFORM_API_RECORDS_SQL}),
N AS (SELECT count(*) AS read,
             count(*) FILTER (WHERE region IN ({region_list})) AS region_kept,
             count(*) FILTER (WHERE region IN ({region_list}) AND video_id IS NOT NULL) AS key_kept,
             count(DISTINCT {{'v': video_id, 'r': region, 'd': trending_date_parsed}})
               FILTER (WHERE region IN ({region_list}) AND video_id IS NOT NULL) AS deduplicated
      FROM U)
SELECT 'read' AS stage, read AS rows, CAST(0 AS BIGINT) AS removed FROM N
UNION ALL SELECT 'region_kept', region_kept, read - region_kept FROM N
UNION ALL SELECT 'key_kept', key_kept, region_kept - key_kept FROM N
UNION ALL SELECT 'deduplicated', deduplicated, key_kept - deduplicated FROM N
UNION ALL SELECT 'written', deduplicated, 0 FROM N
"""


STREAMING_REGION_DAY_SUMMARY_SQL = f"""
WITH C AS ({CONFORM_CSV_RECORDS_SQL})
SELECT region, trending_date_parsed, count(*) AS lines, count(DISTINCT video_id) AS videos, max(views) AS max_views
FROM C WHERE trending_date_parsed IS NOT NULL AND video_id IS NOT NULL
  AND timezone('UTC', recency_ts) <= CAST(trending_date_parsed AS TIMESTAMP) + INTERVAL 72 HOUR
GROUP BY region, trending_date_parsed
"""

SLIDING_LANDING_COUNTS_SQL = """
WITH W AS (SELECT date_trunc('hour', timezone('UTC', landed_at)) - k * INTERVAL 1 HOUR AS window_start,
                  lower(trim(region, ' ')) AS region, video_id
           FROM trend_csv_rows, range(6) AS t(k))
SELECT window_start, region, count(*) AS lines, count(DISTINCT video_id) AS videos FROM W GROUP BY ALL
"""

STREAMING_FETCH_FAILURE_WINDOWS_SQL = """
WITH L AS (SELECT DISTINCT * FROM fetch_log)
SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS window_start, region, count(*) AS attempts,
       count(*) FILTER (WHERE NOT ok) AS failures,
       list_sort(list(DISTINCT feed) FILTER (WHERE NOT ok)) AS feeds_failed
FROM L GROUP BY ALL HAVING count(*) FILTER (WHERE NOT ok) > 0
"""

DUPLICATE_SNAPSHOT_REPORT_SQL = f"""
WITH K AS (SELECT *, lower(trim(region, ' ')) AS _region, {sql_trend_date("trending_date")} AS _date
           FROM trend_csv_rows WHERE video_id IS NOT NULL)
SELECT video_id, _region AS region, _date AS trending_date_parsed, count(*) AS rows,
       count(DISTINCT ({', '.join(c for c in CSV_COLUMNS if c != "video_id")}, region)) AS versions,
       count(*) - count(DISTINCT ({', '.join(c for c in CSV_COLUMNS if c != "video_id")}, region, source_file,
                                  landed_at)) AS exact_repeats,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM K GROUP BY video_id, _region, _date HAVING count(*) > 1
"""


def _feed_overlap_sql() -> str:
    from trendlake.schemas import CONFORMED_COLUMNS
    tie = ", ".join(f"{c} DESC NULLS LAST" for c in CONFORMED_COLUMNS if c != "recency_ts")

    def latest(src):
        return f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, region, trending_date_parsed
                   ORDER BY recency_ts DESC NULLS LAST, {tie}) AS _v FROM ({src}) WHERE video_id IS NOT NULL) WHERE _v = 1"""
    return f"""
WITH C AS ({latest(CONFORM_CSV_RECORDS_SQL)}), A AS ({latest(CONFORM_API_RECORDS_SQL)})
SELECT C.video_id, C.region, C.trending_date_parsed, C.views AS csv_views, A.views AS api_views,
       A.views - C.views AS views_diff
FROM C JOIN A ON C.video_id IS NOT DISTINCT FROM A.video_id AND C.region IS NOT DISTINCT FROM A.region
             AND C.trending_date_parsed IS NOT DISTINCT FROM A.trending_date_parsed
"""


FEED_OVERLAP_RECONCILE_SQL = _feed_overlap_sql()

CHANNEL_TITLE_VARIANTS_SQL = """
WITH T AS (SELECT channel_title, count(*) AS n FROM trend_csv_rows WHERE channel_title IS NOT NULL GROUP BY ALL)
SELECT lower(regexp_replace(regexp_replace(channel_title, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
         AS normalised_title,
       list_sort(list(channel_title)) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM T GROUP BY 1 HAVING count(*) >= 2
"""


def daily_batches_sql(regions=("us", "gb", "ca", "in"), job_name: str = "bronze-to-silver-statistics") -> str:
    """CSV lines cleaned per landing day: deduplicated within the day, run time the end of that day."""
    from trendlake.operators.gold import sql_rounded_percentage
    from trendlake.schemas import SILVER_COLUMNS
    region_list = ", ".join(f"'{r}'" for r in regions)
    tie = ", ".join(f"{c} DESC NULLS LAST" for c in SILVER_COLUMNS if c not in ("_processed_at", "_job_name"))
    engaged = "(likes + dislikes + comment_count)"
    return f"""
WITH K AS (SELECT * REPLACE (coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
                             coalesce(dislikes, 0) AS dislikes, coalesce(comment_count, 0) AS comment_count),
                  CAST(timezone('UTC', recency_ts) AS DATE) AS _day
           FROM ({CONFORM_CSV_RECORDS_SQL}) WHERE region IN ({region_list}) AND video_id IS NOT NULL),
R AS (SELECT *, CASE WHEN views > 0 THEN {sql_rounded_percentage("likes", "views", 4)} ELSE 0.0 END AS like_ratio,
             CASE WHEN views > 0 THEN {sql_rounded_percentage(engaged, "views", 4)} ELSE 0.0 END AS engagement_rate
      FROM K)
SELECT {", ".join(SILVER_COLUMNS[:-2])},
       timezone('UTC', CAST(_day + INTERVAL 1 DAY AS TIMESTAMP)) AS _processed_at, '{job_name}' AS _job_name
FROM (SELECT *, row_number() OVER (PARTITION BY video_id, region, trending_date_parsed, _day
                                   ORDER BY recency_ts DESC NULLS LAST, {tie}) AS _v FROM R)
WHERE _v = 1
"""
