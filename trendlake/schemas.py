"""Declared schemas and column lists of the snapshot, category and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of a raw statistics CSV line, in file order.
CSV_COLUMNS = [
    "video_id", "trending_date", "title", "channel_title", "category_id", "publish_time", "tags",
    "views", "likes", "dislikes", "comment_count", "thumbnail_link", "comments_disabled",
    "ratings_disabled", "video_error_or_removed", "description",
]

COUNTERS = ["views", "likes", "dislikes", "comment_count"]
WHOLE_NUMBER_COLUMNS = ["category_id", "views", "likes", "dislikes", "comment_count"]
FLAGS = ["comments_disabled", "ratings_disabled", "video_error_or_removed"]
SNAPSHOT_KEY = ["video_id", "region", "trending_date_parsed"]

# Canonical snapshot: the CSV columns typed, plus the region.
CANONICAL = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("trending_date", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("publish_time", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("dislikes", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("thumbnail_link", T.StringType()),
    T.StructField("comments_disabled", T.BooleanType()),
    T.StructField("ratings_disabled", T.BooleanType()),
    T.StructField("video_error_or_removed", T.BooleanType()),
    T.StructField("description", T.StringType()),
    T.StructField("region", T.StringType()),
])
CANONICAL_COLUMNS = CANONICAL.fieldNames()

# Conformed rows carry the parsed date and a recency timestamp used to pick the latest version.
CONFORMED_COLUMNS = CANONICAL_COLUMNS + ["trending_date_parsed", "recency_ts"]

# The cleaned silver statistics table (clean_statistics).
SILVER_COLUMNS = CANONICAL_COLUMNS + [
    "trending_date_parsed", "like_ratio", "engagement_rate", "_processed_at", "_job_name"]

SILVER_SCHEMA = T.StructType(CANONICAL.fields + [
    T.StructField("trending_date_parsed", T.DateType()),
    T.StructField("like_ratio", T.DoubleType()),
    T.StructField("engagement_rate", T.DoubleType()),
    T.StructField("_processed_at", T.TimestampType()),
    T.StructField("_job_name", T.StringType()),
])
# Silver is stored by region, then trending day, so a merge rewrites only the days it touches.
SILVER_PARTITIONS = ["region", "trending_date_parsed"]

# All-text schema for reading raw statistics CSV files.
CSV_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])

_API_ITEM = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("channelTitle", T.StringType()),
        T.StructField("categoryId", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("thumbnails", T.StructType([
            T.StructField("default", T.StructType([T.StructField("url", T.StringType())]))])),
    ])),
    T.StructField("statistics", T.StructType([
        T.StructField("viewCount", T.StringType()),
        T.StructField("likeCount", T.StringType()),
        T.StructField("dislikeCount", T.StringType()),
        T.StructField("commentCount", T.StringType()),
    ])),
])

PIPELINE_METADATA = T.StructType([
    T.StructField("ingestion_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("ingestion_timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("item_count", T.LongType()),
])

# One fetched "most popular" document, as stored in a raw JSON file.
API_DOCUMENT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("items", T.ArrayType(_API_ITEM)),
    T.StructField("_pipeline_metadata", PIPELINE_METADATA),
])

_CATEGORY_ITEM = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("channelId", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("assignable", T.BooleanType()),
        T.StructField("localizedTitle", T.StringType()),
    ])),
])

# One category list document, as stored in a raw JSON file.
CATEGORY_DOCUMENT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("items", T.ArrayType(_CATEGORY_ITEM)),
    T.StructField("_pipeline_metadata", PIPELINE_METADATA),
])

# Silver category rows (clean_reference_data).
CATEGORY_SILVER_COLUMNS = [
    "kind", "etag", "id", "snippet_channelId", "snippet_title", "snippet_assignable",
    "snippet_localizedTitle", "_ingestion_timestamp", "_source_file", "region"]

# Names of the published tables.
SILVER_STATISTICS_TABLE = "clean_statistics"
SILVER_CATEGORIES_TABLE = "clean_reference_data"
GOLD_TABLES = ["trending_analytics", "channel_analytics", "category_analytics"]
