"""Conform both raw statistics feeds to one typed snapshot schema.

CSV lines arrive as text; fetched API documents nest one video per element of
``items``. Both become the canonical snapshot columns plus
``trending_date_parsed`` and ``recency_ts`` (when this version was seen), so
the rest of the pipeline does not care where a row came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions import flag, iso_instant, region_key, trend_date, whole_number
from trendlake.schemas import CONFORMED_COLUMNS, FLAGS, WHOLE_NUMBER_COLUMNS


def conform_csv(lines: DataFrame, recency_column: str = "landed_at", keep=()) -> DataFrame:
    """Type raw CSV lines: whole numbers, flags, the parsed date and the region key.

    Text columns are copied unchanged and no line is dropped. ``keep`` names further columns to carry along.
    """
    typed = {c: whole_number(c) for c in WHOLE_NUMBER_COLUMNS}
    typed.update({c: flag(c) for c in FLAGS})
    typed["region"] = region_key("region")
    typed["trending_date_parsed"] = trend_date("trending_date")
    typed["recency_ts"] = F.col(recency_column).cast("timestamp")
    return lines.withColumns(typed).select(*CONFORMED_COLUMNS, *keep)


# Where each canonical column comes from in a fetched item, as a path of field names.
API_FIELDS = {
    "video_id": ("id",),
    "title": ("snippet", "title"),
    "channel_title": ("snippet", "channelTitle"),
    "category_id": ("snippet", "categoryId"),
    "publish_time": ("snippet", "publishedAt"),
    "tags": ("snippet", "tags"),
    "views": ("statistics", "viewCount"),
    "likes": ("statistics", "likeCount"),
    "dislikes": ("statistics", "dislikeCount"),
    "comment_count": ("statistics", "commentCount"),
    "thumbnail_link": ("snippet", "thumbnails", "default", "url"),
    "description": ("snippet", "description"),
}


def _field(df: DataFrame, path) -> Column | None:
    """A field spelt nested (``a.b``), as one flat column named ``a.b``, or as ``a__b``; None if absent."""
    names = set(df.columns)
    dotted, underscored = ".".join(path), "__".join(path)
    if dotted in names and len(path) > 1:
        return F.col(f"`{dotted}`")
    if underscored in names:
        return F.col(underscored)
    dtype = df.schema
    for part in path:
        if not isinstance(dtype, T.StructType) or part not in dtype.fieldNames():
            return None
        dtype = dtype[part].dataType
    column = F.col(path[0])
    for part in path[1:]:
        column = column[part]
    return column


def conform_api_items(items: DataFrame, region_col: str = "region", date_col: str = "date",
                      ingested_col: str = "_ingested", keep=()) -> DataFrame:
    """Canonical rows from API items in any of the three spellings (nested,
    dotted or double-underscore names). ``id`` and the region are required;
    any other absent field is null (counters are zero-filled by cleaning)."""
    fields = {name: _field(items, path) for name, path in API_FIELDS.items()}
    if fields["video_id"] is None or region_col not in items.columns:
        raise ValueError("API items need an id and a region")

    def get(name):
        return fields[name] if fields[name] is not None else F.lit(None)

    tags = get("tags")
    if fields["tags"] is not None and isinstance(items.select(tags).schema[0].dataType, T.ArrayType):
        tags = F.array_join(tags, "|")
    day = F.to_date(date_col)
    return items.select(
        get("video_id").cast("string").alias("video_id"),
        F.date_format(day, "yy.dd.MM").alias("trending_date"),
        get("title").cast("string").alias("title"),
        get("channel_title").cast("string").alias("channel_title"),
        whole_number(get("category_id").cast("string")).alias("category_id"),
        get("publish_time").cast("string").alias("publish_time"),
        tags.cast("string").alias("tags"),
        *[whole_number(get(c).cast("string")).alias(c) for c in ("views", "likes", "dislikes", "comment_count")],
        get("thumbnail_link").cast("string").alias("thumbnail_link"),
        F.lit(False).alias("comments_disabled"),
        F.lit(False).alias("ratings_disabled"),
        F.lit(False).alias("video_error_or_removed"),
        get("description").cast("string").alias("description"),
        region_key(region_col).alias("region"),
        day.alias("trending_date_parsed"),
        iso_instant(ingested_col).alias("recency_ts"),
        *keep,
    )


def conform_api(documents: DataFrame, keep=()) -> DataFrame:
    """One canonical row per element of ``items`` of each fetched document.

    The snapshot date is the document's ``date`` partition, tags are joined
    with '|', flags are false and the recency is the ingestion instant.
    """
    items = documents.select(
        F.col("region"), F.col("date"),
        F.col("_pipeline_metadata.ingestion_timestamp").alias("_ingested"),
        F.explode("items").alias("item"), *keep)
    return conform_api_items(items.select("region", "date", "_ingested", "item.*", *keep), keep=keep)


def conform_all(csv_lines: DataFrame | None, documents: DataFrame | None) -> DataFrame:
    """Union of both conformed feeds (either may be absent)."""
    parts = []
    if csv_lines is not None:
        parts.append(conform_csv(csv_lines))
    if documents is not None:
        parts.append(conform_api(documents))
    if not parts:
        raise ValueError("no statistics input given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_any(df: DataFrame, keep=()) -> DataFrame:
    """Conform raw statistics of either shape, chosen from the schema: fetched
    documents (an ``items`` list), flattened or nested API items (a snippet
    title in any spelling), or else CSV lines, whose columns must all exist."""
    if "items" in df.columns:
        return conform_api(df, keep)
    if _field(df, ("snippet", "title")) is not None:
        return conform_api_items(df, keep=keep)
    return conform_csv(df, keep=keep)
