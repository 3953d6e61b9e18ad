"""The three gold tables kept current from the changes of each merge into silver.

Saved partial results take additions and withdrawals. Sums can be added to and
taken from. Distinct counts and maxima can't, so the number of snapshots with each
value is saved, and a value whose number reaches zero is gone.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import gold
from trendlake.operators.categories import with_category_names
from trendlake.operators.cleaning import as_timestamp
from trendlake.plans.gold_releases import current_release, publish_release, release_rows
from trendlake.plans.silver_table import merge_into_table, silver_table
from trendlake.plans.statistics_job import in_partitions, merge_latest, touched_partitions
from trendlake.schemas import GOLD_TABLES
from trendlake.sinks.catalog import point_partitions

DAY = ["region", "trending_date_parsed"]
# What gold needs of a snapshot, and the number of equal snapshots that came (or, below zero, went).
SNAPSHOT = ["region", "trending_date_parsed", "channel_title", "category_id", "video_id"]
MEASURES = ["views", "likes", "dislikes", "comment_count", "like_ratio", "engagement_rate"]
RATIOS = ["like_ratio", "engagement_rate"]

# Parts in which a region's channels are saved. It can't change once there are saved results.
CHANNEL_PARTS = 16
# Kinds of saved rows: sums, numbers of snapshots for each view count and video, and the merges taken in.
SUMS, VALUES, MERGE = "sums", "values", "merge"
SAVED_KEY = ["region", "part", "kind", "trending_date_parsed", "channel_title", "category_id", "video_id", "views", "merge_id"]
SAVED = ("kind string, trending_date_parsed date, channel_title string, category_id bigint, video_id string, views bigint, merge_id string, "
         "n bigint, " + ", ".join(f"sum_{c} decimal(38,0)" for c in MEASURES) + ", region string, part string")
TABLE_KEYS = {
    "trending_analytics": DAY,
    "channel_analytics": ["region", "channel_title"],
    "category_analytics": [*DAY, "category_id", "category_name"],
}


def _day_part() -> Column:
    return F.concat(F.lit("day "), F.coalesce(F.col("trending_date_parsed").cast("string"), F.lit("unknown")))


def _channel_part() -> Column:
    return F.concat(F.lit("channels "), F.pmod(F.xxhash64("channel_title"), F.lit(CHANNEL_PARTS)).cast("string"))


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What gold has to add (``n`` above 0) and withdraw (below 0) when silver goes from ``before`` to ``after``."""
    columns = [*SNAPSHOT, *MEASURES]
    both = after.select(*columns, F.lit(1).alias("n")).unionByName(before.select(*columns, F.lit(-1).alias("n")))
    return both.groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0")


def merge_and_note_changes(spark: SparkSession, name: str, new_rows: DataFrame, folder: str) -> tuple[DataFrame, str]:
    """Merge stored rows into the silver table ``name``; returns the changes for gold and the merge's id.

    The changes are written before silver changes, so a refresh that fails can
    be repeated with them.
    """
    touched, merge_id = touched_partitions(new_rows), uuid.uuid4().hex
    path = f"{folder.rstrip('/')}/changes-{merge_id}"
    old = in_partitions(silver_table(spark, name), touched)
    changes = snapshot_changes(old, merge_latest(old, new_rows))
    changes.write.parquet(path)
    merge_into_table(spark, name, new_rows, folder, touched)
    return spark.read.schema(changes.schema).parquet(path), merge_id


def create_saved_results(spark: SparkSession, name: str, folder: str) -> str:
    """An empty table of partial results, stored by region and by day or part of the channels."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    location = folder.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({SAVED}) USING parquet PARTITIONED BY (region, part) LOCATION '{location}/empty'")
    return name


def _contributions(changes: DataFrame, merge_id: str) -> DataFrame:
    """The rows of the saved table that the changes add up to."""
    def entry(part: Column, kind: str, *kept: str) -> Column:
        types = {"trending_date_parsed": "date", "channel_title": "string", "category_id": "bigint", "video_id": "string", "views": "bigint"}
        sums = [F.when(F.lit(kind == SUMS), F.round(F.col(c) * (10_000 if c in RATIOS else 1)).cast("decimal(38,0)") * F.col("n")).cast("decimal(38,0)")
                .alias(f"sum_{c}") for c in MEASURES]
        return F.struct(part.alias("part"), F.lit(kind).alias("kind"), *[
            (F.col(c) if c in kept else F.lit(None)).cast(t).alias(c) for c, t in types.items()],
            F.lit(merge_id if kind == MERGE else None).cast("string").alias("merge_id"), F.col("n"), *sums)

    cell = ["trending_date_parsed", "channel_title", "category_id"]
    entries = F.array(entry(_day_part(), SUMS, *cell), entry(_day_part(), VALUES, "trending_date_parsed", "views"),
                      entry(_channel_part(), SUMS, *cell), entry(_channel_part(), VALUES, "channel_title", "video_id", "views"),
                      entry(_day_part(), MERGE), entry(_channel_part(), MERGE))
    return changes.select("region", F.explode(entries).alias("_e")).select("region", "_e.*")


def _touched(changes: DataFrame) -> DataFrame:
    """The (region, part) pairs of the saved table that the changes reach."""
    return changes.select("region", F.explode(F.array(_day_part(), _channel_part())).alias("part")).distinct()


def _in_parts(table: DataFrame, touched: list[tuple]) -> DataFrame:
    """The rows of the saved table in the given partitions; the scan skips all others."""
    parts: dict = {}
    for region, part in touched:
        parts.setdefault(region, []).append(part)
    return table.where(functools.reduce(lambda a, b: a | b, [
        F.col("region").eqNullSafe(F.lit(region)) & F.col("part").isin(found) for region, found in parts.items()], F.lit(False)))


def take_in(spark: SparkSession, name: str, changes: DataFrame, merge_id: str, folder: str) -> list[tuple]:
    """Add the changes of a merge to the saved results; returns the (region, part) partitions that they reach.

    Each partition notes the merges it has taken in, in the same step as their
    results. So a merge given again, whole or after a failure halfway, counts once.
    """
    touched = [tuple(r) for r in _touched(changes).collect()]      # one entry for each partition
    saved = _in_parts(spark.table(name), touched)
    has = {tuple(r) for r in saved.where((F.col("kind") == MERGE) & (F.col("merge_id") == merge_id)).select("region", "part").collect()}
    todo = [t for t in touched if t not in has]
    if not todo:
        return touched
    both = _in_parts(spark.table(name), todo).unionByName(_in_parts(_contributions(changes, merge_id), todo))
    merged = both.groupBy(*SAVED_KEY).agg(F.sum("n").alias("n"), *[F.sum(f"sum_{c}").cast("decimal(38,0)").alias(f"sum_{c}") for c in MEASURES])
    written = f"{folder.rstrip('/')}/saved-{uuid.uuid4().hex[:12]}"
    (merged.where((F.col("n") != 0) | (F.col("kind") == MERGE)).hint("rebalance", "region", "part")
     .write.partitionBy("region", "part").parquet(written))
    point_partitions(spark, name, written)
    return touched


def _total(measure: str) -> Column:
    return F.sum(f"sum_{measure}").cast("bigint")


def _mean(measure: str) -> Column:
    mean = F.try_divide(F.sum(f"sum_{measure}").cast("double"), F.sum(F.when(F.col("kind") == SUMS, F.col("n"))))
    return mean / F.lit(10_000.0) if measure in RATIOS else mean


def gold_from_saved(saved: DataFrame, dimension: DataFrame, run_ts) -> dict[str, DataFrame]:
    """Gold rows of the days and channels in ``saved``; channels without their ranks."""
    named = with_category_names(saved, dimension)
    days, channels = (named.where(F.col("part").startswith(p) & (F.col("kind") != MERGE)) for p in ("day ", "channels "))
    snapshots = F.sum(F.when(F.col("kind") == SUMS, F.col("n")))
    stamp = as_timestamp(run_ts)
    daily = days.groupBy(*DAY).agg(
        snapshots.alias("total_videos"), _total("views").alias("total_views"), _total("likes").alias("total_likes"),
        _total("dislikes").alias("total_dislikes"), _total("comment_count").alias("total_comments"), _mean("views").alias("avg_views_per_video"),
        _mean("like_ratio").alias("avg_like_ratio"), _mean("engagement_rate").alias("avg_engagement_rate"), F.max("views").alias("max_views"),
        F.count_distinct("channel_title").alias("unique_channels"), F.count_distinct("category_id").alias("unique_categories"))
    per_channel = channels.groupBy("channel_title", "region").agg(
        F.count_distinct("video_id").alias("total_videos"), _total("views").alias("total_views"), _total("likes").alias("total_likes"),
        _total("comment_count").alias("total_comments"), _mean("views").alias("avg_views_per_video"),
        _mean("engagement_rate").alias("avg_engagement_rate"), F.max("views").alias("peak_views"),
        F.coalesce(F.sum(F.when(F.col("trending_date_parsed").isNotNull(), F.col("n"))), F.lit(0)).alias("times_trending"),
        F.min("trending_date_parsed").alias("first_trending"), F.max("trending_date_parsed").alias("last_trending"),
        F.sort_array(F.collect_set("category_name")).alias("categories"))
    categories = days.where(F.col("kind") == SUMS).groupBy("category_name", "category_id", *DAY).agg(
        snapshots.alias("video_count"), _total("views").alias("total_views"), _total("likes").alias("total_likes"),
        _total("comment_count").alias("total_comments"), _mean("engagement_rate").alias("avg_engagement_rate"),
        F.count_distinct("channel_title").alias("unique_channels"))
    return {"trending_analytics": daily.withColumn("_aggregated_at", stamp), "channel_analytics": per_channel,
            "category_analytics": gold.with_view_share(categories, run_ts)}


def refresh_gold(spark: SparkSession, name: str, changes: DataFrame, merge_id: str, dimension: DataFrame, folder: str, run_ts, database: str) -> int:
    """Carry the changes of a merge into the three gold tables and publish them as a release; returns its number.

    Reads the changes, the saved results of the days and channels that they
    reach, and the current gold tables, whose other rows are kept. Channel ranks
    are given anew, as one channel's views can move all others. The first call, with
    all of silver as changes, builds gold. Untouched days keep the category names
    and run time that they have.
    """
    touched = take_in(spark, name, changes, merge_id, folder)
    fresh = gold_from_saved(_in_parts(spark.table(name), touched), dimension, run_ts)
    known = spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"{database}.{GOLD_TABLES[0]}")
    tables = {}
    for table, rows in fresh.items():
        if known:
            part = _channel_part() if table == "channel_analytics" else _day_part()
            old = release_rows(spark, database, table, current_release(spark, database)).withColumn("part", part)
            rows = rows.unionByName(old.join(_touched(changes), ["region", "part"], "left_anti").select(*rows.columns))
        tables[table] = gold.ranked_channels(rows, run_ts) if table == "channel_analytics" else rows
    return publish_release(spark, tables, folder, database)


def gold_row_changes(spark: SparkSession, database: str, before: int, after: int) -> DataFrame:
    """The gold rows that one release added, changed or withdrew against another, run times and averages aside."""
    parts = []
    for table, key in TABLE_KEYS.items():
        old, new = (release_rows(spark, database, table, r) for r in (before, after))
        content = F.struct(*[c for c in new.columns if c not in key and c != "_aggregated_at" and not c.startswith("avg_")])
        sides = (old.select(*key, F.lit(False).alias("_new"), content.alias("_row"))
                 .unionByName(new.select(*key, F.lit(True).alias("_new"), content.alias("_row"))))
        both = sides.groupBy(*key).agg(F.max(F.when(~F.col("_new"), F.col("_row"))).alias("_old"), F.max(F.when(F.col("_new"), F.col("_row"))).alias("_now"))
        change = F.when(F.col("_old").isNull(), "insert").when(F.col("_now").isNull(), "delete").otherwise("update")
        columns = {"region": "string", "trending_date_parsed": "date", "channel_title": "string", "category_id": "bigint", "category_name": "string"}
        parts.append(both.where(~F.col("_old").eqNullSafe(F.col("_now"))).select(
            F.lit(table).alias("table_name"), *[(F.col(c) if c in key else F.lit(None)).cast(t).alias(c) for c, t in columns.items()],
            change.alias("change"), F.col("_old.total_views").alias("total_views_before"), F.col("_now.total_views").alias("total_views_after")))
    return functools.reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def gold_row_changes_sql(run_ts) -> str:
    """The differences between gold over silver and gold over silver merged with the new rows."""
    from trendlake.operators.raw_reports import silver_merge_upsert_sql
    sql = {"trending_analytics": gold.trending_daily_summary_sql(run_ts), "channel_analytics": gold.channel_rankings_sql(run_ts),
           "category_analytics": gold.category_view_share_sql(run_ts)}
    parts = []
    for table, old in sql.items():
        new, key = old.replace("FROM silver_snapshots", f"FROM ({silver_merge_upsert_sql(run_ts)})"), TABLE_KEYS[table]
        content = "COLUMNS(lambda c: c <> '_aggregated_at' AND c NOT LIKE 'avg_%')"
        same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in key)
        shown = ", ".join(f"CASE WHEN n.there THEN n.{c} ELSE o.{c} END AS {c}" if c in key else f"NULL AS {c}"
                          for c in ("region", "trending_date_parsed", "channel_title", "category_id", "category_name"))
        parts.append(f"""SELECT '{table}' AS table_name, {shown},
            CASE WHEN o.there IS NULL THEN 'insert' WHEN n.there IS NULL THEN 'delete' ELSE 'update' END AS change,
            o.total_views AS total_views_before, n.total_views AS total_views_after
            FROM (SELECT g.*, true AS there, g AS content FROM (SELECT {content} FROM ({old})) g) o
            FULL JOIN (SELECT g.*, true AS there, g AS content FROM (SELECT {content} FROM ({new})) g) n ON {same}
            WHERE o.content IS DISTINCT FROM n.content""")
    return " UNION ALL ".join(parts)
