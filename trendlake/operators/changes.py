"""What changed in silver: between two states of the table, and from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import utc_date
from trendlake.operators.cleaning import latest_per_key
from trendlake.schemas import SILVER_COLUMNS, SNAPSHOT_KEY

# Columns whose change makes an update. Derived and audit columns follow from them or from the run.
CONTENT_COLUMNS = [c for c in SILVER_COLUMNS
                   if c not in (*SNAPSHOT_KEY, "like_ratio", "engagement_rate", "_processed_at", "_job_name")]


def change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``after`` that are new or differ from ``before``, each with what changed.

    Both have one row per snapshot key; a null date is a key value. Adds
    ``change`` ('insert' or 'update'), the sorted ``changed_columns`` (null for
    inserts) and ``views_before`` to the whole new row, so the feed can be
    applied to the old table.
    """
    old = before.select(F.struct(*SILVER_COLUMNS).alias("_old"))
    same_key = [F.col(c).eqNullSafe(F.col("_old")[c]) for c in SNAPSHOT_KEY]
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_old")[c]), F.lit(c)) for c in sorted(CONTENT_COLUMNS)]))
    joined = after.select(*SILVER_COLUMNS).join(old, same_key, "left")
    return (joined.withColumn("changed_columns", F.when(F.col("_old").isNotNull(), differing))
            .where(F.col("_old").isNull() | (F.size("changed_columns") > 0))
            .withColumn("change", F.when(F.col("_old").isNull(), "insert").otherwise("update"))
            .withColumn("views_before", F.col("_old.views")).drop("_old"))


def daily_restatements(silver: DataFrame) -> DataFrame:
    """Each region-day's videos and views as known after every run that touched it.

    A run is a UTC date of ``_processed_at``. A video's newer version replaces
    the older, so each run adds the difference between the two, and the totals
    are running sums over the few runs of a region-day.
    """
    day = ["region", "trending_date_parsed"]
    runs = silver.where(F.col("trending_date_parsed").isNotNull()).withColumn("run_date", utc_date("_processed_at"))
    versions = latest_per_key(runs.select(*SILVER_COLUMNS, "run_date"), [*SNAPSHOT_KEY, "run_date"], "_processed_at",
                              [c for c in SILVER_COLUMNS if c != "_processed_at"])
    by_video = Window.partitionBy(*SNAPSHOT_KEY).orderBy("run_date")
    first = F.row_number().over(by_video) == 1
    had = F.lag("views").over(by_video)
    steps = versions.select(
        *day, "run_date", (first & F.col("video_id").isNotNull()).cast("bigint").alias("videos"),
        (F.coalesce("views", F.lit(0)) - F.coalesce(had, F.lit(0))).alias("views"))
    by_run = Window.partitionBy(*day).orderBy("run_date")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, 0)
    per_run = steps.groupBy(*day, "run_date").agg(F.sum("videos").alias("videos"), F.sum("views").alias("views"))
    return per_run.select(
        *day, "run_date", F.sum("videos").over(so_far).alias("total_videos"), F.sum("views").over(so_far).alias("total_views"),
        F.when(F.row_number().over(by_run) > 1, F.col("views")).alias("views_change"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def change_feed_sql(run_ts) -> str:
    """The change feed of a merge into silver."""
    from trendlake.operators.cleaning import LATEST_SNAPSHOTS_SQL
    from trendlake.operators.raw_reports import silver_merge_upsert_sql
    names = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(CONTENT_COLUMNS))
    return f"""
WITH B AS (SELECT *, true AS there FROM ({LATEST_SNAPSHOTS_SQL})), A AS ({silver_merge_upsert_sql(run_ts)}),
J AS (SELECT a.video_id, a.region, a.trending_date_parsed, b.there IS NULL AS added,
             list_filter([{names}], lambda x: x IS NOT NULL) AS names, b.views AS views_before, a.views AS views_after
      FROM A a LEFT JOIN B b ON a.video_id IS NOT DISTINCT FROM b.video_id AND a.region IS NOT DISTINCT FROM b.region
           AND a.trending_date_parsed IS NOT DISTINCT FROM b.trending_date_parsed)
SELECT video_id, region, trending_date_parsed, CASE WHEN added THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN NOT added THEN names END AS changed_columns, views_before, views_after
FROM J WHERE added OR len(names) > 0
"""


DAILY_RESTATEMENTS_SQL = f"""
WITH R AS (SELECT *, CAST(timezone('UTC', _processed_at) AS DATE) AS run FROM silver_snapshots
           WHERE trending_date_parsed IS NOT NULL),
D AS (SELECT DISTINCT region, trending_date_parsed, run AS run_date FROM R),
K AS (SELECT D.*, R.video_id, R.views, row_number() OVER (
        PARTITION BY D.region, D.trending_date_parsed, D.run_date, R.video_id
        ORDER BY R._processed_at DESC NULLS LAST, {", ".join(f"R.{c} DESC NULLS LAST" for c in SILVER_COLUMNS if c != "_processed_at")}) AS v
      FROM D JOIN R ON D.region IS NOT DISTINCT FROM R.region AND D.trending_date_parsed = R.trending_date_parsed AND R.run <= D.run_date),
T AS (SELECT region, trending_date_parsed, run_date, count(video_id) AS total_videos, CAST(sum(views) AS BIGINT) AS total_views
      FROM K WHERE v = 1 GROUP BY ALL)
SELECT *, total_views - lag(total_views) OVER (PARTITION BY region, trending_date_parsed ORDER BY run_date) AS views_change FROM T
"""
