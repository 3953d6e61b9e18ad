"""Gold tables published together as numbered releases that can be taken back.

The rows of all releases lie in one table for each gold table, partitioned by release
and region. The plain names are views of the release that a single further view,
``current_release``, names. Changing that one view switches all of them at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.session import new_run_folder
from trendlake.sinks.catalog import point_partitions
from trendlake.sinks.writers import write_partitioned

POINTER = "current_release"


def release_rows(spark: SparkSession, database: str, table: str, release: int) -> DataFrame:
    """A gold table as it was published in the given release."""
    return spark.table(f"{database}.{table}_releases").where(F.col("release") == release).drop("release")


def current_release(spark: SparkSession, database: str) -> int:
    """The number of the release that readers see; 0 before the first."""
    return spark.table(f"{database}.{POINTER}").first()[0]


def _register(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> None:
    """Create what the catalog lacks: the database, the pointer, and a table and a view for each name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{POINTER} AS SELECT 0 AS release")
    for name, df in tables.items():
        if spark.catalog.tableExists(f"{database}.{name}"):
            continue
        columns = [c for c in df.columns if c != "region"]
        types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != "region")
        # Every release brings its own folders, so the table's own location stays empty.
        home = new_run_folder(spark, f"{name}-releases").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name}_releases ({types}, release INT, region STRING) "
                  f"USING parquet PARTITIONED BY (release, region) LOCATION '{home}'")
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS SELECT {', '.join(f'`{c}`' for c in [*columns, 'region'])} "
                  f"FROM {database}.{name}_releases WHERE release = (SELECT release FROM {database}.{POINTER})")


def publish_release(spark: SparkSession, tables: dict[str, DataFrame], root: str, database: str) -> int:
    """Write all tables as the next release and make it the current one; returns its number.

    Readers see the earlier release until every table is written and registered,
    and then the new one in all tables. If a write fails nothing changes for
    them, and its number is used again. One publisher at a time is assumed.
    """
    _register(spark, database, tables)
    used = [spark.sql(f"SHOW PARTITIONS {database}.{name}_releases")
            .agg(F.max(F.regexp_extract("partition", "release=([0-9]+)", 1).cast("int"))).first()[0] for name in tables]
    release = max([current_release(spark, database), *(n or 0 for n in used)]) + 1
    folder = f"{root.rstrip('/')}/release-{release}-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        write_partitioned(df.withColumn("release", F.lit(release)), f"{folder}/{name}", ["release", "region"], mode="overwrite")
    for name in tables:
        point_partitions(spark, f"{database}.{name}_releases", f"{folder}/{name}")
    switch_release(spark, database, release)
    return release


def switch_release(spark: SparkSession, database: str, release: int) -> None:
    """Let all gold names give the rows of ``release``, in one step. The other releases stay readable by number."""
    spark.sql(f"ALTER VIEW {database}.{POINTER} AS SELECT {int(release)} AS release")


def release_report(spark: SparkSession, database: str, names, releases) -> DataFrame:
    """Rows, total views and run time of each table in each release, and whether its plain name gives this release now."""
    now, report = current_release(spark, database), None
    for name in names:
        for release in releases:
            rows = release_rows(spark, database, name, release).agg(
                F.lit(release).alias("release"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                F.sum("total_views").alias("total_views"), F.max("_aggregated_at").alias("aggregated_at"), F.lit(release == now).alias("is_current"))
            report = rows if report is None else report.unionByName(rows)
    return report
