"""Partitioned Parquet writes and catalog registration."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def write_partitioned(df: DataFrame, path: str, partition_cols=("region",), mode: str = "append",
                      replace_partitions: bool = False) -> None:
    """Write Snappy Parquet partitioned by ``partition_cols``.

    A ``rebalance`` hint on the partition columns lets AQE size the output
    files (splitting a hot partition, merging tiny ones) instead of writing
    one file per task and partition. With ``replace_partitions`` only the
    partitions present in ``df`` are replaced (dynamic overwrite): a replayed
    batch replaces its own earlier output and other partitions stay.
    """
    out = df.hint("rebalance", *partition_cols)
    writer = out.write.option("compression", "snappy").partitionBy(*partition_cols)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)


def _check(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def register_table(spark: SparkSession, database: str, table: str, path: str) -> str:
    """Create or update ``database.table`` over the Parquet folder ``path``.

    The table gets the folder's columns and partitions; columns that a writer
    added since the last registration are added to the table, and every
    partition on storage is registered (without that a partitioned table reads
    as empty). Returns the qualified name.
    """
    db, tb = _check(database), _check(table)
    name = f"{db}.{tb}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    location = path.replace("'", "\\'")
    if spark.catalog.tableExists(name):
        current = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        if current is None or current["data_type"].rstrip("/").split(":", 1)[-1] != path.rstrip("/").split(":", 1)[-1]:
            spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    else:
        on_disk = spark.read.option("mergeSchema", "true").parquet(path).schema
        known = set(spark.table(name).columns)
        new = [f for f in on_disk.fields if f.name not in known]
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    if _is_partitioned(spark, name):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return name


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    try:
        spark.sql(f"SHOW PARTITIONS {name}").limit(1).collect()
        return True
    except Exception:
        return False


def save_bucketed_table(df: DataFrame, database: str, table: str, path: str, bucket_col: str = "video_id",
                        buckets: int = 64, partition_cols=("region", "trending_date_parsed")) -> str:
    """Save ``df`` as a catalog table partitioned by ``partition_cols`` and
    bucketed (and sorted) by ``bucket_col``, stored at ``path``.

    Readers of the table get partition pruning from the catalog (no folder
    listing), and any operator clustered on keys that include ``bucket_col``
    (the latest-version step on the snapshot key) runs without a shuffle,
    because each bucket already holds all rows of its keys. Choose
    ``buckets`` so one bucket of one partition stays well below a task's
    memory. Returns the qualified table name.
    """
    db, tb = _check(database), _check(table)
    name = f"{db}.{tb}"
    df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    writer = df.write.mode("overwrite").bucketBy(buckets, bucket_col).sortBy(bucket_col)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.option("path", path).saveAsTable(name)
    return name
