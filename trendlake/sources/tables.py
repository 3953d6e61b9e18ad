"""Reading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw and silver tables of one data folder, stored as <folder>/<name>.parquet.
RAW_TABLES = ["trend_csv_rows", "api_responses", "category_docs", "file_arrivals", "fetch_log",
              "silver_snapshots"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of ``data_dir``; filters and projections applied
    later are pushed into the scan by Catalyst."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, data_dir: str, names=RAW_TABLES) -> None:
    """Expose the tables of ``data_dir`` to ``spark.sql`` under their names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
