"""Raw-zone file jobs: landing fetched documents and scanning raw files back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions import region_key
from trendlake.operators.ingestion import envelope_document, landing_envelope
from trendlake.schemas import API_DOCUMENT, CSV_COLUMNS
from trendlake.sinks.documents import write_documents
from trendlake.sources.files import (pretty_json, read_json_documents, read_statistics_csv,
                                     write_statistics_csv)


def land_documents(documents: DataFrame, raw_root: str) -> int:
    """Land each fetched trending document as one pretty-printed JSON file
    under ``region=/date=/hour=/<ingestion_id>.json``, with its envelope.

    File names are unique per ingestion run, so earlier landings are never
    removed; a re-landed path replaces the same file. Returns the number of
    files written.
    """
    enveloped = landing_envelope(documents)
    bodies = enveloped.select("landed_path", pretty_json(envelope_document(enveloped)).alias("body"))
    return write_documents(bodies, raw_root, "landed_path", "body")


def category_landings(docs: DataFrame) -> DataFrame:
    """The document that stays at each ``region=<r>/date=<d>/<r>_category_id.json``, and how many others it replaces.

    The name is fixed per region and day. The newest document stays, at equal
    times the one with the greatest path, whatever it holds. The envelope gets
    the number of items.
    """
    region = region_key("region")
    items = F.array_size("items").cast("bigint")
    meta = F.col("_pipeline_metadata")
    envelope = F.struct(*[meta[c].alias(c) for c in ("ingestion_id", "region", "ingestion_timestamp", "source")], items.alias("item_count"))
    placed = docs.withColumns({"region": region, "item_count": items, "_pipeline_metadata": envelope,
                               "landed_path": F.format_string("region=%s/date=%s/%s_category_id.json", region, F.col("date"), region)})
    same = Window.partitionBy("landed_path")
    newest = same.orderBy(F.desc("modified_at"), F.desc("path"))
    return (placed.withColumns({"_n": F.row_number().over(newest), "replaced": F.count(F.lit(1)).over(same) - 1})
            .where("_n = 1").drop("_n"))


def land_category_documents(docs: DataFrame, raw_root: str) -> DataFrame:
    """Write the documents of ``category_landings`` as files and return what landed."""
    landed = category_landings(docs)
    body = pretty_json(F.struct("kind", "etag", "items", "_pipeline_metadata"))
    write_documents(landed.select("landed_path", body.alias("body")), raw_root, "landed_path", "body")
    return landed.select("landed_path", "region", "date", "modified_at", "etag", "item_count", "replaced")


# What lands for each region and day, in SQL (DuckDB dialect).
LAND_CATEGORY_DOCUMENTS_SQL = """
WITH P AS (SELECT *, lower(trim(region, ' ')) AS r FROM category_docs),
L AS (SELECT *, 'region=' || r || '/date=' || date || '/' || r || '_category_id.json' AS landed_path FROM P)
SELECT landed_path, r AS region, date, modified_at, etag, len(items) AS item_count,
       count(*) OVER (PARTITION BY landed_path) - 1 AS replaced
FROM L QUALIFY row_number() OVER (PARTITION BY landed_path ORDER BY modified_at DESC, path DESC) = 1
"""


def landed_listing(spark: SparkSession, raw_root: str) -> DataFrame:
    """What the raw zone holds: one row per landed document, read back from the files."""
    docs = read_json_documents(spark, raw_root, API_DOCUMENT)
    rel = F.regexp_extract(F.col("file_path"), r"(region=[^/]*/date=[^/]*/hour=[^/]*/[^/]*)$", 1)
    return docs.select(
        rel.alias("landed_path"), "region", "date", "hour",
        F.col("_pipeline_metadata.ingestion_id").alias("ingestion_id"),
        F.col("_pipeline_metadata.source").alias("source"),
        F.col("_pipeline_metadata.item_count").alias("item_count"))


def json_roundtrip(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Write every document at its own ``path`` under ``root`` and scan them back
    with the declared nested schema; one row per file."""
    bodies = documents.select("path", pretty_json(F.struct("kind", "etag", "items", "_pipeline_metadata"))
                              .alias("body"))
    write_documents(bodies, root, "path", "body")
    back = read_json_documents(spark, root, API_DOCUMENT)
    rel = F.regexp_extract(F.col("file_path"), r"(region=[^/]*/date=[^/]*/hour=[^/]*/[^/]*)$", 1)
    return back.select(
        rel.alias("path"), "region", "date", "hour", "kind", "etag",
        F.array_size("items").cast("bigint").alias("item_count"),
        F.get(F.col("items"), 0)["id"].alias("first_item_id"),
        F.col("_pipeline_metadata.ingestion_id").alias("ingestion_id"))


def csv_roundtrip(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Write raw lines as headed CSV files in region folders and scan them back as text."""
    write_statistics_csv(lines, root)
    return read_statistics_csv(spark, root).select(*CSV_COLUMNS, "region")
