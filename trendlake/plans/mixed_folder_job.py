"""Load a raw folder that mixes CSV files, nested documents and flat JSON into silver."""

from __future__ import annotations

import functools
import logging
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions import path_segment_value
from trendlake.operators.conform import API_FIELDS, conform_any
from trendlake.plans.statistics_job import load_conformed
from trendlake.schemas import API_DOCUMENT, CSV_TEXT_SCHEMA
from trendlake.session import new_run_folder, setting
from trendlake.sources.files import CSV_OPTIONS, NULL_MARKER

log = logging.getLogger(__name__)

CSV, DOCUMENT, FLAT, DAMAGED = "csv", "document", "flat", "damaged"
EMPTY = "the file is empty"
NAMED_IN_ALERT = 100
FILES_IN_LISTING_TASK = 100
# One item for each line, with names such as 'snippet.title'.
FLAT_ITEM = T.StructType([T.StructField(".".join(path), T.ArrayType(T.StringType()) if name == "tags" else T.StringType())
                          for name, path in API_FIELDS.items()])


def _below(root: str, path: Column) -> Column:
    """A file's path relative to ``root``, which may be written with or without its scheme."""
    inner = root.removeprefix("file:").strip("/")
    return F.substr(path, F.instr(path, inner) + F.lit(len(inner) + 1))


def file_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` with its shape, told from its content alone, and what is wrong with it.

    A file is 'csv' with a header that names the video and its date, 'document' as one
    JSON object with ``items`` or an envelope, and 'flat' with a JSON object on each line. Others are
    'damaged': empty, cut off or none of these.
    """
    text = F.make_valid_utf8(F.col("content").cast("string"))
    contents = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    read = contents.select(F.col("path").alias("location"), _below(root, F.col("path")).alias("path"), text.alias("_text"))
    # Each step is a projection of its own, so that no text is parsed again for every use of the result.
    is_json = F.col("_is_json")
    text_parts = read.withColumn("_is_json", F.col("_text").rlike(r"^\s*\{")).withColumns({
        "_keys": F.when(is_json & F.try_parse_json("_text").isNotNull(), F.json_object_keys("_text")),
        # Blank lines are left out by pattern, as a function called for each line is compiled anew in every task.
        "_lines": F.when(is_json, F.split(F.regexp_replace("_text", r"\A[ \n]*\n|\n[ \n]*\z", ""), r"\n([ \n]*\n)?")),
        "_header": F.split_part("_text", F.lit("\n"), F.lit(1)),
        "_unquoted": F.when(~is_json, F.rtrim(F.regexp_replace("_text", '"[^"]*"', ""), F.lit("\r\n")))})
    keys, lines, header, unquoted = (F.col(c) for c in ("_keys", "_lines", "_header", "_unquoted"))
    is_document = F.arrays_overlap(keys, F.array(F.lit("items"), F.lit("_pipeline_metadata")))
    # The parser stops at the end of the first object, so a file with one on its first line is checked by line.
    by_line = F.try_parse_json(F.get(lines, F.lit(0))).isNotNull()
    sound = F.when(by_line, F.forall(lines, lambda line: F.try_parse_json(line).isNotNull())).otherwise(keys.isNotNull())
    commas = lambda line: F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    error = (F.when(F.col("_text").rlike(r"^\s*$"), EMPTY)
             .when(is_json, F.when(~sound, "its JSON is cut off or invalid").when(by_line & is_document & (F.size(lines) > 1), "it holds several documents"))
             .when(~(header.contains("video_id") & header.contains("trending_date")), "it is neither JSON nor a CSV file with a header")
             .when(unquoted.contains('"') | (commas(F.substring_index(unquoted, "\n", -1)) != commas(header)), "its last line is cut off"))
    shape = (F.when(F.col("error").isNotNull(), DAMAGED).when(~is_json, CSV)
             .when(is_document, DOCUMENT).otherwise(FLAT))
    # Texts are judged where they are read, so that only their shapes are joined.
    judged = text_parts.withColumn("error", error).select("path", "location", shape.alias("shape"), "error")
    # Scans skip files without content, so these come from Spark's listing of the folder.
    listed = spark.createDataFrame([(unquote(f),) for f in contents.inputFiles()], "location string").select(_below(root, F.col("location")).alias("path"))
    unread = F.col("shape").isNull()
    return listed.join(judged, "path", "left").select(
        "path", "location", F.when(unread, DAMAGED).otherwise(F.col("shape")).alias("shape"), F.when(unread, EMPTY).otherwise(F.col("error")).alias("error"))


def _rows_of(spark: SparkSession, root: str, shape: str, locations: list[str]) -> DataFrame:
    """The conformed rows of files of one shape, each with its file's ``path``."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if shape == CSV:
        rows = (reader.schema(CSV_TEXT_SCHEMA).options(**CSV_OPTIONS).option("nullValue", NULL_MARKER)
                .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(locations))
    elif shape == DOCUMENT:
        rows = reader.schema(API_DOCUMENT).option("multiLine", "true").json(locations)
    else:
        rows = reader.schema(FLAT_ITEM).json(locations)
    # File names come with special characters as %XX; a plus sign stands for itself.
    path = _below(root, F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))
    rows = rows.withColumn("path", path)
    hour = F.concat(path_segment_value("path", "date"), F.lit("T"), F.coalesce(path_segment_value("path", "hour"), F.lit("00")), F.lit(":00:00Z"))
    rows = rows.withColumns({"region": path_segment_value("path", "region"), "date": path_segment_value("path", "date"),
                             "landed_at": F.try_to_timestamp(hour), "_ingested": hour})
    return conform_any(rows, keep=["path"])


def load_mixed_folder(spark: SparkSession, root: str, silver_path: str, **options) -> DataFrame:
    """Load all sound files below ``root`` into silver; returns one row per file with its shape and what it gave.

    Region, date and hour come from the ``region=/date=/hour=`` folders; that hour is
    when CSV lines and flat items were seen, documents name their own time.
    ``options`` are those of the statistics job, such as regions and run time.
    Damaged files are named with their errors in one alert, up to ``NAMED_IN_ALERT`` of them; the
    returned ``error`` covers all. The load fails only if every file is damaged.
    """
    scratch = new_run_folder(spark, "mixed-folder")
    found = file_shapes(spark, root)
    found.write.parquet(f"{scratch}/files")
    files = spark.read.schema(found.schema).parquet(f"{scratch}/files")
    damaged = files.where(F.col("shape") == DAMAGED)
    bad = damaged.count()
    if bad:
        some = "; ".join(f"{r['path']}: {r['error']}" for r in damaged.orderBy("path").limit(NAMED_IN_ALERT).collect())
        log.warning("%d damaged files left out of the load: %s%s", bad, some, "; and more" if bad > NAMED_IN_ALERT else "")
    # Spark lists the files that it reads on the driver in any case.
    sound = files.where(F.col("shape") != DAMAGED).select("shape", "location").collect()
    parts = []
    for shape in (CSV, DOCUMENT, FLAT):
        locations = [r["location"] for r in sound if r["shape"] == shape]
        if locations:
            # Left to itself, Spark starts a task for each file only to look it up.
            with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", len(locations) // FILES_IN_LISTING_TASK + 1):
                parts.append(_rows_of(spark, root, shape, locations))
    if not parts:
        if bad:
            raise ValueError(f"all {bad} files below {root} are damaged")
        return files.select("path", "shape", F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("videos"), F.lit(None).cast("bigint").alias("max_views"), "error")
    rows = functools.reduce(DataFrame.unionByName, parts)
    # Raw files are small and many; their rows are read twice from here, so they are gathered in few files.
    rows.hint("rebalance", "path").write.parquet(f"{scratch}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{scratch}/rows")
    load_conformed(spark, rows, silver_path, **options)
    given = rows.groupBy("path").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos"), F.max("views").alias("max_views"))
    return files.join(given, "path", "left").select(
        "path", "shape", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("videos", F.lit(0)).alias("videos"), "max_views", "error")
