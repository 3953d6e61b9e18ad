"""Raw documents whose fields nobody declared: a table that shows all of them, and what changed from day to day."""

from __future__ import annotations

import json
import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}
FIELD_TYPES = "array<struct<field string, type string>>"


def register_raw_documents(spark: SparkSession, documents: DataFrame, name: str, folder: str) -> DataFrame:
    """Store documents (feed, landing_date and the text ``body``) as a table with a VARIANT column ``document``.

    Every field can be read by its path at once, those that appear later too:
    ``SELECT document:items[0].id::string``. Fields that vanish read as null. A text
    that is no JSON gives a null document.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    (documents.select("feed", "landing_date", "body", F.try_parse_json("body").alias("document"))
     .write.partitionBy("feed", "landing_date").option("path", folder).saveAsTable(name))
    return spark.table(name)


def field_types(body: str | None) -> list[tuple[str, str]]:
    """The distinct (path, JSON type) pairs of a document; none for a text that is no JSON."""
    try:
        waiting = [("", json.loads(body))]
    except (TypeError, ValueError):
        return []
    found = set()
    while waiting:
        path, value = waiting.pop()
        if path and value is not None:
            found.add((path, JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{key}" if path else key, inner) for key, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    return sorted(found)


def schema_drift(documents: DataFrame) -> DataFrame:
    """The fields whose JSON types differ from those on the feed's previous landing day.

    ``change`` is 'added', 'removed' or 'retyped'. Each document is reduced to its
    distinct fields inside the task that reads it, so only those are shuffled. A
    feed's first day gives no rows.
    """
    @F.pandas_udf(FIELD_TYPES)
    def types_of(bodies: pd.Series) -> pd.Series:
        return bodies.map(field_types)

    day = ["feed", "landing_date"]
    found = (documents.select(*day, F.explode(types_of("body")).alias("_f")).select(*day, "_f.field", "_f.type")
             .groupBy(*day, "field").agg(F.sort_array(F.collect_set("type")).alias("types")))
    days = documents.select(*day).distinct()
    order = Window.partitionBy("feed").orderBy("landing_date")
    numbered = days.select(*day, F.row_number().over(order).alias("n"))
    today = found.join(numbered, day)
    before = today.select("feed", "field", (F.col("n") + 1).alias("n"), F.col("types").alias("types_before"))
    both = today.select("feed", "field", "n", F.col("types").alias("types_after")).join(before, ["feed", "field", "n"], "full")
    change = F.when(F.col("types_before").isNull(), "added").when(F.col("types_after").isNull(), "removed").otherwise("retyped")
    return (both.where(~F.col("types_before").eqNullSafe(F.col("types_after")) & (F.col("n") > 1)).join(numbered, ["feed", "n"])
            .select("feed", "landing_date", "field", change.alias("change"), "types_before", "types_after"))


def log_removed_fields(drift: DataFrame) -> None:
    """One warning for each day and feed that lost fields, with their number and up to ten of them."""
    lost = drift.where("change = 'removed'").groupBy("feed", "landing_date").agg(
        F.count(F.lit(1)).alias("n"), F.slice(F.sort_array(F.collect_set("field")), 1, 10).alias("some"))
    for r in lost.toLocalIterator():
        log.warning("%s documents of %s lack %d fields of the day before, such as %s", r["feed"], r["landing_date"], r["n"], ", ".join(r["some"]))
