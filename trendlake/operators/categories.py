"""Category documents: validation, flattening, the regional dimension and its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions import region_from_path, region_key, whole_number
from trendlake.operators.cleaning import as_timestamp

UNKNOWN_CATEGORY_PREFIX = "Unknown Category "


def has_items(items="items"):
    """A category document is usable when ``items`` is a non-empty list."""
    return F.coalesce(F.array_size(items), F.lit(0)) > 0


def newest_document(docs: DataFrame, partition_cols, region_col: str = "_region") -> DataFrame:
    """Per ``partition_cols``, the single newest valid document (largest date,
    then modified_at, then path)."""
    w = Window.partitionBy(*partition_cols).orderBy(
        F.col("date").desc(), F.col("modified_at").desc(), F.col("path").desc())
    valid = docs.withColumn(region_col, region_key("region")).where(has_items())
    return valid.withColumn("_newest", F.row_number().over(w)).where("_newest = 1").drop("_newest")


def _last_occurrence(items: DataFrame, partition_cols, id_col: str) -> DataFrame:
    """Keep the last occurrence (largest list position) of each id per document."""
    w = Window.partitionBy(*partition_cols, id_col).orderBy(F.col("_pos").desc())
    return items.withColumn("_occ", F.row_number().over(w)).where("_occ = 1").drop("_occ")


def category_dimension(docs: DataFrame) -> DataFrame:
    """(category_id, region, category_name) from each region's newest valid document.

    The last occurrence of an id text in the document counts. If several texts
    give the same number ('12' and '12.7'), the smallest name stays. Null or
    non-numeric ids are dropped.
    """
    newest = newest_document(docs, ["_region"])
    items = newest.select(F.col("_region").alias("region"),
                          F.posexplode("items").alias("_pos", "item")).withColumn("_id", F.col("item.id"))
    named = _last_occurrence(items, ["region"], "_id").select(
        whole_number("_id").alias("category_id"), "region", F.col("item.snippet.title").alias("category_name"))
    return (named.where(F.col("category_id").isNotNull()).groupBy("category_id", "region")
            .agg(F.min("category_name").alias("category_name")))


def category_label(name_col="category_name", id_col="category_id"):
    """The category name, or 'Unknown Category <id>'; null when the id is null."""
    return F.coalesce(F.col(name_col),
                      F.concat(F.lit(UNKNOWN_CATEGORY_PREFIX), F.col(id_col).cast("string")))


def with_category_names(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach the regional category name to every fact row; the row count never changes.

    The dimension has one row per (category_id, region), so the left join
    cannot multiply rows. Spark broadcasts it as long as it measures small.
    """
    dim = dimension.select("category_id", "region", F.col("category_name").alias("_dim_name"))
    joined = facts.join(dim, ["category_id", "region"], "left")
    return joined.withColumn("category_name", category_label("_dim_name")).drop("_dim_name")


def leaf_columns(schema: T.StructType, prefix=()) -> list:
    """Paths of every non-struct field of ``schema``, depth first in field order
    (lists stay lists)."""
    paths = []
    for field in schema.fields:
        path = (*prefix, field.name)
        if isinstance(field.dataType, T.StructType):
            paths.extend(leaf_columns(field.dataType, path))
        else:
            paths.append(path)
    return paths


def flattened(struct_col: str, schema: T.StructType, separator: str = "_") -> list:
    """One column per leaf of a struct column, named by its path joined with
    ``separator`` (case kept). Raises when two paths would get the same name
    (``a.b`` next to a field already called ``a_b``)."""
    paths = leaf_columns(schema)
    names = [separator.join(p) for p in paths]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"flattened names collide: {', '.join(clashes)}")
    columns = []
    for path, name in zip(paths, names):
        column = F.col(struct_col)
        for part in path:
            column = column[part]
        columns.append(column.alias(name))
    return columns


def flatten_category_items(docs: DataFrame, run_ts=None) -> DataFrame:
    """One silver category row per item (the last occurrence of a repeated id
    wins). Every nested field becomes a column named by its path joined with
    '_', so fields that appear later in the documents appear as new columns.
    Documents without items give none.

    ``docs`` must carry ``path`` (the file) and ``items``.
    """
    exploded = docs.select("path", F.posexplode("items").alias("_pos", "item"))
    deduped = _last_occurrence(
        exploded.withColumn("_id", F.col("item.id"))
        # a null id is not a repeat of another null id
        .withColumn("_id_key", F.coalesce(F.col("_id"), F.concat(F.lit("\u0000"), F.col("_pos").cast("string")))),
        ["path"], "_id_key")
    item_type = docs.schema["items"].dataType.elementType
    return deduped.select(
        *flattened("item", item_type),
        as_timestamp(run_ts).alias("_ingestion_timestamp"),
        F.col("path").alias("_source_file"),
        region_from_path("path").alias("region"),
    )


def file_load_report(docs: DataFrame) -> DataFrame:
    """Per document version: status, error and the rows it yields after keeping
    the last occurrence of each id (null ids count once each)."""
    distinct_ids = F.size(F.array_distinct(
        F.transform(F.filter("items", lambda x: x["id"].isNotNull()), lambda x: x["id"])))
    null_ids = F.size(F.filter("items", lambda x: x["id"].isNull()))
    status = F.when(F.col("items").isNull(), F.lit("error")).when(F.size("items") == 0, F.lit("error")) \
        .otherwise(F.lit("ok"))
    error = F.when(F.col("items").isNull(), F.lit("unreadable")).when(F.size("items") == 0, F.lit("no items"))
    report = docs.select(
        "path", "modified_at", region_from_path("path").alias("region"),
        status.alias("status"), error.alias("error"),
        F.when(has_items(), distinct_ids + null_ids).otherwise(F.lit(0)).cast("bigint").alias("rows"))
    # one scalar for the whole table, evaluated as a subquery (no single-task window)
    ok_files = report.where(F.col("status") == "ok").select(F.count(F.lit(1))).scalar()
    return report.withColumn("all_failed", ok_files == 0)


def field_warnings(docs: DataFrame) -> DataFrame:
    """One row per document version with items that lack an id or a title, and how many do.

    ``missing_columns`` names the silver columns that no item fills.
    """
    no_id, no_title = (lambda x: x["id"].isNull()), (lambda x: x["snippet"]["title"].isNull())
    count = lambda test: F.size(F.filter("items", test)).cast("bigint")
    counted = docs.where(has_items()).select("path", "modified_at", F.size("items").cast("bigint").alias("items"),
                                             count(no_id).alias("without_id"), count(no_title).alias("without_title"))
    empty = lambda column, name: F.when(F.col(column) == F.col("items"), F.lit(name))
    return (counted.where("without_id + without_title > 0")
            .withColumn("missing_columns", F.array_compact(F.array(empty("without_id", "id"), empty("without_title", "snippet_title")))))


def category_name_history(docs: DataFrame) -> DataFrame:
    """Validity intervals of each (region, category_id) name over the daily documents.

    Each region's newest valid document per date is chosen; an interval is a
    maximal run of consecutive chosen documents in which the id keeps the same
    name. Runs are found with window arithmetic (gaps and islands), all on Spark.
    """
    daily = newest_document(docs, ["_region", "date"])
    doc_index = daily.select(
        "_region", "date", "items",
        F.dense_rank().over(Window.partitionBy("_region").orderBy("date")).alias("_doc_no"))
    items = doc_index.select("_region", "date", "_doc_no", F.posexplode("items").alias("_pos", "item"))
    named = items.select(
        F.col("_region").alias("region"), "date", "_doc_no", "_pos",
        whole_number(F.col("item.id")).alias("category_id"),
        F.col("item.snippet.title").alias("category_name")).where(F.col("category_id").isNotNull())
    last = named.withColumn("_occ", F.row_number().over(
        Window.partitionBy("region", "date", "category_id").orderBy(F.col("_pos").desc()))).where("_occ = 1")
    w = Window.partitionBy("region", "category_id").orderBy("_doc_no")
    prev_no = F.lag("_doc_no").over(w)
    prev_name = F.lag("category_name").over(w)
    starts = last.withColumn(
        "_new_run",
        (prev_no.isNull() | (prev_no != F.col("_doc_no") - 1)
         | ~F.col("category_name").eqNullSafe(prev_name)).cast("int"))
    runs = starts.withColumn("_run", F.sum("_new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("region", "category_id", "_run")
            .agg(F.first("category_name", ignorenulls=False).alias("category_name"),
                 F.min("date").alias("_from"), F.max("date").alias("_to"), F.count(F.lit(1)).alias("days"))
            .select("region", "category_id", "category_name",
                    F.to_date("_from").alias("valid_from"), F.to_date("_to").alias("valid_to"),
                    F.col("days").cast(T.IntegerType()).alias("days")))


def one_day_files(docs: DataFrame, date: str) -> DataFrame:
    """Category files of one date across regions: newest version per path.

    Fails when ``date`` is missing or no file has it (a cheap existence probe).
    """
    if not date:
        raise ValueError("a date (yyyy-MM-dd) is required")
    day = docs.where(F.col("date") == F.lit(date))
    if day.isEmpty():
        raise FileNotFoundError(f"no category files for date {date}")
    return day.groupBy("path").agg(
        F.max("modified_at").alias("modified_at"),
        F.max_by(region_key("region"), "modified_at").alias("region")).select("path", "region", "modified_at")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def sql_whole_number(expr: str) -> str:
    """The whole-number rule of the parsers, in DuckDB SQL."""
    t = f"trim({expr}, ' ')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS BIGINT) END)")


# D: the regional category dimension.
CATEGORY_DIMENSION_SQL = f"""
WITH newest AS (
  SELECT * FROM (
    SELECT *, lower(trim(region, ' ')) AS _region,
           row_number() OVER (PARTITION BY lower(trim(region, ' '))
                              ORDER BY date DESC, modified_at DESC, path DESC) AS _n
    FROM category_docs WHERE coalesce(len(items), 0) > 0) WHERE _n = 1),
items AS (
  SELECT _region AS region, unnest(range(1, len(items) + 1)) AS _pos, unnest(items) AS item FROM newest),
named AS (
  SELECT {sql_whole_number("item.id")} AS category_id, region, item.snippet.title AS category_name,
         row_number() OVER (PARTITION BY region, item.id ORDER BY _pos DESC) AS _o
  FROM items)
SELECT category_id, region, min(category_name) AS category_name
FROM named WHERE _o = 1 AND category_id IS NOT NULL GROUP BY category_id, region
"""

# S with the regional category name (or the fallback label) attached.
NAMED_SNAPSHOTS_SQL = """
SELECT s.*, coalesce(d.category_name, 'Unknown Category ' || CAST(s.category_id AS VARCHAR)) AS category_name
FROM S s LEFT JOIN D d ON s.category_id = d.category_id AND s.region = d.region
"""


def with_named_inputs(body: str, source: str = "silver_snapshots") -> str:
    """Prefix a query over S, D and N (named S) with their definitions; ``source``
    is the silver rows (a table name or a parenthesised query)."""
    from trendlake.operators.cleaning import latest_snapshots_sql
    return (f"WITH S AS ({latest_snapshots_sql(source)}), D AS ({CATEGORY_DIMENSION_SQL}), "
            f"N AS ({NAMED_SNAPSHOTS_SQL}) {body}")


FACTS_WITH_CATEGORY_NAMES_SQL = with_named_inputs("""
SELECT video_id, region, trending_date_parsed, category_id, category_name, channel_title, views, likes,
       comment_count, engagement_rate FROM N
""")


CATEGORY_FILE_LOAD_REPORT_SQL = """
WITH R AS (
  SELECT path, modified_at,
         CASE WHEN regexp_matches('/' || path, '/region=') THEN lower(trim(regexp_extract('/' || path, '/region=([^/]*)', 1), ' '))
              ELSE 'unknown' END AS region,
         CASE WHEN items IS NULL OR len(items) = 0 THEN 'error' ELSE 'ok' END AS status,
         CASE WHEN items IS NULL THEN 'unreadable' WHEN len(items) = 0 THEN 'no items' END AS error,
         CAST(CASE WHEN coalesce(len(items), 0) = 0 THEN 0
                   ELSE len(list_distinct(list_transform(items, lambda x: x.id)))
                        + len(list_filter(items, lambda x: x.id IS NULL)) END AS BIGINT) AS rows
  FROM category_docs)
SELECT *, (SELECT count(*) FROM R WHERE status = 'ok') = 0 AS all_failed FROM R
"""

CATEGORY_FIELD_WARNINGS_SQL = """
WITH C AS (SELECT path, modified_at, len(items) AS items, len(list_filter(items, lambda x: x.id IS NULL)) AS without_id,
                  len(list_filter(items, lambda x: x.snippet.title IS NULL)) AS without_title
           FROM category_docs WHERE coalesce(len(items), 0) > 0)
SELECT *, list_filter([CASE WHEN without_id = items THEN 'id' END, CASE WHEN without_title = items THEN 'snippet_title' END],
                      lambda x: x IS NOT NULL) AS missing_columns
FROM C WHERE without_id > 0 OR without_title > 0
"""

ONE_DAY_CATEGORY_FILES_SQL = """
SELECT path, arg_max(lower(trim(region, ' ')), modified_at) AS region, max(modified_at) AS modified_at
FROM category_docs WHERE date = '2024-03-15' GROUP BY path
"""


TABLE_REGISTRATION_CATALOG_SQL = "SELECT region, count(*) AS rows FROM silver_snapshots GROUP BY region"


def categories_to_silver_sql(date: str, run_ts) -> str:
    """Silver category rows of one date: latest version per path, newest valid file per region,
    last occurrence of each id (null ids kept)."""
    from trendlake.operators.gold import sql_timestamp
    region = ("CASE WHEN regexp_matches('/' || path, '/region=') THEN "
              "lower(trim(regexp_extract('/' || path, '/region=([^/]*)', 1), ' ')) ELSE 'unknown' END")
    return f"""
WITH V AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS _v
                          FROM category_docs WHERE date = '{date}') WHERE _v = 1 AND coalesce(len(items), 0) > 0),
N AS (SELECT * FROM (SELECT *, {region} AS _r,
                            row_number() OVER (PARTITION BY {region} ORDER BY date DESC, modified_at DESC, path DESC) AS _n
                     FROM V) WHERE _n = 1),
I AS (SELECT path, unnest(range(1, len(items) + 1)) AS pos, unnest(items) AS item FROM N),
L AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path, coalesce(item.id, '#' || pos) ORDER BY pos DESC) AS _o
                     FROM I) WHERE _o = 1)
SELECT item.kind AS kind, item.etag AS etag, item.id AS id, item.snippet.channelId AS snippet_channelId,
       item.snippet.title AS snippet_title, item.snippet.assignable AS snippet_assignable,
       item.snippet.localizedTitle AS snippet_localizedTitle, {sql_timestamp(run_ts)} AS _ingestion_timestamp,
       path AS _source_file, {region} AS region
FROM L
"""


CATEGORY_NAME_HISTORY_SQL = f"""
WITH V AS (SELECT * FROM (SELECT *, lower(trim(region, ' ')) AS _r,
                                 row_number() OVER (PARTITION BY lower(trim(region, ' ')), date
                                                    ORDER BY modified_at DESC, path DESC) AS _n
                          FROM category_docs WHERE coalesce(len(items), 0) > 0) WHERE _n = 1),
D AS (SELECT *, dense_rank() OVER (PARTITION BY _r ORDER BY date) AS doc_no FROM V),
I AS (SELECT _r AS region, date, doc_no, unnest(range(1, len(items) + 1)) AS pos, unnest(items) AS item FROM D),
K AS (SELECT region, date, doc_no, pos, {sql_whole_number("item.id")} AS category_id, item.snippet.title AS name FROM I),
L AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region, date, category_id ORDER BY pos DESC) AS _o
                     FROM K WHERE category_id IS NOT NULL) WHERE _o = 1),
S AS (SELECT *, CASE WHEN lag(doc_no) OVER w IS NULL OR lag(doc_no) OVER w <> doc_no - 1
                          OR lag(name) OVER w IS DISTINCT FROM name THEN 1 ELSE 0 END AS new_run
      FROM L WINDOW w AS (PARTITION BY region, category_id ORDER BY doc_no)),
R AS (SELECT *, sum(new_run) OVER (PARTITION BY region, category_id ORDER BY doc_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM S)
SELECT region, category_id, any_value(name) AS category_name, CAST(min(date) AS DATE) AS valid_from,
       CAST(max(date) AS DATE) AS valid_to, CAST(count(*) AS INTEGER) AS days
FROM R GROUP BY region, category_id, run
"""


def partition_replace_evolution_sql(run_ts) -> str:
    first = categories_to_silver_sql("2024-03-10", run_ts)
    second = categories_to_silver_sql("2024-03-25", run_ts)
    return f"""
SELECT * REPLACE (CAST(NULL AS VARCHAR) AS snippet_localizedTitle) FROM ({first}) WHERE region <> 'us'
UNION ALL
SELECT * FROM ({second}) WHERE region = 'us'
"""
