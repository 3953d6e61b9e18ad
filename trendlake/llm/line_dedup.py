"""Drop lines that several documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.common import WHITE_SPACE, bind, sheltered, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() folds more than A-Z, but not in a line of one-byte characters, where it is much faster.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_shared_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """Drop the lines found in at least ``min_docs`` documents, except in the document with the smallest id.

    Lines are compared by ``line_key``; keys under ``min_chars`` code points
    are never dropped. The other lines stay in place. Adds ``n_lines`` (before
    dropping) and ``n_dropped``; every other column is kept.

    A null or empty text counts as one empty line and comes back empty. Rows
    that share a doc_id count as one document; rows without one count together
    as a document after all others. An empty table gives an empty table.
    """
    rows, restore = sheltered(docs, "doc_id", "text")
    rows = rows.withColumn("text", F.coalesce("text", F.lit("")))
    same_text = F.xxhash64("text")  # with doc_id, names a row without its text

    lines = (rows.select("doc_id", same_text.alias("text_hash"), F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
             .select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
             .filter(F.length("key") >= min_chars)
             # Two 64-bit hashes with different seeds tell trillions of lines apart.
             .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit("second"), F.col("key")).alias("h2")))
    lines = stored(lines, "lines")
    # One row for each line and document first, so that a very common line is counted in many tasks.
    shared = (lines.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
              .groupBy("h1", "h2").agg(F.count("one").alias("docs"), F.min("doc_id").alias("keeper"))
              .filter(F.col("docs") >= min_docs).select("h1", "h2", "keeper"))
    # A stored side lets Spark broadcast a small table by its real size and split the tasks of common lines.
    shared = stored(shared, "shared-lines")
    gone = (lines.join(shared, ["h1", "h2"]).filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("gone"))
            .select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"), "gone"))

    joined = rows.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (same_text == F.col("gone_hash")), "left")
    return restore(joined.withColumns({
        "n_lines": (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long"),
        "n_dropped": F.coalesce(F.size("gone"), F.lit(0)).cast("long"),
        "text": F.when(F.col("gone").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("gone"))),
    }), "n_lines", "n_dropped")


def _without(text: Column, gone: Column) -> Column:
    """The lines of ``text`` but those at the ascending positions ``gone``, cut out as the runs between them."""
    def runs(x: Column) -> Column:
        def run(i: Column) -> Column:
            start = F.when(i == 0, F.lit(0)).otherwise(F.get(x["gone"], i - 1) + 1)
            end = F.coalesce(F.get(x["gone"], i), F.size(x["lines"]))
            return F.slice(x["lines"], start + 1, end - start)
        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(x["gone"])), run)), "\n")
    return bind(F.struct(F.split(text, "\n", -1).alias("lines"), gone.alias("gone")), runs)
