"""Mix sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.common import bind, sheltered, stored

BUCKET = 512  # documents settled in one array


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """Each source's ``source_size``, ``units`` (rows) and ``target`` words.

    Sources in order, null last, take the weights in turn and share the total
    size by them. A target stops at ``max_copies`` times its source's size; the
    excess goes to the others by weight. The windows see one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    per_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("units"))
                  .withColumn("weight", weight).withColumn("cap", F.lit(max_copies) * F.col("source_size")))
    # Sources that fill up first come first. What each word of weight gets, once all sources before have filled up, is highest
    # at the first source that doesn't, and that is everyone's share.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest, everyone = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    share = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (per_source.withColumn("share", share).withColumn("share", F.max("share").over(everyone))
            .select("source", "source_size", "units", F.least(F.col("cap").cast("double"), F.col("share") * F.col("weight")).alias("target")))


def _chance(*parts: Column) -> Column:
    """A number from 0 to 1 that only depends on its arguments."""
    return (F.xxhash64(*parts).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53))


def _settle(state: Column, new: Column, seed: int) -> Column:
    """Move words between the document held and a new one until one of them is in or out.

    The direction is random, with odds that keep each document's expected
    share; the words that both take together stay the same.
    """
    held = state["held"]
    up = F.least((1 - held["share"]) * held["size"], new["share"] * new["size"])
    down = F.least(held["share"] * held["size"], (1 - new["share"]) * new["size"])

    def outcome(m: Column) -> Column:
        rises = m["chance"] * (m["up"] + m["down"]) < m["down"]
        moved = F.when(rises, m["up"]).otherwise(-m["down"])
        held_done = F.when(rises, m["up"] == (1 - held["share"]) * held["size"]).otherwise(m["down"] == held["share"] * held["size"])
        done = F.when(held_done, F.struct(held["doc_id"].alias("doc_id"), rises.cast("int").alias("extra"))).otherwise(
            F.struct(new["doc_id"].alias("doc_id"), (~rises).cast("int").alias("extra")))
        left = F.when(held_done, F.struct(new["doc_id"].alias("doc_id"), new["size"].alias("size"), (new["share"] - moved / new["size"]).alias("share"))).otherwise(
            F.struct(held["doc_id"].alias("doc_id"), held["size"].alias("size"), (held["share"] + moved / held["size"]).alias("share")))
        return F.struct(left.alias("held"), F.concat(state["done"], F.array(done)).alias("done"))

    chance = _chance(F.lit(seed), held["doc_id"], new["doc_id"])
    return bind(F.struct(up.alias("up"), down.alias("down"), chance.alias("chance")), outcome)


def round_shares(units: DataFrame, seed: int = 7) -> DataFrame:
    """Decide by pivotal rounding which documents are taken once more.

    ``units`` has source, units (rows of the source), doc_id, size and share,
    the fraction of the document to take, between 0 and 1. Documents of a source
    are dealt into arrays of about ``BUCKET``. Each array settles all its
    documents but one, and those left over meet in the next level, until one is
    left for each source, which is rounded to the nearer side. So a source's words
    miss their target by at most half a document. Large documents come first, so
    that small ones can even them out. Returns source, doc_id and extra (0 or 1).
    """
    id_type = units.schema["doc_id"].dataType.simpleString()
    nothing = F.array().cast(f"array<struct<doc_id:{id_type},extra:int>>")
    most = units.agg(F.max("units")).first()[0] or 0
    settled, level = [], 0
    while most > 1 or not settled:
        most, level = ceil(most / BUCKET), level + 1
        buckets = F.ceil(F.col("units") / BUCKET)
        item = F.struct((-F.col("size")).alias("turn"), F.xxhash64(F.lit(seed), "doc_id").alias("tie"), "doc_id", "size", "share")
        groups = (units.groupBy("source", buckets.alias("buckets"), F.pmod(F.xxhash64(F.lit(level), "doc_id"), buckets).alias("bucket"))
                  .agg(F.array_sort(F.collect_list(item)).alias("items")))
        bare = F.transform("items", lambda x: F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), x["share"].alias("share")))
        start = F.struct(F.get("items", F.lit(0)).alias("held"), nothing.alias("done"))
        groups = (groups.select("source", "buckets", bare.alias("items"))
                  .select("source", F.col("buckets").alias("units"), F.aggregate(F.slice("items", 2, F.size("items")), start, lambda s, x: _settle(s, x, seed)).alias("end"))
                  .select("source", "units", "end.*"))
        groups = stored(groups, "rounding")
        settled.append(groups.select("source", F.explode("done").alias("d")).select("source", "d.*"))
        units = groups.select("source", "units", "held.*")
    last = units.select("source", "doc_id", (F.col("share") >= 0.5).cast("int").alias("extra"))
    for part in settled:
        last = last.unionByName(part)
    return last


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3, seed: int = 7) -> DataFrame:
    """Decide how often the mix takes each document, so that sources reach their target words.

    Returns the rows without their text and with ``size`` (words),
    ``source_size``, ``target`` (words of its source), ``copies`` and ``taken``
    (copies times size). The same rows give the same mix. Rows of one source that share a doc_id
    are decided together, those without one included; documents without words
    are not taken. A null source is a source like any other.
    """
    rows, restore = sheltered(docs, "doc_id", "source", "text")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = stored(rows.withColumn("size", words).drop("text"), "document-sizes")
    units = sizes.groupBy("source", "doc_id").agg(F.sum("size").alias("size"))
    targets = stored(source_targets(units, weights, max_copies), "source-targets")

    def same(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
        other = other.withColumnsRenamed({k: f"_{k}" for k in keys})
        on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        return df.join(other, on).drop(*[f"_{k}" for k in keys])

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = same(units, targets, "source").withColumn("whole", F.floor(rate)).withColumn("share", rate - F.floor(rate))
    extra = round_shares(units.filter("size > 0 and share > 0").select("source", "units", "doc_id", F.col("size").cast("double"), "share"), seed)
    wholes = targets.select("source", "source_size", "target", F.floor(rate).alias("whole"))
    decided = same(sizes, wholes, "source")
    extra = extra.filter("extra = 1").withColumnsRenamed({"source": "_source", "doc_id": "_doc_id"})
    decided = decided.join(extra, F.col("source").eqNullSafe(F.col("_source")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0).cast("long")
    return restore(decided.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size")),
                   "size", "source_size", "target", "copies", "taken")


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: each document as often as ``mix_sources`` takes it, with the columns of ``docs``."""
    taken = (mix.filter("copies > 0").select(F.col("source").alias("_source"), F.col("doc_id").alias("_doc_id"), "copies").distinct())
    again = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    rows, restore = sheltered(docs, "doc_id", "source", "text")
    rows = rows.join(taken, F.col("source").eqNullSafe(F.col("_source")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    return restore(rows.withColumn("_copy", again))
