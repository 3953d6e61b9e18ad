"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.common import sheltered, stored
from trendlake.llm.components import connected_components

SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once, which bounds memory for very long texts


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text: the bits set in over half of its shingles' XXH64 hashes.

    Words are runs without white space, with A-Z in lower case. A text with
    fewer words than a shingle is one shingle; without words it gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    n = max(1, len(words) - shingle_words + 1) if words else 0
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                              for i in range(at, min(n, at + BLOCK))), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """A column of SimHash fingerprints as signed longs."""
    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return compute(text)


def similar_fingerprints(prints: DataFrame, max_bits: int = 2, long_list: int = 64) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fp``) that join all within ``max_bits``.

    Fingerprints that differ in at most d bits agree in at least 8 - d of their
    8 bytes. An inverted index lists the fingerprints under each choice of 8 - d
    byte positions with their values, so such a pair meets in a list. For each pair
    the shared bytes are counted, pairs under the minimum are dropped, and the
    bits of the rest compared.

    A list of over ``long_list`` fingerprints isn't paired up. Two fingerprints
    are within two bits exactly when some value is within one bit of both, so
    its members are linked through those values, 65 for each.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    least = 8 - max_bits
    masks = [sum(0xFF << 8 * i for i in positions) for positions in combinations(range(8), least)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = (prints.select("fp", F.explode(F.array(*[F.struct(F.lit(k).alias("positions"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes"))
                                                     for k, m in enumerate(signed)])).alias("under"))
             .groupBy("under").agg(F.collect_list("fp").alias("fps"))  # at most 2 ** (8 * max_bits) values
             .filter(F.size("fps") > 1))
    lists = stored(lists, "fingerprint-lists")

    pairs = (lists.filter(F.size("fps") <= long_list).select("fps", F.explode("fps").alias("a"))
             .select("a", F.explode("fps").alias("b")).filter("a < b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    shared_bytes = reduce(lambda x, y: x + y, [(F.shiftrightunsigned(differ, 8 * i).bitwiseAND(F.lit(0xFF)) == 0).cast("int") for i in range(8)])
    pairs = pairs.filter(shared_bytes >= least).filter(F.bit_count(differ) <= max_bits).distinct()
    if max_bits == 0:
        return pairs

    crowded = lists.filter(F.size("fps") > long_list).select(F.explode("fps").alias("fp")).distinct()
    flips = [0] + [1 << i for i in range(63)] + [-(1 << 63)]
    # For one bit, values on the way between the two would also join pairs two bits apart; there b itself is the value.
    via = crowded.select("fp", F.explode(F.array(*[F.lit(x) for x in flips])).alias("flip"))
    near = via.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
    if max_bits == 1:
        links = near.join(crowded.select(F.col("fp").alias("value")), "value").filter("fp < value").select(F.col("fp").alias("a"), F.col("value").alias("b"))
    else:
        links = (near.groupBy("value").agg(F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1)
                 .select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).filter("a <> b"))
    return pairs.unionByName(links)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Add each document's ``fingerprint`` (long) and ``component_id``, the smallest doc_id that links reach.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits. Texts that are null, empty or without words share the fingerprint
    zero and link like any others. Rows without a doc_id take part; the
    component_id is null only if no member has an id. Columns other than the
    text are kept.
    """
    rows, restore = sheltered(docs, "doc_id", "text")
    rows = stored(rows.withColumn("fingerprint", fingerprints(F.col("text"), shingle_words)).drop("text"), "fingerprints")
    prints = rows.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id"))
    roots = stored(connected_components(similar_fingerprints(prints.select("fp"), max_bits)), "fingerprint-groups")
    merged = stored(prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
                    .select("fp", "first_id", F.coalesce("root", "fp").alias("root")), "fingerprint-roots")
    firsts = stored(merged.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    groups = stored(merged.join(firsts, "root").select(F.col("fp").alias("fingerprint"), "component_id"), "fingerprint-components")
    return restore(rows.join(groups, "fingerprint"), "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest doc_id.

    Of rows that share this doc_id, one stays, the same in every run. Rows
    without a doc_id can't be told apart and all stay.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), shingle_words, max_bits)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    rows, restore = sheltered(docs, "doc_id", "text")
    others = [F.xxhash64(F.to_json("_others"))] if "_others" in rows.columns else []
    versions = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"), *others)
    one = restore(rows.join(first, "doc_id", "left_semi").withColumn("_version", F.row_number().over(versions)).filter("_version = 1"))
    return one.unionByName(docs.filter("doc_id is null"))
