"""Find passages that documents share, wherever they stand in a text, and cut the later copies.

Whole paragraphs are compared by MinHash bands and their exact Jaccard similarity,
which finds copies with small changes. A shared passage seldom fills a whole
paragraph of both texts, though. So pieces of ``WORDS`` words are compared too,
which start at anchors: word shingles whose hash is the smallest among
``WINDOW`` neighbours. Anchors depend on nearby words only, so two documents
that share at least ``REACH`` words in a row have an equal piece there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.common import quoted, stored
from trendlake.llm.components import connected_components
from trendlake.llm.sketches import SHINGLE_WORDS, shingle_hashes

WORDS, WINDOW = 23, 22
REACH = WINDOW + SHINGLE_WORDS - 1 + WORDS - 1  # so many words in a row hold a whole piece: 48
BANDS, ROWS = 6, 2  # finds 99.8 % of paragraphs with a similarity of 0.8
PART = 500  # larger bands are compared in pairs of parts of about this size
RUN = T.StructType([T.StructField("first_word", T.IntegerType()), T.StructField("end_word", T.IntegerType())])


def anchors(hashes: np.ndarray) -> np.ndarray:
    """Positions whose hash is the smallest in some run of ``WINDOW`` hashes; the last one, if equal.

    Only positions that a whole piece can start at count. A text under a piece has none.
    """
    hashes = hashes[:max(0, len(hashes) - (WORDS - SHINGLE_WORDS))]
    if not len(hashes):
        return np.zeros(0, np.int64)
    if len(hashes) <= WINDOW:
        return np.array([len(hashes) - 1 - int(hashes[::-1].argmin())])
    runs = np.lib.stride_tricks.sliding_window_view(hashes[::-1], WINDOW)
    return np.unique(len(hashes) - 1 - (runs.argmin(1) + np.arange(len(runs))))


def jaccard(a: str, b: str) -> float:
    """The exact share of distinct word shingles that two paragraphs have in common."""
    x, y = ({tuple(w[i:i + SHINGLE_WORDS]) for i in range(max(1, len(w) - SHINGLE_WORDS + 1))} for w in (a.split(" "), b.split(" ")))
    return len(x & y) / len(x | y)


def paragraphs_of(text: str) -> list[tuple[int, int]]:
    """First and end word of each paragraph: a line of ``WORDS`` words, or shorter lines in a row that have as many."""
    found, start, at = [], 0, 0
    for line in text.encode("utf-8", "replace").split(b"\n"):
        n = len(line.split())
        if not n or n >= WORDS:
            found += [(start, at), (at, at + n)]
            start = at + n
        at += n
    return [(s, e) for s, e in [*found, (start, at)] if e - s >= WORDS]


def bands_of(hashes: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """One row of keys, one for each MinHash band, for each span of a text's shingles."""
    seeds = np.arange(1, 2 * BANDS * ROWS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = np.append(hashes, np.uint64(0))[None] + seeds[:, None]
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):  # without these steps the rows would choose the same shingles
        mixed ^= mixed >> np.uint64(30)
        mixed *= np.uint64(factor)
    least = np.minimum.reduceat(mixed, np.ravel(spans), axis=1)[:, ::2].reshape(BANDS, ROWS, -1)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(spans), 1)
    for i in range(ROWS):
        keys = (keys ^ least[:, i]) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return np.ascontiguousarray(keys.T).view(np.int64)


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchored pieces and whole paragraphs of each text; only paragraphs have ``keys``."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows, out = batch.iloc[at:at + 500], []
            for doc_id, text in zip(rows.doc_id, rows.text):
                hashes = shingle_hashes(text)
                places = anchors(hashes)
                if not len(places):
                    continue
                ids = np.zeros(len(places), np.uint64)
                for i in [*range(0, WORDS - SHINGLE_WORDS, SHINGLE_WORDS), WORDS - SHINGLE_WORDS]:
                    ids = (ids ^ hashes[places + i]) * np.uint64(0xD6E8FEB86659FD93)
                    ids ^= ids >> np.uint64(32)
                spans = paragraphs_of(text)
                inner = [(s, e - SHINGLE_WORDS + 1) for s, e in spans]
                whole = [xxhash.xxh64_intdigest(hashes[s:e].tobytes()) for s, e in inner]
                starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
                out.append((doc_id, np.append(places, starts), np.append(places + WORDS, ends), np.append(ids, np.array(whole, np.uint64)).view(np.int64),
                            [None] * len(places) + (list(bands_of(hashes, inner)) if spans else [])))
            if out:
                ids, *numbers, keys = zip(*out)
                first, end, piece = map(np.concatenate, numbers)
                yield pd.DataFrame({"doc_id": pd.Series(ids, dtype=rows.doc_id.dtype).repeat([len(k) for k in keys]).array, "first_word": first, "end_word": end,
                                    "id": piece, "keys": pd.Series([k for ks in keys for k in ks], dtype=object)})


def links_among(ids: list[int], texts: list[str], least: float) -> list[tuple[int, int]]:
    """Links that connect all paragraphs which a chain of similarities of ``least`` connects."""
    if len(ids) == 2:
        return [(ids[0], ids[1])] if jaccard(*texts) >= least else []
    shingles = [np.unique(shingle_hashes(t)) for t in texts]
    sizes = np.array([len(s) for s in shingles])
    _, column, seen = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(ids)), sizes), seen[column] > 1
    column, row = np.unique(column[shared], return_inverse=True)[1], row[shared]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        some = (column >= start) & (column < start + 4096)
        has = np.zeros((len(ids), 4096), np.float32)
        has[row[some], column[some] - start] = 1
        common += has @ has.T
    near = common / (sizes[:, None] + sizes - common).astype(float) >= least
    left, links = np.ones(len(ids), bool), []
    for first in range(len(ids)):
        ahead = [first] if left[first] else []
        left[first] = False
        while ahead:
            one = ahead.pop()
            reached = np.flatnonzero(near[one] & left).tolist()
            left[reached] = False
            ahead += reached
            links += [(ids[one], ids[other]) for other in reached]
    return links


def similar_paragraphs(paragraphs: DataFrame, texts: DataFrame, least: float = 0.8) -> DataFrame:
    """Links ``a``, ``b`` that connect different paragraphs with a Jaccard similarity of ``least``.

    ``paragraphs`` has ``id`` and the MinHash ``keys``, ``texts`` has ``id`` and ``paragraph``, and may repeat ids.
    All paragraphs that share a band are compared exactly. Large bands are dealt out as pairs of parts,
    so that each two members meet in some task.
    """
    keys = paragraphs.groupBy("id").agg(F.first("keys").alias("keys")).select("id", F.explode("keys").alias("key"))
    keys = stored(keys, "bands")
    groups = keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor("id").alias("all"), F.min("id").alias("low")).filter("n > 1")
    # Bands with the same members need one comparison.
    groups = stored(groups.groupBy("n", "all", "low").agg(F.min("key").alias("key")).select("key", "n"), "shared-bands")
    members = stored(keys.join(groups, "key"), "band-members")
    wanted = texts.join(members.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.min("paragraph").alias("paragraph"))
    wanted = stored(wanted, "varied-paragraphs")
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own")))
    dealt = (members.withColumn("parts", parts).withColumn("own", own).withColumn("other", F.explode(others))
             .select("id", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, ids, held = None, [], []
        for rows in batches:
            found = []
            for name, one, text in zip(zip(rows.key, rows.i, rows.j), rows.id, rows.paragraph):
                if name != group:
                    found += links_among(ids, held, least) if len(ids) > 1 else []
                    group, ids, held = name, [], []
                ids.append(one)
                held.append(text)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        yield pd.DataFrame(links_among(ids, held, least) if len(ids) > 1 else [], columns=["a", "b"], dtype="int64")

    return (dealt.join(wanted, "id").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInPandas(compare, "a long, b long"))


def _paragraph_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            out = []
            for text in batch.text.iloc[at:at + 500]:
                words, hashes = text.encode("utf-8", "replace").lower().split(), shingle_hashes(text)
                for s, e in paragraphs_of(text):
                    name = np.uint64(xxhash.xxh64_intdigest(hashes[s:e - SHINGLE_WORDS + 1].tobytes())).view(np.int64)
                    out.append((name, b" ".join(words[s:e]).decode("utf-8")))
            yield pd.DataFrame(out, columns=["id", "paragraph"])


@F.pandas_udf(T.ArrayType(RUN))
def _joined(lists: pd.Series) -> pd.Series:
    """Make one run of those that overlap or touch."""
    def join(runs) -> list[dict]:
        found: list[dict] = []
        for first, end in sorted((r["first_word"], r["end_word"]) for r in runs):
            if found and first <= found[-1]["end_word"]:
                found[-1]["end_word"] = max(end, found[-1]["end_word"])
            else:
                found.append({"first_word": first, "end_word": end})
        return found
    return pd.Series([join(r) for r in lists], dtype=object)


def merged_runs(spots: DataFrame, *by: str) -> DataFrame:
    """Join the runs ``first_word`` to ``end_word`` that overlap or touch and agree in the columns ``by``."""
    return (spots.groupBy(*by).agg(F.collect_set(F.struct("first_word", "end_word")).alias("runs"))
            .select(*by, F.explode(_joined("runs")).alias("run")).select(*by, "run.*"))


@F.pandas_udf(T.ArrayType(T.StructType([*RUN, T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])))
def _surroundings(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """The ``REACH`` words before each run, the nearest first, and those after it."""
    def around(text: str, wanted) -> list[dict]:
        words = text.encode("utf-8", "replace").lower().split()
        join = lambda some: b" ".join(some).decode("utf-8")
        return [{"first_word": s, "end_word": e, "before": join(words[max(0, s - REACH):s][::-1]), "after": join(words[e:e + REACH])}
                for s, e in ((r["first_word"], r["end_word"]) for r in wanted)]
    return pd.Series([around(t, r) for t, r in zip(texts, runs)], dtype=object)


@F.pandas_udf(T.IntegerType())
def _equal_words(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many words two texts have in common from their start."""
    def count(x: str, y: str) -> int:
        x, y = x.split(" ") if x else [], y.split(" ") if y else []
        return next((i for i, (v, w) in enumerate(zip(x, y)) if v != w), min(len(x), len(y)))
    return pd.Series([count(x, y) for x, y in zip(a, b)], dtype="int32")


def extended_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Lengthen runs word by word in both directions until they differ from the kept copy.

    ``runs`` has doc_id, first_word, end_word and the same of the kept copy: passage_id, kept_first, kept_end.
    ``REACH`` words are enough, as a longer equal stretch has a piece, and so a run, of its own.
    """
    kept = runs.select(F.col("passage_id").alias("doc_id"), F.col("kept_first").alias("first_word"), F.col("kept_end").alias("end_word"))
    wanted = (runs.select("doc_id", "first_word", "end_word").unionByName(kept)
              .groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "end_word")).alias("runs")))
    around = docs.join(wanted, "doc_id").select("doc_id", F.explode(_surroundings("text", "runs")).alias("s")).select("doc_id", "s.*")
    # Rows that share a doc_id give one surrounding.
    around = stored(around.groupBy("doc_id", "first_word", "end_word").agg(F.min(F.struct("before", "after")).alias("own")), "surroundings")
    other = around.withColumnsRenamed({"doc_id": "passage_id", "first_word": "kept_first", "end_word": "kept_end", "own": "kept"})
    both = runs.join(around, ["doc_id", "first_word", "end_word"]).join(other, ["passage_id", "kept_first", "kept_end"])
    more = both.withColumn("left", _equal_words("own.before", "kept.before")).withColumn("right", _equal_words("own.after", "kept.after"))
    return more.select("doc_id", "passage_id", *((F.col(c) - F.col("left")).alias(c) for c in ("first_word", "kept_first")),
                       *((F.col(c) + F.col("right")).alias(c) for c in ("end_word", "kept_end")))


def repeated_passages(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row for each run of words that a document shares with another.

    Returns doc_id, ``first_word`` and ``end_word`` (positions in the text's words, the end
    excluded), ``passage_id``, the smallest doc_id with such a passage, and ``removed``:
    whether the run is a later copy. Documents that repeat nothing
    don't appear. Texts under ``WORDS`` words, null ones and rows without a doc_id are
    left out; rows that share a doc_id count as one document.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(docs.mapInPandas(_pieces, f"doc_id {kind}, first_word int, end_word int, id long, keys array<long>"), "pieces")
    texts = docs.select("text").mapInPandas(_paragraph_texts, "id long, paragraph string")
    roots = stored(connected_components(similar_paragraphs(pieces.filter("keys is not null"), texts, least)), "paragraph-groups")

    spots = (pieces.filter("keys is not null").join(roots.withColumnRenamed("node", "id"), "id", "left")
             .select("doc_id", "first_word", "end_word", F.coalesce("root", "id").alias("root"))
             .unionByName(pieces.filter("keys is null").select("doc_id", "first_word", "end_word", F.col("id").alias("root"))))
    classes = stored(spots.groupBy("root").agg(F.min(F.struct("doc_id", "first_word", "end_word")).alias("kept"), F.max("doc_id").alias("last"))
                     .filter("kept.doc_id <> last").select("root", "kept"), "passages")
    spots = stored(spots.join(classes, "root").select(
        "doc_id", "first_word", "end_word", F.col("kept.doc_id").alias("passage_id"), (F.col("kept.first_word") - F.col("first_word")).alias("ahead"),
        (F.col("kept.end_word") - F.col("end_word")).alias("end_ahead")), "passage-places")

    later = merged_runs(spots.filter("doc_id <> passage_id"), "doc_id", "passage_id", "ahead", "end_ahead")
    later = later.select("doc_id", "passage_id", "first_word", "end_word", (F.col("first_word") + F.col("ahead")).alias("kept_first"),
                         (F.col("end_word") + F.col("end_ahead")).alias("kept_end"))
    later = stored(extended_runs(docs, stored(later, "runs")), "extended-runs")
    columns = ["doc_id", "passage_id", "first_word", "end_word"]
    kept = later.select(F.col("passage_id").alias("doc_id"), "passage_id", F.col("kept_first").alias("first_word"), F.col("kept_end").alias("end_word"))
    runs = merged_runs(later.select(*columns).unionByName(kept).unionByName(spots.filter("doc_id = passage_id").select(*columns)), "doc_id", "passage_id")
    return runs.select("doc_id", "first_word", "end_word", "passage_id", (F.col("doc_id") != F.col("passage_id")).alias("removed"))


def without_repeated_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut the runs that ``repeated_passages`` removes out of the texts; other white space stays as it is."""
    gone = passages.filter("removed").groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "end_word")).alias("_gone"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, r) for t, r in zip(texts, runs)], dtype=object)

    joined = docs.join(gone, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(cut("text", "_gone"))).select(*map(quoted, docs.columns))


def _cut(text: str | None, runs) -> str | None:
    """A text without the words in ``runs`` and the white space after each."""
    if text is None or runs is None or not len(runs):
        return text
    words = list(re.finditer(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", text))
    keep = np.ones(len(words), bool)
    for run in runs:
        keep[run["first_word"]:run["end_word"]] = False
    start = words[0].start() if words else len(text)
    return text[:start] + "".join(w.group() for w, k in zip(words, keep) if k)
