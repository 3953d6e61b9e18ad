"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 16
SLICE_CHARS = 1 << 20  # characters handled together, which bounds a task's memory


class LanguageModel(NamedTuple):
    """Languages in ascending order, the log of their share of documents and one row of log-probabilities each."""
    languages: list[str]
    priors: np.ndarray
    log_probabilities: np.ndarray


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For every code point: 2 for a letter, 1 for a mark that belongs to one, 0 for anything else."""
    kinds = {"L": 2, "M": 1}
    return np.array([kinds.get(unicodedata.category(chr(i))[0], 0) for i in range(0x110000)], np.uint8)


def text_slices(texts: pd.Series) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Whole texts in groups of limited size: row numbers and strings. Null counts as empty.

    A text over the limit is divided at spaces, or at the limit where it has none for so long.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        at, text = 0, text or ""
        while at == 0 or at < len(text):
            end = len(text)
            if end - at > SLICE_CHARS:
                end = at + SLICE_CHARS
                space = text.rfind(" ", at + 1, end)
                end = space if space > 0 else end
            rows.append(row)
            parts.append(text[at:end].lower())
            size += end - at
            at = max(end, 1)
            if size >= SLICE_CHARS:
                yield np.array(rows), parts
                rows, parts, size = [], [], 0
    if rows:
        yield np.array(rows), parts


def character_grams(parts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the runs of one, two and three characters in words, and the number of the string each is in.

    The gap before and after a word counts as a character of it.
    """
    points = np.frombuffer((" " + " ".join(parts) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])  # each string owns the gap before it
    points = np.where(character_kinds()[points] > 0, points, 0).astype(np.uint32)
    a, b, c = (points[i:i + len(owner)] for i in range(3))
    pair = a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77) + np.uint32(2)
    for found, gram in ((a > 0, a * np.uint32(0xC2B2AE3D)), ((a | b) > 0, pair), (b > 0, pair * np.uint32(3) + c * np.uint32(0x27D4EB2F))):
        yield ((gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D))[found] >> np.uint32(16), owner[found]


def learns_from(doc_id: Column) -> Column:
    """True for three quarters of the documents, chosen by id; the others are held out for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2, F.lit(False))


def fit_languages(docs: DataFrame, max_languages: int = 256, smoothing: float = 0.1) -> LanguageModel:
    """Count the n-grams of all documents that have a ``lang`` and that ``learns_from`` allows.

    The counts are added up by Spark. The driver gets one row of 65,536
    numbers for each language, and more than ``max_languages`` values raise an
    error, so the size of the model is bounded.
    """
    known = docs.filter(learns_from(F.col("doc_id")) & F.col("lang").isNotNull()).select("lang", "text")
    shares = known.groupBy("lang").agg(F.count(F.lit(1)).alias("docs")).limit(max_languages + 1).collect()
    if len(shares) > max_languages:
        raise ValueError(f"lang has over {max_languages} different values")
    shares.sort(key=lambda r: r["lang"])
    languages = [r["lang"] for r in shares]
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS)))
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for rows in batches:
            for lang, texts in rows.groupby("lang", sort=False)["text"]:
                seen = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for _, parts in text_slices(texts):
                    for buckets, _ in character_grams(parts):
                        seen += np.bincount(buckets, minlength=BUCKETS)
        for lang, seen in totals.items():
            used = np.flatnonzero(seen)
            yield pd.DataFrame({"language": number[lang], "bucket": used, "n": seen[used]})

    counts = known.mapInPandas(count, "language int, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    table = np.zeros((len(languages), BUCKETS))
    # At most 65,536 rows for each language.
    for rows in counts.groupBy("language").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("n")).toLocalIterator():
        table[rows["language"], rows["buckets"]] = rows["n"]
    table += smoothing
    docs_in = np.array([r["docs"] for r in shares], float)
    return LanguageModel(languages, np.log(docs_in / docs_in.sum()), np.log(table / table.sum(axis=1, keepdims=True)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability that the model gives this language.

    Only the whole text counts. A text that is null, empty or without a letter
    gets ``und`` and a score of 0, and so does every text if the model knows no
    language. Of equally likely languages the first by name is taken. Repeated
    rows get equal results; other columns stay, but for old ones of these names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, priors, table = shared.value
        for texts in batches:
            likely, letters = np.tile(priors, (len(texts), 1)), np.zeros(len(texts), bool)
            for rows, parts in text_slices(texts):
                letters[[r for r, p in zip(rows, parts) if any(map(str.isalpha, p))]] = True
                for buckets, owner in character_grams(parts):
                    for i in range(len(languages)):
                        np.add.at(likely[:, i], rows, np.bincount(owner, table[i, buckets], len(parts)))
            if not languages:
                yield pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
                continue
            best = likely.argmax(axis=1)
            score = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({"lang_pred": np.where(letters, np.array(languages, object)[best], UNDETERMINED), "score": np.where(letters, score, 0.0)})

    others = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "_found")]
    found = docs.withColumn("_found", predict(F.col("text")))
    return found.select(*[found["`" + c.replace("`", "``") + "`"] for c in others], "_found.lang_pred", "_found.score")
