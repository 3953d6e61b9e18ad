"""Fingerprints of texts that can be merged and compared: the smallest hashes of their word shingles.

A fingerprint holds up to ``SIZE`` distinct 64-bit hashes in ascending order,
eight big-endian bytes each. Equal texts have equal fingerprints, and the
fingerprint of several texts together is the merger of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 256
SHINGLE_WORDS = 5
HELD_GROUPS = 10_000  # groups that a task merges in memory before it hands them on


def shingle_hashes(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``shingle_words`` words, in order.

    Words are runs without white space, with A-Z in lower case. A shorter text
    is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashed
    width = min(shingle_words, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashed[i:len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


@lru_cache(maxsize=8)
def fingerprint(text: str | None) -> bytes:
    """The fingerprint of a whole text; empty without words."""
    return np.unique(shingle_hashes(text))[:SIZE].astype(">u8").tobytes()


def merged(fingerprints: list[bytes]) -> bytes:
    """The fingerprint of all texts together."""
    return np.unique(np.frombuffer(b"".join(fingerprints), ">u8"))[:SIZE].tobytes()


def resemblance(a: bytes, b: bytes) -> float:
    """The estimated share of distinct shingles that two texts have in common; 1 for two without any."""
    if a == b:
        return 1.0
    x, y = np.frombuffer(a, ">u8"), np.frombuffer(b, ">u8")
    least = np.frombuffer(merged([a, b]), ">u8")
    return float(np.isin(np.intersect1d(x, y, assume_unique=True), least, assume_unique=True).sum() / len(least))


def distinct_shingles(a: bytes) -> float:
    """The estimated number of distinct shingles; exact below ``SIZE``."""
    hashes = np.frombuffer(a, ">u8")
    return float(len(hashes)) if len(hashes) < SIZE else (SIZE - 1) / (float(hashes[-1]) / 2.0 ** 64)


def containment(a: bytes, b: bytes) -> float:
    """The estimated share of the first text's shingles that the second has too."""
    if not a:
        return 1.0
    return min(1.0, resemblance(a, b) * distinct_shingles(merged([a, b])) / distinct_shingles(a))


def compared(rows: pd.DataFrame, text: str, **others: str) -> pd.DataFrame:
    """Fingerprints of the text column ``text`` and of ``others``, and how near each of these is.

    For use inside a task that holds the texts anyway. The result has
    ``fingerprint`` and, for each name in ``others``, ``<name>_fingerprint`` and ``near_<name>``.
    """
    found = []
    for own, *rest in zip(*(rows[c] for c in (text, *others.values()))):  # row by row, as a text may come up again in the next
        one = fingerprint(own)
        found.append([one, *(x for other in map(fingerprint, rest) for x in (other, resemblance(one, other)))])
    names = [x for name in others for x in (f"{name}_fingerprint", f"near_{name}")]
    return pd.DataFrame(found, columns=["fingerprint", *names], index=rows.index)


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a binary fingerprint for each text column: ``columns`` maps text columns to new names.

    Null texts count as empty.
    """
    fields = ", ".join(f"f{i} binary" for i in range(len(columns)))

    @F.pandas_udf(f"struct<{fields.replace(' binary', ': binary')}>")
    def compute(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = (texts,) if isinstance(texts, pd.Series) else texts  # Spark hands a single column over as it is
            rows = [tuple(map(fingerprint, row)) for row in zip(*texts)]
            yield pd.DataFrame(rows, columns=[f"f{i}" for i in range(len(columns))], dtype=object)

    found = df.withColumn("_prints", compute(*columns))
    return found.withColumns({name: F.col("_prints")[f"f{i}"] for i, name in enumerate(columns.values())}).drop("_prints")


def resemblance_of(a: Column, b: Column) -> Column:
    """``resemblance`` of two fingerprint columns."""
    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([resemblance(i or b"", j or b"") for i, j in zip(x, y)], dtype=float)
    return compare(a, b)


def merge_by(df: DataFrame, group: str, prints: str = "fingerprint") -> DataFrame:
    """One fingerprint for each value of ``group``, null included, and its estimated distinct shingles.

    Each task first merges what it holds of a group, so that a group with most
    of the rows sends on a few fingerprints only.
    """
    kind = df.schema[group].dataType.simpleString()

    def partly(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = {}
        frame = lambda: pd.DataFrame({"name": pd.Series(list(held), dtype=object), "part": pd.Series(list(held.values()), dtype=object)})
        for rows in batches:
            for name, one in zip(rows.name.astype(object).where(rows.name.notna(), None), rows.part):
                held[name] = merged([held.get(name, b""), one or b""])
            if len(held) > HELD_GROUPS:
                yield frame()
                held.clear()
        yield frame()

    def wholly(rows: pd.DataFrame) -> pd.DataFrame:
        whole = merged(list(rows.part))
        return pd.DataFrame({"name": rows.name[:1], "part": [whole], "distinct_shingles": [distinct_shingles(whole)]})

    parts = df.select(F.col(group).alias("name"), F.col(prints).alias("part")).mapInPandas(partly, f"name {kind}, part binary")
    return (parts.groupBy("name").applyInPandas(wholly, f"name {kind}, part binary, distinct_shingles double")
            .withColumnsRenamed({"name": group, "part": prints}))
