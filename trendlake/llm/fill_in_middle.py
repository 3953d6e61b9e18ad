"""Reorder texts for training a model to fill in a missing middle."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.common import bind, sheltered

CONTAINER = 1 << 16
ARRAY_LIMIT = 4096  # positions up to which an array takes no more room than a bitmap


class Marks(NamedTuple):
    """The strings put before the prefix, the suffix and the middle."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class BoundarySet:
    """The byte positions at which a UTF-8 text may be cut: before each character and at the end.

    Positions are kept in containers of 65,536 bytes. Each is a list of runs, an
    array or a bitmap, whichever is smallest. ``before`` holds how many positions lie
    in earlier containers, so the k-th one is found by searching ``before`` and then
    looking into one container.
    """

    def __init__(self, data: bytes):
        self.size = len(data)
        found = np.frombuffer(data, np.int8) >= -64  # bytes from 0x80 to 0xBF continue a character
        self.containers, counts = [], [0]
        for at in range(0, len(data), CONTAINER):
            part = found[at:at + CONTAINER]
            count = int(np.count_nonzero(part))
            edges = np.flatnonzero(np.diff(part, prepend=False, append=False))
            if 2 * len(edges) <= min(2 * count, CONTAINER // 8):
                starts, ends = edges[::2], edges[1::2]
                self.containers.append(("runs", (starts.astype(np.uint16), np.concatenate([[0], np.cumsum(ends - starts)]))))
            elif count <= ARRAY_LIMIT:
                self.containers.append(("array", np.flatnonzero(part).astype(np.uint16)))
            else:
                self.containers.append(("bitmap", np.packbits(part)))
            counts.append(count)
        self.before = np.cumsum(counts)

    def __len__(self) -> int:
        return int(self.before[-1]) + 1

    def select(self, k: int) -> int:
        """The k-th position, counted from 0; the last one is the end of the text."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        if k == self.before[-1]:
            return self.size
        number = int(np.searchsorted(self.before, k, side="right")) - 1
        kind, held = self.containers[number]
        left = k - int(self.before[number])
        if kind == "runs":
            starts, lengths = held
            run = int(np.searchsorted(lengths, left, side="right")) - 1
            local = int(starts[run]) + left - int(lengths[run])
        elif kind == "array":
            local = int(held[left])
        else:
            upto = np.cumsum(np.bitwise_count(held), dtype=np.int64)
            byte = int(np.searchsorted(upto, left, side="right"))
            rest = left - (int(upto[byte - 1]) if byte else 0)
            local = 8 * byte + int(np.flatnonzero(np.unpackbits(held[byte:byte + 1]))[rest])
        return number * CONTAINER + local


def text_cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """The characters of a UTF-8 text and two cuts in ascending order, as numbers of characters and of bytes."""
    for texts, ones, others in batches:
        rows = []
        for data, one, other in zip(texts, ones, others):
            allowed = BoundarySet(data)
            first, second = sorted((int(one) % len(allowed), int(other) % len(allowed)))
            rows.append((len(allowed) - 1, first, second, allowed.select(first), allowed.select(second)))
        yield pd.DataFrame(rows, columns=["n", "first", "second", "first_at", "second_at"])


def random_number(doc_id: Column, seed: str, which: int) -> Column:
    """A 32-bit number that depends on the seed and the id: the given group of eight digits of their SHA-256."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * which - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20, marks: Marks = Marks()) -> DataFrame:
    """Cut each text at two random characters and put its middle last.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``
    (text left as it is). ``output`` holds the result with its marks, ``n`` the
    characters of the text, ``prefix_chars`` and ``middle_chars`` the parts' lengths
    (null if plain). Cuts and forms depend on the seed and doc_id only.

    A null text counts as empty. Empty texts and those that contain a mark stay
    plain, so ``restored_text`` gives back every text exactly. Repeated rows get
    equal results, and rows without an id are cut by one common number. Other
    columns stay, but for old ones of these names.
    """
    if len({m[:-1] for m in marks}) < 3 or any(a[:1] in b[1:] for a in marks for b in marks):
        raise ValueError("marks must differ before their last character, and none may begin with a character found inside one")
    rows, restore = sheltered(docs, "doc_id", "text")
    rows = rows.withColumn("_data", F.coalesce("text", F.lit("")).cast("binary"))
    cuts = F.pandas_udf(text_cuts, "n long, first long, second long, first_at long, second_at long")
    rows = rows.withColumn("_cut", cuts("_data", random_number(F.col("doc_id"), seed, 1), random_number(F.col("doc_id"), seed, 2)))
    text = F.col("_data").cast("string")
    kept = (F.col("_cut.n") == 0) | (random_number(F.col("doc_id"), seed, 3) % 100 >= 100 - plain_percent)
    for mark in marks:
        kept = kept | F.contains(text, F.lit(mark))
    suffix_first = random_number(F.col("doc_id"), seed, 4) % 100 < suffix_first_percent
    rows = rows.withColumn("form", F.when(kept, "plain").when(suffix_first, "spm").otherwise("psm"))

    def part(start: Column, end: Column) -> Column:
        return F.substr("_data", (start + 1).cast("int"), (end - start).cast("int")).cast("string")

    first, second = F.col("_cut.first_at"), F.col("_cut.second_at")
    prefix = F.concat(F.lit(marks.prefix), part(F.lit(0), first))
    middle = F.concat(F.lit(marks.middle), part(first, second))
    suffix = F.concat(F.lit(marks.suffix), part(second, F.octet_length("_data")))
    is_plain = F.col("form") == "plain"
    return restore(rows.withColumns({
        "n": F.col("_cut.n"),
        "prefix_chars": F.when(~is_plain, F.col("_cut.first")),
        "middle_chars": F.when(~is_plain, F.col("_cut.second") - F.col("_cut.first")),
        "output": F.when(is_plain, text).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle)),
    }), "n", "form", "prefix_chars", "middle_chars", "output")


def restored_text(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    def between(x: Column, start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(x, start, -1), end, 1)

    def joined(x: Column) -> Column:
        middle = F.substring_index(x, marks.middle, -1)
        psm = F.concat(between(x, marks.prefix, marks.suffix), middle, between(x, marks.suffix, marks.middle))
        spm = F.concat(between(x, marks.prefix, marks.middle), middle, between(x, marks.suffix, marks.prefix))
        return F.when(form == "psm", psm).otherwise(spm)

    return F.when(form == "plain", output).otherwise(bind(output, joined))
