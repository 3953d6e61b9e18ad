"""BPE encoding that reuses chunks of text shared by documents, and decoding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.common import in_slices
from trendlake.llm.tokens import CUT, WordMemo, default_tokenizer, load_tokenizer, words_of

CHUNK_BYTES = 512  # mean length of a chunk; a power of two
KEPT_CHUNKS = 10_000  # chunks in each of the two generations that a worker keeps
# A fixed random number for each byte, from a multiplicative rule.
GEAR = ((np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)


def chunk_ends(data: bytes, mean: int = CHUNK_BYTES) -> list[int]:
    """Where a text's UTF-8 bytes are cut: after 32 bytes with a certain rolling hash, never inside a character.

    The cuts depend on nearby bytes only, so a passage is cut alike in every document.
    """
    raw = np.frombuffer(data, np.uint8)
    rolling = GEAR[raw]
    for width in (1, 2, 4, 8, 16):  # doubles the bytes that each hash covers
        longer = rolling.copy()
        longer[width:] += rolling[:-width] << np.uint32(width)
        rolling = longer
    ends = np.flatnonzero(rolling[:-1] >> np.uint32(32 - mean.bit_length() + 1) == 0) + 1
    return [*ends[(raw[ends] & 0xC0) != 0x80].tolist(), len(data)]


class ChunkEncoder:
    """Encodes texts chunk by chunk; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.words = WordMemo(path, lambda ids: pack(f"<{len(ids)}I", *ids))
        self.young: dict[bytes, tuple] = {}
        self.old: dict[bytes, tuple] = {}

    def encode_part(self, text: str) -> bytes:
        """The ids of a text that starts at a safe cut or at the start of its document."""
        if not text:
            return b""
        start, *words = words_of(text)
        self.words.learn(words)
        return self.words.first(start) + b"".join(map(self.words.__getitem__, words))

    def chunk(self, data: bytes) -> tuple:
        """The text before a chunk's first safe cut, the ids up to its last, and the text after it.

        A chunk without a cut is all text, then None and an empty text.
        """
        found = self.young.get(data) or self.old.get(data)
        if not found:
            text = data.decode("utf-8", "replace")
            # A cut at the very start depends on the chunk before, so it doesn't count.
            if first := CUT.search(text, 1):
                first, last = first.start(), text.rfind(" ")
                while not CUT.match(text, last):
                    last = text.rfind(" ", 0, last)
                found = text[:first], self.encode_part(text[first:last]), text[last:]
            else:
                found = text, None, ""
        if len(self.young) >= KEPT_CHUNKS:
            self.young, self.old = {}, self.young
        self.young[data] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text.

        At each join the tokens beside it can be wrong, as each chunk was
        encoded without its neighbour. So the text from the last cut of one chunk to the
        first cut of the next is encoded again. Beyond these cuts every
        encoding agrees; where a chunk has none, the repair grows over it.
        """
        data, ids, pending, at = (text or "").encode("utf-8", "replace"), [], [], 0
        for end in chunk_ends(data) if data else []:
            head, body, tail = self.chunk(data[at:end])
            pending.append(head)
            if body is not None:
                ids += [self.encode_part("".join(pending)), body]
                pending = [tail]
            at = end
        return b"".join([*ids, self.encode_part("".join(pending))])


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def decode(ids: bytes | None, path: str) -> str:
    """The text of binary token ids, special tokens included."""
    return load_tokenizer(path).decode(np.frombuffer(ids or b"", "<u4").tolist(), skip_special_tokens=False)


def encode_texts(text: Column, tokenizer_path: str | None = None) -> Column:
    """Token ids of whole texts as binary, four little-endian bytes each, without added special tokens.

    A null or empty text has no ids. Each worker process encodes a chunk that
    documents share once, as long as it is among those it met lately, which
    needs no shuffle of the text.
    """
    path = tokenizer_path or default_tokenizer()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(path)
        for texts in in_slices(batches):
            yield pd.Series([encoder.encode(t) for t in texts], dtype=object)
    return encode(text)


def decode_ids(ids: Column, tokenizer_path: str | None = None) -> Column:
    """The texts of binary token ids, special tokens included; null gives an empty text."""
    path = tokenizer_path or default_tokenizer()

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in in_slices(batches):
            yield pd.Series([decode(x, path) for x in rows], dtype=object)
    return texts(ids)


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to documents, and ``decoded``, the text that the ids give back.

    Both directions run in one worker process, which holds less than two.
    """
    path = tokenizer_path or default_tokenizer()

    @F.pandas_udf("struct<token_ids: binary, decoded: string>")
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(path)
        for texts in in_slices(batches):
            ids = [encoder.encode(t) for t in texts]
            yield pd.DataFrame({"token_ids": pd.Series(ids, dtype=object), "decoded": pd.Series([decode(x, path) for x in ids], dtype=object)})

    return (docs.withColumn("_both", there_and_back("text"))
            .withColumns({"token_ids": F.col("_both.token_ids"), "n_tokens": (F.octet_length("_both.token_ids") / 4).cast("long"),
                          "decoded": F.col("_both.decoded")}).drop("_both"))
