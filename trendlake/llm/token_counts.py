"""Token counts of whole texts, without merging words that are tokens themselves."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.tokens import WordMemo, default_tokenizer, load_tokenizer, words_of


def whole_tokens(path: str) -> list[str]:
    """The words that, after a space, are proven to encode as exactly one token.

    A vocabulary string isn't proof: the merges may never build it. So each is encoded once.
    """
    tokenizer = load_tokenizer(path)
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    spaced = [t for t in texts if t.startswith(" ") and len(t) > 1 and " " not in t[1:]]
    found = tokenizer.encode_batch_fast(spaced, add_special_tokens=False)
    return sorted({t[1:] for t, x in zip(spaced, found) if len(x.ids) == 1})


@lru_cache(maxsize=4)
def _counts(path: str, whole: tuple[str, ...]) -> WordMemo:
    return WordMemo(path, len, dict.fromkeys(whole, 1))


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the exact number of tokens of each whole text, without added special tokens.

    Words known to be one token are counted directly and only the rest go
    through the merges. A null or empty text has none. Strings of special tokens
    inside a text count as the tokenizer takes them by default.
    """
    path = tokenizer_path or default_tokenizer()
    # As many strings as the vocabulary has at most.
    whole = docs.sparkSession.sparkContext.broadcast(tuple(whole_tokens(path)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo = _counts(path, whole.value)

        def tokens(text: str | None) -> int:
            if not text:
                return 0
            start, *words = words_of(text)
            memo.learn(words)
            return memo.first(start) + sum(map(memo.__getitem__, words))
        for texts in batches:
            yield pd.Series([tokens(t) for t in texts], dtype="int64")

    return docs.withColumn("n_tokens", count("text"))
