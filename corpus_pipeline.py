"""Turn raw documents into tokens for training: filter, deduplicate, mix and encode.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame.
Its result is written as Parquet and read again as the next stage's documents.
All stages but the last return the columns that they get, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.llm.bpe import encode_documents
from trendlake.llm.common import sheltered, stored
from trendlake.llm.line_dedup import drop_shared_lines
from trendlake.llm.mixing import mix_sources, repeat_documents
from trendlake.llm.simhash import one_of_each_group
from trendlake.llm.toxicity import score_toxicity
from trendlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects.

    Null and empty texts are judged like clean ones and stay; repeated rows are judged alike.
    """
    rows, restore = sheltered(docs, "doc_id", "text")
    return restore(score_toxicity(rows, read_table(spark, data_dir, "labels")).filter("predicted = 0"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each line that documents share in one of them only.

    Every document stays, even if no line does; a null text becomes an empty one.
    Rows with the same doc_id count as one document and keep the same lines.
    """
    rows, restore = sheltered(docs, "doc_id", "text")
    return restore(drop_shared_lines(rows))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are at most two bits apart.

    Documents without words are near duplicates of each other. Of rows with the same
    doc_id one stays; rows without one all stay.
    """
    return one_of_each_group(docs, shingle_words=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words.

    Documents without words are left out. A null source is a source of its own.
    """
    return repeat_documents(docs, mix_sources(docs.select("doc_id", "source", "text")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each document and the text that they decode to.

    Null and empty texts have no tokens and decode to an empty text.
    """
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
