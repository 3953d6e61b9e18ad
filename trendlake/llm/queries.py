"""The text operators over the tables of a data folder, one function of (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import bpe, collocations, fill_in_middle, language_id, line_dedup, mixing, passage_dedup, simhash, token_counts, toxicity, vector_search
from trendlake.sources.tables import read_table


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has: line counts and the hash of what is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels")
    return toxicity.score_toxicity(docs, labels).select("doc_id", "held_out", "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of sources weighted 1, 2 and 3 in turn takes from every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and hashes of the ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of words that a document shares with another, and the document that keeps it."""
    return passage_dedup.repeated_passages(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, on components scaled to whole numbers."""
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(1024.0) * x.cast("double")))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").filter(finite).select("vec_id", scaled.alias("vector"))
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    found = language_id.identify_languages(docs.drop("lang"), language_id.fit_languages(docs))
    return found.select("doc_id", (~language_id.learns_from(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")


def middles_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut in three with its middle last: lengths, and hashes of the result and of the text rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", sha256(F.col("output")).alias("output_sha256"),
                      sha256(fill_in_middle.restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two and three words that occur together most, for every language."""
    return collocations.collocations(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text"))
