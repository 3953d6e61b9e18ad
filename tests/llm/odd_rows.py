"""Documents made up for the tests: nulls, empty and long texts, ties, repeated rows and clashing column names."""

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n.chars", T.LongType()), T.StructField("key", T.StringType()), T.StructField("size", T.LongType()),
    T.StructField("score", T.StringType()), T.StructField("fingerprint", T.StringType()),
])


def documents(spark, *texts, extra=True):
    """The given texts with ids from 1, then odd rows."""
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts, 1)]
    if extra:
        long = " ".join(f"w{i * i % 997}" for i in range(30_000))
        rows += [(101, None, "s0"), (102, "", None), (103, "  \n\t ", "s1"), (104, long, None), (105, long, "s2"), (None, "no id here at all", "s0"),
                 (None, None, None), (107, "repeated row, repeated row", "s1"), (107, "repeated row, repeated row", "s1"), (108, "Grüße 你好 🎉 ok", "s2")]
    return spark.createDataFrame([(*r, 7, "k", 3, "x", "y") for r in rows], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
