"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Name the component of every node in ``links`` (columns ``a``, ``b``).

    Returns ``node`` and ``root``, a node that stands for its component. In
    each round every node joins the neighbour that comes first in a random
    order; the graph between the joined groups is what remains. The number of
    groups falls by a constant factor a round, on long chains too. Without
    links the result is empty.
    """
    def next_links(df: DataFrame) -> DataFrame:
        return stored(df.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")

    left, steps = next_links(links), []
    while not left.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), F.col(c)).alias("turn"), F.col(c).alias("first"))
        ways = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(ways.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("near"))
                      .select("node", F.least("near", order("node"))["first"].alias("root")), "roots")
        steps.append(step)
        to_a = step.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        to_b = step.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        left = next_links(left.join(to_a, "a").join(to_b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[0]
    for step in steps[1:]:
        found = (found.join(step.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    return found
