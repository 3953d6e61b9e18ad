"""Exact search for the highest inner products, by cover trees over queries and data.

A node of a cover tree has a centre and the distance to its farthest vector.
For a node of queries and a node of data these give a bound on every inner
product between them, so the pair is skipped when the bound is below the
worst k-th score among the node's queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.common import stored

BRANCHES, LEAF = 16, 64
FOUND = "query_id long, vec_id long, score long"


@dataclass
class Node:
    """Vectors near a centre: ``rows`` numbers them, ``radius`` is the distance to the farthest."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Build the tree. Each level takes centres as far apart as possible until they cover at half the radius."""
    rows = np.arange(len(vectors)) if rows is None else rows
    mine = vectors[rows]
    away = np.linalg.norm(mine - mine[0], axis=1)
    node = Node(mine[0], float(away.max()), rows)
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest = np.zeros(len(rows), int)
    for branch in range(1, BRANCHES):
        far = int(away.argmax())
        if away[far] <= node.radius / 2:
            break
        new = np.linalg.norm(mine - mine[far], axis=1)
        nearest[new < away] = branch
        away = np.minimum(away, new)
    node.children = [cover_tree(vectors, rows[nearest == b]) for b in range(nearest.max() + 1) if (nearest == b).any()]
    return node


class Search:
    """The k best data vectors for each query, from one block of data."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int):
        self.query_ids, self.ids, self.k = query_ids, ids, k
        self.queries, self.data = queries.astype(float), data.astype(float)
        # Whole numbers up to 2 ** 53 are exact as floats; beyond that Python's integers do the sums.
        exact = np.abs(self.queries).max(initial=0) * np.abs(self.data).max(initial=0) * queries.shape[1] < 2.0 ** 53
        self.left, self.right = (self.queries, self.data) if exact else (queries.astype(object), data.astype(object))
        self.best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
        self.worst = floors.astype(float)  # what a candidate must reach
        self.visit(cover_tree(self.queries), cover_tree(self.data))

    def bound(self, q: Node, d: Node) -> float:
        """No query in ``q`` has a higher inner product with a vector in ``d``."""
        top = q.centre @ d.centre + np.linalg.norm(q.centre) * d.radius + np.linalg.norm(d.centre) * q.radius + q.radius * d.radius
        return top + 1e-9 * (abs(top) + np.linalg.norm(q.centre) * np.linalg.norm(d.centre)) + 1e-6

    def visit(self, q: Node, d: Node) -> None:
        """Search a pair of nodes unless its bound rules it out."""
        if self.bound(q, d) < self.worst[q.rows].min():
            return
        if not q.children and not d.children:
            self.compare(q.rows, d.rows)
        elif q.children and (not d.children or q.radius > d.radius):
            for child in q.children:
                self.visit(child, d)
        else:
            for child in sorted(d.children, key=lambda c: -self.bound(q, c)):
                self.visit(q, child)

    def compare(self, q: np.ndarray, d: np.ndarray) -> None:
        """Score all pairs of two leaves and keep each query's best, ties by the smaller id."""
        scores = self.left[q] @ self.right[d].T
        enough = (scores >= self.worst[q][:, None]) & (self.ids[d][None] != self.query_ids[q][:, None])
        for i in np.flatnonzero(enough.any(1)):
            at = np.flatnonzero(enough[i])
            both = [*self.best[q[i]], *((-int(s), int(v)) for s, v in zip(scores[i][at], self.ids[d[at]]))]
            self.best[q[i]] = both = sorted(both)[:self.k]
            if len(both) == self.k:
                self.worst[q[i]] = max(self.worst[q[i]], -both[-1][0])

    def found(self) -> pd.DataFrame:
        rows = [(int(q), v, -s) for q, best in zip(self.query_ids, self.best) for s, v in best]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, cells: int = 64, sample: int = 512, block: int = 4096) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` selects.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (whole numbers). Returns query_id,
    rank from 1, vec_id and score; ties go to the smaller vec_id. A query is
    no candidate for itself, and with fewer than ``k`` candidates all are returned. Rows
    whose id, vector or any component is null take no part; vectors of another length than the
    query's are no candidates. An empty table gives an empty result.

    The top of the tree is spread over the cluster. A sample of up to ``sample`` vectors
    gives each query a first k-th score and gives up to ``cells`` centres;
    each vector goes to the nearest, in blocks of about ``block`` vectors. A block of
    queries meets only the cells that its bound doesn't rule out.
    """
    vectors = stored(vectors.filter("vec_id is not null and vector is not null and not exists(vector, x -> x is null) and size(vector) > 0")
                     .select("vec_id", "vector", is_query.alias("asks"), F.size("vector").alias("width")), "vectors")
    spark = vectors.sparkSession
    few = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vec_id", "vector", "width").collect()
    by_width = {w: ([r.vec_id for r in few if r.width == w], np.array([r.vector for r in few if r.width == w], float)) for w in {r.width for r in few}}
    known = spark.sparkContext.broadcast(by_width)

    @F.pandas_udf("struct<cell: int, away: double>")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cell, away = np.full(len(rows), -1), np.full(len(rows), np.inf)
            width = rows.map(len).to_numpy()
            for w in set(width.tolist()) & known.value.keys():
                centres, at = known.value[w][1][:cells], np.flatnonzero(width == w)
                points = np.stack(rows.iloc[at].to_list()).astype(float)
                near = ((centres ** 2).sum(1)[None] - 2 * points @ centres.T).argmin(1)
                cell[at], away[at] = near, np.linalg.norm(points - centres[near], axis=1)
            yield pd.DataFrame({"cell": cell, "away": away})

    placed = stored(vectors.withColumn("near", nearest("vector")).select("vec_id", "vector", "asks", "width", "near.*"), "vector-cells")
    # At most `cells` rows for each width in the sample, and one for each width outside it.
    areas = placed.groupBy("width", "cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect()
    blocks = {(a.width, a.cell): -(-a.n // block) for a in areas}
    radius = {(a.width, a.cell): a.radius for a in areas}
    n_queries = placed.filter("asks").count()
    groups = max(1, -(-n_queries // block))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for query_id, vector in zip(rows.vec_id, rows.vector):
                q = np.asarray(vector, float)
                ids, points = known.value.get(len(q), ([], np.zeros((0, len(q)))))
                scores = np.sort((points @ q)[np.asarray(ids, np.int64) != query_id])
                least = scores[-k] if len(scores) >= k else -np.inf
                least -= 1e-9 * abs(least) + 1e-6 if np.isfinite(least) else 0
                for (width, cell), n in blocks.items():
                    if width != len(q):
                        continue
                    top = np.inf if cell < 0 else points[cell] @ q + np.linalg.norm(q) * radius[width, cell]
                    if top + 1e-9 * abs(top) + 1e-6 >= least:
                        out += [(query_id, vector, least, width, cell, b) for b in range(n)]
            yield pd.DataFrame(out, columns=["query_id", "query", "least", "width", "cell", "block"])

    asked = (placed.filter("asks").select("vec_id", "vector")
             .mapInPandas(route, "query_id long, query array<long>, least double, width int, cell int, block int")
             .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(groups))))
    sizes = spark.createDataFrame([(*key, n) for key, n in blocks.items()], "width int, cell int, n int")
    data = (placed.join(F.broadcast(sizes), ["width", "cell"])
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("n")).cast("int"))
            # Each block of data meets the queries in blocks too.
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>"))))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return Search(queries.query_id.to_numpy(), np.stack(queries["query"].to_list()), queries.least.to_numpy(),
                      rows.vec_id.to_numpy(), np.stack(rows.vector.to_list()), k).found()

    keys = ["width", "cell", "block", "part"]
    found = (asked.groupBy(*keys).cogroup(data.select(*keys, "vec_id", "vector").groupBy(*keys)).applyInPandas(search, FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
