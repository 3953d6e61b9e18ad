import numpy as np
from pyspark.sql import functions as F

from trendlake.llm.vector_search import cover_tree, top_inner_products


def brute_force(rows, k):
    good = [(i, v) for i, v in rows if i is not None and v and None not in v]
    out = set()
    for q, a in good:
        if q % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q and len(a) == len(b))
            out |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)}
    return out


def search(spark, rows, **how):
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("score", F.lit("clash"))
    return {tuple(r) for r in top_inner_products(vectors, F.col("vec_id") % 10 == 0, **how).collect()}


def test_equals_brute_force_with_ties_copies_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-900, 900, (6, 8))
    rows = [(i, (centres[i % 6] + rng.integers(-60, 60, 8)).tolist()) for i in range(900)]
    rows += [(1000 + i, [5] * 8) for i in range(300)]  # one common vector
    rows += [(2000, None), (2010, [1, None, 2, 3, 4, 5, 6, 7]), (None, [1] * 8), (2020, []), (2030, [3, 4]), (2040, [1, 2]), (2050, [2 ** 40] * 8), (2051, [0] * 8)]
    assert search(spark, rows, k=5) == brute_force(rows, 5)
    assert search(spark, rows, k=5, sample=40, cells=4, block=50) == brute_force(rows, 5)


def test_few_or_no_candidates(spark):
    assert search(spark, [(10, [1, 2]), (11, [3, 4])], k=10) == {(10, 1, 11, 11)}
    assert search(spark, [(10, [1, 2])]) == set() == search(spark, [])


def test_nodes_cover_their_vectors():
    data = np.random.default_rng(2).normal(size=(3000, 5))

    def check(node):
        assert np.linalg.norm(data[node.rows] - node.centre, axis=1).max() <= node.radius + 1e-9
        if node.children:
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
            for child in node.children:
                check(child)
    check(cover_tree(data))
