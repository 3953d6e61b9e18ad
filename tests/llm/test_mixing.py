from collections import Counter, defaultdict

import pytest
from odd_rows import documents, empty

from trendlake.llm.mixing import mix_sources, repeat_documents


def targets(sizes, most=3):
    """Share the total by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_sources_reach_their_targets(spark):
    texts = [(i, "w " * (1 + i * 37 % 50), ["a", "b", "c", None][min(3, i % 11)]) for i in range(4000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    rows = mix_sources(docs).collect()
    size, taken = Counter(), Counter()
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken in {0, r.size, 2 * r.size, 3 * r.size}
    want = targets(size)
    for r in rows:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == size[r.source]
    assert all(abs(taken[s] - want[s]) <= 50 for s in size)
    assert sorted(rows, key=str) == sorted(mix_sources(docs.repartition(7)).collect(), key=str)


def test_odd_rows_and_the_repeated_documents(spark):
    docs = documents(spark, "one two three", "four", "five six")
    mix = mix_sources(docs)
    rows = mix.collect()
    assert len(rows) == docs.count() and all(r.taken == 0 for r in rows if not r.size)
    times = defaultdict(int)
    for r in repeat_documents(docs, mix).collect():
        times[r.doc_id, r.source] += 1
    want = defaultdict(int)
    for r in rows:
        want[r.doc_id, r.source] += r.copies
    assert {k: v for k, v in want.items() if v and k[0]} == {k: v for k, v in times.items() if k[0]}
    assert mix_sources(empty(spark)).collect() == []
