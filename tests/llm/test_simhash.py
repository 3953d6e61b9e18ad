import random

import pytest
import xxhash
from odd_rows import documents, empty

from trendlake.llm.components import connected_components
from trendlake.llm.simhash import near_duplicate_groups, one_of_each_group, similar_fingerprints, simhash


def roots(nodes, linked):
    group = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if linked(a, b):
                old, new = group[a], group[b]
                group = {n: new if g == old else g for n, g in group.items()}
    return {frozenset(n for n in nodes if group[n] == g) for g in set(group.values())}


def test_fingerprint_bits_are_those_of_most_shingles():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c a", "c a b", "a b c")]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert simhash("A b\tc a  B c") % (1 << 64) == want
    assert simhash("One word") % (1 << 64) == xxhash.xxh64_intdigest("one word", 42)
    assert simhash(None) == simhash(" \n") == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("long_list", [0, 64])
def test_links_join_all_fingerprints_within_the_distance(spark, max_bits, long_list):
    rng = random.Random(max_bits)
    values = {0, -1}
    for _ in range(25):
        x = rng.getrandbits(64)
        for _ in range(6):
            x ^= 1 << rng.randrange(64) | (1 << rng.randrange(64) if rng.random() < 0.5 else 0)
            values.add(x - (x >> 63 << 64))
    links = similar_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), max_bits, long_list)
    found = {}
    for r in connected_components(links).collect():
        found.setdefault(r.root, set()).add(r.node)
    close = lambda a, b: a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits
    assert set(map(frozenset, found.values())) == {g for g in roots(sorted(values), close) if len(g) > 1}


def test_groups_over_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    docs = documents(spark, text, "something else entirely here", text, text.upper())
    rows = near_duplicate_groups(docs).collect()
    groups = {r.doc_id: r.component_id for r in rows if r.doc_id}
    assert len(rows) == docs.count() and groups[1] == groups[3] == groups[4] == 1 and groups[2] == 2
    assert groups[101] == groups[102] == groups[103] == 101 and groups[105] == 104
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 2, 101, 104, 107, 108]
    assert near_duplicate_groups(empty(spark)).collect() == [] == one_of_each_group(empty(spark)).collect()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == 601 and len({r.root for r in found if r.node <= 300}) == 1 == len({r.root for r in found if r.node >= 1000})
    assert len({r.root for r in found}) == 2
