import inspect
import re
import time
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from odd_rows import documents, empty
from pyspark.sql import functions as F

from trendlake.llm.collocations import FOLDED, NEVER, _count, _list, _merge, _packed, _tally, _unpacked, collocations, count_part, due_phrases, frequent_phrases, split_words
from trendlake.llm.queries import phrase_collocations
from trendlake.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, longest=3, min_count=10, contained_percent=50, top=2000):
    """Count every phrase, then apply the rules one by one."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        within = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    within[p[i:i + size]] = max(within[p[i:i + size]], a)
        ranked = []
        for p, a in candidates.items():
            if p not in within or 100 * within[p] < contained_percent * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def both(docs, **limits):
    rules = {k: v for k, v in limits.items() if k != "shards"}
    return sorted(map(tuple, collocations(docs, **limits).collect())), expected(docs.select("lang", "text").collect(), **rules)


def test_the_query_equals_brute_force_on_odd_tables(spark, data_root):
    got = sorted(map(tuple, phrase_collocations(spark, f"{data_root}/odd").collect()))
    assert got == expected(read_table(spark, f"{data_root}/odd", "documents").select("lang", "text").collect())
    assert len(got) > 1000


@pytest.mark.parametrize("limits", [{}, {"longest": 5, "min_count": 3, "shards": 2}, {"top": 7, "contained_percent": 100, "shards": 1}])
def test_built_rows_equal_brute_force(spark, limits):
    texts = ["New York, new york\tNEW  York! big new york city", "ÄÖ x ÄÖ x äö x. ÄÖ x", "a a a a a a a a a a a a a", "\x01 b\x0bc \x01 b"] * 12
    docs = documents(spark, *texts).withColumn("lang", F.when(F.col("doc_id") % 5 == 0, None).when(F.col("doc_id") % 2 == 0, "en").otherwise("de"))
    got, wanted = both(docs, **limits)
    assert got == wanted and len(got) > 5


def test_phrases_that_share_slots_keep_their_counts(spark):
    docs = documents(spark, *[f"w{i % 7} w{i % 3} x w{i % 2} x\nend" for i in range(80)]).withColumn("lang", F.lit("en"))
    counts = frequent_phrases(docs, 3, 4, slots=8, part_bytes=40)[0]
    rows = {r.phrase: r.n for r in counts.collect()}
    assert rows["x"] == 160 and rows["x w1 x"] == 40 and rows["end"] == 80


def test_rare_phrases_of_frequent_words_are_not_passed_on_as_text():
    text = "\n".join([f"w{i} w{j}" for i in range(30) for j in range(30)] + ["w0  W1"] * 10).encode().translate(FOLDED)
    starts = np.full(1 << 20, NEVER, np.uint8)
    for size, hashes, since in due_phrases(split_words(text)[2], "en", 2, np.zeros(1 << 20, np.uint8)):
        found, n = np.unique(hashes[since != NEVER], return_counts=True)
        starts[found[n >= 10] >> np.uint64(20)] = size
    rows = {p: n for batch in count_part(text, "en", 3, starts) for p, n in zip(*map(pa.Array.to_pylist, (batch["phrase"], batch["n"])))}
    assert rows.pop("w0 w1") == 11 and len(rows) == 30 and all(" " not in word for word in rows)


def test_a_phrase_is_not_due_before_its_parts_where_another_marked_their_slot():
    codes, starts = split_words(b"x y z")[2], np.full(1 << 20, NEVER, np.uint8)
    hashes = {size: found >> np.uint64(20) for size, found, _ in due_phrases(codes, "en", 3, np.zeros(1 << 20, np.uint8))}
    starts[hashes[1]] = 2  # the words are frequent from this step on
    starts[hashes[2]] = 1  # marked by other phrases, when x y and y z weren't counted yet
    assert [since.tolist() for _, _, since in due_phrases(codes, "en", 3, starts)] == [[0, 0, 0], [2, 2], [2]]


def test_counting_much_text_takes_little_memory():
    texts = pa.array([" ".join(f"w{(i * j) % 9973}" for j in range(1, 2001)).encode() for i in range(2000)])  # 11 million characters of each language
    batches = [pa.RecordBatch.from_arrays([pa.repeat(lang, len(texts)), texts], ["lang", "text"]) for lang in ("de", "en")]
    part_bytes = inspect.signature(frequent_phrases).parameters["part_bytes"].default
    count = _count(2, part_bytes, SimpleNamespace(value=np.zeros(1 << 20, np.uint8)))
    tracemalloc.start()
    try:
        words = sum(pc.sum(batch["n"].filter(pc.equal(batch["words"], 1))).as_py() or 0 for batch in count(iter(batches)))
        assert words == 2 * 2000 * 2000
        assert tracemalloc.get_traced_memory()[1] < 120e6
    finally:
        tracemalloc.stop()


def test_counting_leaves_no_shuffle_files_on_the_disk(spark):
    def shuffled():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {name for name in blocks.mkString(" ").split() if name.startswith("shuffle_")}

    before = shuffled()
    collocations(documents(spark, *["a b c d"] * 20).withColumn("lang", F.lit("en")))  # counts at once, only the ranking waits
    until = time.time() + 10
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before


def test_counts_are_passed_on_in_little_room():
    rng = np.random.default_rng(1)
    hashes = np.unique(rng.integers(0, 1 << 32, 8000, np.uint64))
    packed = _packed(hashes, np.full(len(hashes), 3))
    assert (_unpacked(pa.scalar(packed)) == (hashes << np.uint64(32)) + np.uint64(3)).all()
    assert len(pa.compress(packed, "lz4", asbytes=True)) < 4 * len(hashes)

    text = " ".join(f"w{i}" for i in rng.zipf(1.3, 300_000) % 5000).encode()
    batch, table = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text])], ["lang", "text"]), SimpleNamespace(value=np.zeros(1 << 20, np.uint8))
    counts = {p: n for found in _count(3, 1 << 22, table)(iter([batch])) for p, n in zip(found["phrase"].to_pylist(), found["n"].to_pylist())}
    lists = list(_list(3, 1 << 22, table)(iter([batch])))
    assert {p: n for found in lists for some, ns in zip(found["phrase"].to_pylist(), found["n"].to_pylist())
            for p, n in zip(some.split("\n"), ns, strict=True)} == counts
    room = sum(len(pa.compress("\n".join(found["phrase"].to_pylist()).encode(), "lz4", asbytes=True)) for found in lists)
    assert room < 10 * len(counts)


def test_phrases_known_to_be_frequent_are_not_counted_again():
    codes, starts = split_words(b"x y\nx z")[2], np.full(1 << 20, NEVER, np.uint8)
    key = next(due_phrases(codes, "en", 1, starts))[1]
    starts[key[0] >> np.uint64(20)] = 1  # x was found in the first step
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([codes.tobytes()], pa.binary())], ["lang", "codes"])
    found = pa.Table.from_batches(_tally(1, 3, 1, 10, SimpleNamespace(value=starts))(iter([batch])))
    hashes = {(part.as_py() << 32) | int(n) >> 32 for part, counts in zip(found["part"], found["counts"]) for n in _unpacked(counts)}
    assert hashes == set(key[[1, 3]].tolist())

    counts = pa.table({"start": pa.array([0, 0], pa.int32()), "part": pa.array([5, 5], pa.int32()),
                       "counts": pa.array([_packed(np.array([7, 9], np.uint64), np.array([6, 2])), _packed(np.array([7, 8], np.uint64), np.array([4, 1]))], pa.binary())})
    merged = _merge(10, 1 << 20)(counts)
    assert [(int(n) >> 32, int(n) & 0xFFFFFFFF) for n in _unpacked(merged["counts"][0])] == [(8, 1), (9, 2)]
    assert np.unpackbits(np.frombuffer(merged["often"][0].as_py(), np.uint8)).sum() == 1


def test_an_empty_table(spark):
    assert collocations(empty(spark).withColumn("lang", F.lit("en"))).collect() == []
