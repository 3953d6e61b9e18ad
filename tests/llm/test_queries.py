"""The text queries over a folder of tables with nulls and repeats, compared with the same rules in plain Python."""

import hashlib
import math
import struct
from collections import Counter

import pytest
import test_fill_in_middle
import test_line_dedup
from test_mixing import targets
from test_simhash import roots
from tokenizers import Tokenizer

from trendlake.llm import queries
from trendlake.llm.simhash import simhash
from trendlake.llm.tokens import default_tokenizer
from trendlake.sources.tables import read_table


def sha256(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return read_table(spark, folder, "documents").collect()


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_shared_lines(spark, folder, docs):
    want = [(i, n, dropped, sha256(text)) for i, text, n, dropped in test_line_dedup.expected(docs)]
    assert result(queries.shared_lines_dropped(spark, folder)) == sorted(want, key=str)


def test_source_mix(spark, folder, docs):
    words = {r.doc_id: len((r.text or "").translate(dict.fromkeys(range(9, 14), " ")).replace(" ", "\n").split("\n"))
             - (r.text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ").count("") for r in docs}
    source, sizes, taken = {r.doc_id: r.source for r in docs}, Counter(), Counter()
    for r in docs:
        sizes[r.source] += words[r.doc_id]
    want, rows = targets(sizes), queries.source_mix(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        name = source[r.doc_id]
        taken[name] += r.taken
        assert (r.size, r.source_size) == (words[r.doc_id], sizes[name]) and r.target == pytest.approx(want[name]) and 0 <= r.taken <= 3 * r.size
    longest = max(words.values())
    assert all(abs(taken[s] - want[s]) <= longest for s in sizes)


def test_tokens(spark, folder, docs):
    library, totals, trips = Tokenizer.from_file(default_tokenizer()), [], []
    for r in docs:
        text = r.text or ""
        ids = library.encode(text, add_special_tokens=False).ids
        totals.append((r.doc_id, len(text.encode()), len(ids), len(ids) > 512))
        trips.append((r.doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(library.decode(ids, skip_special_tokens=False))))
    assert result(queries.token_totals(spark, folder)) == sorted(totals, key=str)
    assert result(queries.token_round_trip(spark, folder)) == sorted(trips, key=str)


def test_simhash_groups(spark, folder, docs):
    prints = {r.doc_id: simhash(r.text) % (1 << 64) for r in docs}
    component = {}
    for group in roots(sorted(set(prints.values())), lambda a, b: a < b and (a ^ b).bit_count() <= 2):
        component |= dict.fromkeys(group, min(i for i, p in prints.items() if p in group))
    assert result(queries.simhash_groups(spark, folder)) == sorted([(i, f"{p:016x}", component[p]) for i, p in prints.items()], key=str)


def test_nearest_vectors(spark, folder):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, folder, "embeddings").collect()]
    good = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in good:
        if q % 100 == 0:
            scores = sorted((-sum(x * y for x, y in zip(good[q], v)), i) for i, v in good.items() if i != q)
            want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:10], 1)]
    assert result(queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score")) == sorted(want, key=str)


def test_middles_last(spark, folder, docs):
    want = []
    for r in docs:
        *cut, output = test_fill_in_middle.expected(r.doc_id, r.text)
        want.append((r.doc_id, *cut, sha256(output), sha256(r.text or "")))
    assert result(queries.middles_last(spark, folder)) == sorted(want, key=str)


def test_predictions_cover_every_document(spark, folder, docs):
    languages = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    scores = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    ids = {r.doc_id for r in docs}
    assert languages.keys() == scores.keys() == ids
    held_out = [r for r in docs if r.lang is not None and (r.text or "").strip() and languages[r.doc_id].held_out]
    assert sum(languages[r.doc_id].lang_pred == r.lang for r in held_out) >= 0.9 * len(held_out) > 0
    assert all(languages[r.doc_id].lang_pred == "und" for r in docs if not r.text)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores.values())
