import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
from odd_rows import documents, empty

from trendlake.llm import toxicity
from trendlake.llm.toxicity import nonnegative_pu_fit, score_toxicity, text_features
from trendlake.sources.tables import read_table


def test_held_out_labels_are_predicted(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    rows = scores.filter("held_out").join(read_table(spark, folder, "labels"), "doc_id").select("predicted", "toxic").collect()
    toxic, clean = [r for r in rows if r.toxic == 1], [r for r in rows if r.toxic == 0]
    assert len(toxic) > 50
    assert sum(r.predicted for r in toxic) > 0.8 * len(toxic)
    assert sum(r.predicted for r in clean) < 0.05 * len(clean)


def test_odd_rows_get_a_score(spark):
    rng = random.Random(1)
    words = [f"plain{i}" for i in range(60)]
    # "vile" stands for the words of toxic text, which is made up for the test.
    texts = [" ".join(rng.choices(words, k=20)) + (" vile" if i % 4 == 0 else "") for i in range(1, 100)]
    docs = documents(spark, *texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 90)] + [(None, 1), (3, None), (8, 1)], "doc_id long, toxic int")
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    hits = [r.predicted == int("vile" in (r.text or "")) for r in rows]
    assert sum(hits) > 0.95 * len(hits)
    assert score_toxicity(empty(spark), labels).collect() == []
    none = score_toxicity(docs, labels.filter("toxic = 0")).collect()
    assert all(r.predicted == 0 for r in none)


def test_a_fit_without_positives_calls_all_clean():
    assert nonnegative_pu_fit([], [], 0.0) == ({}, -30.0)


@pytest.mark.parametrize("vocabulary", [10, 300])
def test_toxic_texts_are_found_however_many_words_mark_them(vocabulary):
    rng = random.Random(2)
    plain, toxic = [f"plain{i * i}" for i in range(3000)], [f"{i * 7919}vile" for i in range(vocabulary)]  # made up for the test

    def texts(n, bad):
        return [" ".join(rng.choices(plain, k=60) + rng.choices(toxic, k=3 if bad else 0)) for _ in range(n)]

    features = lambda rows: [np.array(sorted(text_features(t)), np.int32) for t in rows]
    weights, bias = nonnegative_pu_fit(features(texts(1500, True)), features(texts(3800, False) + texts(200, True)), 0.05)
    score = lambda text: bias + sum(weights.get(f, 0) for f in text_features(text))
    assert sum(score(t) >= 0 for t in texts(300, True)) > 0.9 * 300
    assert sum(score(t) >= 0 for t in texts(300, False)) < 0.02 * 300


def test_each_part_of_a_text_is_hashed_once(monkeypatch):
    hashed = []
    monkeypatch.setattr(toxicity, "crc32", lambda part: hashed.append(part) or crc32(part))
    text_features("Paint, painted painting. Ox ox")
    assert sorted(hashed) == [b"ox", b"pain", b"paint", b"painted", b"painting"]


@pytest.mark.parametrize("text", [None, "", " .,", "Straße ΑΣ Σ İstanbul", "\ud800abc x\udfff", "日本語 テキスト漢字かな", "a\x85b\xa0c\u2003d x_y __ ١٢٣", "\x1ca\x1db"])
def test_features_of_odd_texts_are_those_of_their_words(text):
    parts = {part for word in re.findall(r"\w+", (text or "").lower()) for part in (word, word[:4], word[:5])}
    assert text_features(text) == {crc32(part.encode("utf-8", "replace")) % toxicity.BUCKETS for part in parts}
