import os
import random

import pytest
from odd_rows import documents, empty
from pyspark.sql import functions as F

from trendlake.llm import language_id
from trendlake.llm.language_id import fit_languages, identify_languages, learns_from, text_slices
from trendlake.llm.queries import document_languages
from trendlake.sources.tables import read_table


def test_held_out_languages_are_predicted(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = document_languages(spark, folder).join(read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    rows = found.filter("held_out").collect()
    assert len(rows) > 1000
    assert sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows)


def test_odd_rows_and_unknown_languages(spark):
    rng = random.Random(1)
    # Two languages made up for the test.
    say = lambda letters: " ".join("".join(rng.choices(letters, k=4)) for _ in range(30))
    docs = documents(spark, *[say("abcde" if i % 2 else "vwxyzß") for i in range(60)], "12 + 34 = 46 !?", "Ⓐ 🎉")
    docs = docs.withColumn("lang", F.when(F.col("doc_id") > 60, None).when(F.col("doc_id") % 2 == 0, "one").otherwise("two"))
    model = fit_languages(docs)
    assert model.languages == ["one", "two"]
    found = identify_languages(docs, model)
    assert found.columns == [*(c for c in docs.columns if c != "score"), "lang_pred", "score"]
    rows = found.collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.lang_pred == r.lang for r in rows if r.doc_id and r.doc_id <= 60)
    assert {r.lang_pred for r in rows if not any(map(str.isalpha, r.text or ""))} == {"und"}
    assert sum(not any(map(str.isalpha, r.text or "")) for r in rows) == 6
    nothing = fit_languages(docs.filter(~learns_from(F.col("doc_id"))))
    assert {(r.lang_pred, r.score) for r in identify_languages(docs, nothing).collect()} == {("und", 0.0)}
    assert identify_languages(empty(spark), model).collect() == []
    with pytest.raises(ValueError):
        fit_languages(docs, max_languages=1)


def test_long_texts_are_divided_at_spaces(monkeypatch):
    monkeypatch.setattr(language_id, "SLICE_CHARS", 10)
    texts = ["some words in a row", None, "", "withoutanyspaceatall", "x"]
    back = {}
    for rows, parts in text_slices(texts):
        for row, part in zip(rows, parts):
            back[row] = back.get(row, "") + part
            assert len(part) <= 10
    assert back == {i: t or "" for i, t in enumerate(texts)}
