"""Each stage of the corpus pipeline on odd rows, and the whole of it on a small folder."""

import random

import pytest
from odd_rows import documents, empty

import corpus_pipeline
from trendlake.session import new_run_folder

LINE = "a line that several of the documents share"


@pytest.fixture(scope="module")
def docs(spark):
    # "vile" stands for the words of toxic text, which is made up for the test.
    rng = random.Random(1)
    texts = [" ".join(f"plain{rng.randrange(60)}" for _ in range(30)) + (" vile" if i % 4 == 0 else "") + f"\n{LINE}" for i in range(1, 81)]
    return documents(spark, *texts)


@pytest.fixture(scope="module")
def folder(spark, docs):
    path = new_run_folder(spark, "test-pipeline")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 81)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(df):
    return sorted(r.doc_id or 0 for r in df.select("doc_id").collect())


def test_toxic_documents_go_and_all_others_stay(spark, docs, folder):
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == ids(docs.filter("text IS NULL OR text NOT LIKE '%vile%'"))


def test_a_shared_line_stays_once(spark, docs, folder):
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == ids(docs)
    assert ids(kept.filter(f"text LIKE '%{LINE}%'")) == [1]


def test_one_near_duplicate_stays(spark, docs, folder):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    found = ids(kept)
    assert kept.columns == docs.columns
    assert found.count(0) == 2 and found.count(107) == 1 and [i for i in found if 101 <= i <= 105] == [101, 104]


def test_of_rows_with_one_id_the_same_stays_in_every_order(spark, docs):
    # Two versions of a document that share its id, made up for the test.
    rows = [(1, f"version {i} of the text", str(i)) for i in range(6)]
    same = {tuple(corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(order, "doc_id long, text string, source string").repartition(n), "").first())
            for order in (rows, rows[::-1]) for n in (1, 5)}
    assert len(same) == 1


def test_the_mix_repeats_or_leaves_out_whole_documents(spark, docs, folder):
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.columns == docs.columns and not {101, 102, 103} & set(ids(mixed))
    assert mixed.join(docs, ["doc_id", "text"], "left_anti").where("doc_id IS NOT NULL").isEmpty()


def test_texts_survive_encoding(spark, docs, folder):
    rows = corpus_pipeline.encode(spark, docs, folder).collect()
    assert len(rows) == docs.count() and all(r.decoded == (r.text or "") and (r.n_tokens > 0) == bool(r.text) for r in rows)


def test_empty_tables_pass_every_stage(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty(spark), folder).collect() == []


def test_the_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all("vile" not in r.text and r.decoded == r.text for r in rows)
    assert len({r.doc_id for r in rows if LINE in r.text}) <= 1
