import pytest
from odd_rows import documents, empty
from pyspark.sql import functions as F

from trendlake.llm.sketches import containment, distinct_shingles, fingerprint, merge_by, merged, resemblance, resemblance_of, with_fingerprints


def text(first, last):
    return " ".join(f"w{i}" for i in range(first, last))


def test_estimates_are_near_the_true_shares():
    a, b = fingerprint(text(0, 5000)), fingerprint(text(2500, 7500))
    assert resemblance(a, b) == pytest.approx(2496 / 7496, abs=0.12)
    assert containment(fingerprint(text(0, 2000)), fingerprint(text(0, 8000))) == pytest.approx(1, abs=0.3)
    assert distinct_shingles(a) == pytest.approx(4996, rel=0.25)
    assert merged([fingerprint(text(0, 3000)), fingerprint(text(2996, 5000))]) == a
    assert distinct_shingles(fingerprint(text(0, 104))) == 100
    short = fingerprint(text(0, 100)), fingerprint(text(50, 150))
    assert resemblance(*short) == pytest.approx(46 / 146)


def test_texts_without_words():
    assert fingerprint(None) == fingerprint(" \n") == b"" and resemblance(b"", b"") == 1
    assert resemblance(b"", fingerprint("a")) == 0 and containment(b"", fingerprint("a")) == 1


def test_columns_and_groups(spark):
    docs = documents(spark, text(0, 900), text(450, 1400), text(900, 1800))
    prints = with_fingerprints(docs, {"text": "fingerprint"})
    rows = prints.withColumn("self", resemblance_of(F.col("fingerprint"), F.col("fingerprint"))).collect()
    assert len(rows) == docs.count() and all(r.self == 1 and r.fingerprint == fingerprint(r.text) for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(bytes(r.fingerprint))
    groups = {r.source: bytes(r.fingerprint) for r in merge_by(prints, "source").collect()}
    assert groups == {s: merged(p) for s, p in by_source.items()}
    assert merge_by(with_fingerprints(empty(spark), {"text": "fingerprint"}), "source").collect() == []
