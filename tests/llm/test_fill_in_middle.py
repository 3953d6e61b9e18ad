import hashlib

import pytest
from odd_rows import documents, empty
from pyspark.sql import functions as F

from trendlake.llm.fill_in_middle import BoundarySet, Marks, fill_in_middle, restored_text


def expected(doc_id, text, plain_percent=10, suffix_first_percent=20):
    """The same rule in plain Python."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 100 - plain_percent:
        return len(text), "plain", None, None, text
    if h[3] % 100 < suffix_first_percent:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("percent", [(10, 20), (0, 50)])
def test_cut_texts_equal_plain_python_and_can_be_restored(spark, percent):
    texts = [f"Zeile {i}\n你好 <P {'🎉é' * i} <S" for i in range(40)] + ["holds <M> already", "x", "<", "🎉"]
    docs = documents(spark, *texts)
    cut = fill_in_middle(docs, plain_percent=percent[0], suffix_first_percent=percent[1])
    assert cut.columns == [*docs.columns, "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = cut.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == docs.count() and len({r.form for r in rows}) == 3
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text, *percent)
        assert r.restored == (r.text or "")
    assert fill_in_middle(empty(spark)).collect() == []


@pytest.mark.parametrize("text, kinds", [
    ("a" * 200_000, {"runs"}), ("é" * 60_000, {"bitmap"}), ("x" * 65_535 + "你" * 1000 + "y" * 70_000, {"runs"}),
    ("".join("aé"[i * i % 7 % 2] for i in range(90_000)), {"bitmap"}), ("你a🎉" * 900, {"array"}), ("", set())])
def test_boundaries_are_found_in_every_kind_of_container(text, kinds):
    allowed = BoundarySet(text.encode())
    assert kinds <= {kind for kind, _ in allowed.containers}
    assert len(allowed) == len(text) + 1
    for k in {0, len(text) // 3, len(text) // 2, max(len(text) - 1, 0), len(text)}:
        assert allowed.select(k) == len(text[:k].encode())
    with pytest.raises(IndexError):
        allowed.select(len(text) + 1)


def test_marks_that_could_run_into_each_other_are_refused(spark):
    for marks in (Marks("<P>", "<P>", "<M>"), Marks("<<", "<S>", "<M>"), Marks("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle(empty(spark), marks=marks)
