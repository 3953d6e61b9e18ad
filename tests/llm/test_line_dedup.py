from odd_rows import documents, empty

from trendlake.llm.line_dedup import drop_shared_lines


def expected(rows, min_docs=2, min_chars=10):
    """The same rule in plain Python."""
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))
    late = lambda i: (i is None, i or 0)
    holders = {}
    for r in rows:
        for line in (r.text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(r.doc_id)
    out = []
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or min(holders[key(x)], key=late) == r.doc_id]
        out.append((r.doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def check(docs, **limits):
    got = drop_shared_lines(docs, **limits)
    assert sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()], key=str) == expected(docs.collect(), **limits)
    return got


def test_shared_lines_stay_in_the_first_document_only(spark):
    a, b, c = "A shared line here", "only in this one", "ÄRGER mit Zeilen"
    docs = documents(spark, f"{a}\n{b}\n{a}", f"x\n  {a.upper()}\t\n{c}\nend", f"{c}\n\n{a}\nshort\n", "short\nÄRGER MIT ZEILEN\nshort")
    got = check(docs)
    assert got.columns[:5] == ["doc_id", "text", "source", "n.chars", "key"]
    check(docs, min_docs=3)
    check(docs, min_chars=1)


def test_a_text_of_very_many_lines(spark):
    many = "\n".join(f"line number {i}" for i in range(60_000))
    check(documents(spark, "\n".join(f"line number {i}" for i in range(0, 60_000, 2)), many))


def test_an_empty_table(spark):
    assert drop_shared_lines(empty(spark)).collect() == []
