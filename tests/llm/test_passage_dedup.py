import random

from odd_rows import documents, empty

from trendlake.llm.passage_dedup import anchors, jaccard, links_among, repeated_passages, without_repeated_passages
from trendlake.llm.sketches import shingle_hashes


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n))


def test_finds_every_passage_of_fifty_words_and_nothing_else(spark):
    rng = random.Random(5)
    texts, shared = [], []
    for i in range(20):
        passage = words(rng, 50)
        for _ in range(2 + i % 3):
            shared.append(len(texts) + 1)
            texts.append(f"{words(rng, rng.randrange(1, 90))} {passage}\n{words(rng, rng.randrange(1, 90))}")
    clean = [words(rng, 120) + " a short line that many have\n" for _ in range(30)]
    docs = documents(spark, *texts, *clean)
    rows = repeated_passages(docs).collect()
    assert {r.doc_id for r in rows} == {*shared, 104, 105}
    for r in rows:
        if r.doc_id < 100:
            run = texts[r.doc_id - 1].split()[r.first_word:r.end_word]
            assert len(set(run) & set(texts[r.passage_id - 1].split())) >= 0.8 * len(run)
    cut = {r.doc_id: r.text for r in without_repeated_passages(docs, repeated_passages(docs)).collect()}
    assert cut[1] == texts[0] and len(cut[2].split()) <= len(texts[1].split()) - 25 and cut[len(texts) + 1] == clean[0]


def test_finds_copies_with_a_changed_word(spark):
    rng = random.Random(6)
    first = words(rng, 400).split()
    second = [*first[:200], "changed", *first[201:]]
    rows = repeated_passages(documents(spark, " ".join(first), " ".join(second), extra=False)).collect()
    found = sum(r.end_word - r.first_word for r in rows if r.removed)
    assert {r.doc_id for r in rows} == {1, 2} and found > 330


def test_a_passage_in_very_many_texts(spark):
    rng = random.Random(7)
    passage = words(rng, 60)
    texts = [f"{words(rng, 20)} {passage} {words(rng, 30)}" for _ in range(90)]
    rows = repeated_passages(documents(spark, *texts, extra=False)).collect()
    assert {r.doc_id for r in rows} == set(range(1, 91)) and {r.passage_id for r in rows} == {1}


def test_short_texts_and_empty_tables(spark):
    assert len(anchors(shingle_hashes("a b c"))) == 0 and len(anchors(shingle_hashes(" ".join("abcdefghijklmnopqrstuvwxyz")))) == 1
    assert jaccard("a b c d e f", "a b c d e f") == 1 and jaccard("a b c d e f", "a b c d e g") == 1 / 3
    assert repeated_passages(empty(spark)).collect() == []


def test_finds_whole_paragraphs_with_their_middle_word_changed(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(30):
        paragraph = words(rng, 52).split()
        for middle in ("one", "other"):
            texts.append(f"{words(rng, 40)}\n{' '.join([*paragraph[:26], middle, *paragraph[27:]])}\n{words(rng, 40)}")
    rows = repeated_passages(documents(spark, *texts, extra=False)).collect()
    assert {(r.doc_id, r.first_word, r.end_word) for r in rows} == {(i, 40, 92) for i in range(1, 61)}


def test_compares_all_paragraphs_of_a_crowded_band(spark):
    rng = random.Random(9)
    common, texts = words(rng, 60).split(), []
    for i in range(700):  # every two variants differ in three places, but for the last word of a pair
        own = [f"{w}{i // 2}" if k in (5, 20, 35) else w for k, w in enumerate(common)]
        texts.append(" ".join([*own[:-1], f"end{i}"]))
    names = list(range(700))
    rng.shuffle(names)
    links = links_among(names, [texts[i] for i in names], 0.8)
    assert {tuple(sorted(x)) for x in links} == {(i, i + 1) for i in range(0, 700, 2)}
    rows = repeated_passages(documents(spark, *texts, extra=False)).collect()
    whole = {(r.doc_id, r.passage_id) for r in rows if r.end_word - r.first_word == 60}
    assert len([i for i in range(2, 701, 2) if (i, i - 1) in whole]) > 0.98 * 350


def test_reports_exact_copies_from_end_to_end(spark):
    rng = random.Random(10)
    texts, want = [], set()
    for i in range(1, 41, 2):
        passage = words(rng, 50)
        for k in (i, i + 1):
            texts.append(f"{words(rng, 30 + k)} {passage} {words(rng, 40)}")
            want.add((k, 30 + k, 80 + k, i))
    rows = repeated_passages(documents(spark, *texts, extra=False)).collect()
    assert {(r.doc_id, r.first_word, r.end_word, r.passage_id) for r in rows} == want
