from collections import Counter

from linkdex.llm import suffix_dedup
from linkdex.llm.suffix_dedup import repeated_passages


def numbered(a, b):
    return " ".join(f"w{i}" for i in range(a, b))


def repeated(rows, least=50):
    """Words inside runs of ``least`` words that start anywhere else."""
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[s : s + least]) for _, w in texts for s in range(len(w) - least + 1))
    return {i: {p for s in range(len(w) - least + 1) if seen[tuple(w[s : s + least])] > 1 for p in range(s, s + least)} for i, w in texts}


def found(docs):
    return {r.doc_id: {p for s in r.spans for p in range(s.start, s.end)} for r in repeated_passages(docs).collect()}


def test_odd_rows(documents):
    rows = [None, "", numbered(0, 300), "x " + numbered(100, 150) + " y", numbered(280, 330), numbered(1000, 1049), "z " + numbered(1000, 1049), numbered(2000, 9000), numbered(2000, 9000)]
    expected = {i: s for i, s in repeated(enumerate(rows)).items() if s}
    assert found(documents(rows).selectExpr("*", "1 AS id", "2 AS starts")) == expected
    assert repeated_passages(documents([])).count() == 0


def test_sample_finds_all_long_passages(sample):
    got, rows = found(sample), [(r.doc_id, r.text) for r in sample.collect()]
    expected = {i: s for i, s in repeated(rows).items() if s}
    assert set(got) == set(expected)
    assert got == expected


def test_passages_around_a_common_phrase(documents):
    rows = []
    for i in range(300):
        own = [f"d{i}w{j}" for j in range(30)]
        before = [f"p{i // 2}w{j}" for j in range(10)]
        rows.append(" ".join(own[:15] + before + [f"hot{j}" for j in range(40)] + own[15:]))
    assert found(documents(rows)) == {i: set(range(15, 65)) for i in range(300)}


def test_two_different_places_are_settled_by_comparing_neighbours(documents, monkeypatch):
    rows = [numbered(0, 400), "x " + numbered(100, 170) + " y", "z " + numbered(300, 349) + " z"]
    docs = documents(rows)
    assert found(docs) == {0: set(range(100, 170)), 1: set(range(1, 71))}
    monkeypatch.setattr(suffix_dedup, "_compared", lambda batches: iter(()))
    assert found(docs) != {0: set(range(100, 170)), 1: set(range(1, 71))}
