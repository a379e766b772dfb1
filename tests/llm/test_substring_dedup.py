from collections import Counter

import pytest

from linkdex.llm.substring_dedup import without_repeats


def brute_force(rows, window=35):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[s : s + window]) for _, w in texts for s in range(len(w) - window + 1))
    out = []
    for i, w in texts:
        gone = set()
        for s in range(len(w) - window + 1):
            if seen[tuple(w[s : s + window])] > 1:
                gone.update(range(s, s + window))
        out.append((i, len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone).decode()))
    return sorted(out, key=str)


def check(docs, window=35):
    found = sorted((tuple(r) for r in without_repeats(docs, window).collect()), key=str)
    assert found == brute_force([(r.doc_id, r.text) for r in docs.collect()], window)
    return found


def numbered(a, b):
    return " ".join(f"w{i}" for i in range(a, b))


def test_odd_rows(documents):
    rows = [
        None, "", " \n", "same " * 50, "same " * 35, "same " * 34, "a b c " * 40,
        numbered(0, 100), numbered(50, 150), numbered(64, 98), numbered(65, 101) + " x", "y " + numbered(10, 45) + "\tz " + numbered(10, 45),
        numbered(200, 400), numbered(200, 400), numbered(200, 260) + " new " + numbered(260, 400), "é é " * 40, numbered(500, 25_000),
    ]
    found = check(documents(rows).selectExpr("*", "1 AS id", "2 AS start", "3 AS spans"))
    assert {r[0]: r[2] for r in found}[4] == 35
    assert without_repeats(documents([])).count() == 0


def test_documents_without_id(documents):
    check(documents([(None, numbered(0, 50), "s"), (1, numbered(5, 60), "s"), (None, "a b", "s")]))


@pytest.mark.parametrize("window", [35, 12])
def test_sample_equals_brute_force(sample, window):
    assert sum(r[2] > 0 for r in check(sample, window)) > 50
