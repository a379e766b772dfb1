import math
import re
from collections import Counter

import pytest

from linkdex.llm import search as module
from linkdex.llm.search import search

LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def brute_force(rows, queries, top=50):
    docs = [(i, t, sum(t.values())) for i, t in ((i, terms(text)) for i, text in rows) if t]
    n_docs, n_terms = len(docs), sum(n for _, _, n in docs)
    holders = Counter(t for _, found, _ in docs for t in found)
    out = []
    for item, text in queries:
        wanted, scored = terms(text), []
        for i, found, n in docs:
            longer = 100 - 50 + (50 * n * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * longer)) for t in wanted if t in found)
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def result(docs, queries, **settings):
    return sorted((tuple(r) for r in search(docs, queries, **settings).collect()), key=str)


@pytest.fixture()
def queries(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id string, text string")


def test_odd_rows(documents, queries):
    texts = [None, "", " .,", "A a b", "Über über_x1", "b c d", "same text"] + ["same text"] * 20 + ["a " * 300_000, " ".join(f"w{i}" for i in range(60_000)), "c\U0001f600 d"]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(None, "same text", "s"), (None, "c d", "s"), (4, "b b b", "s")]
    wanted = [("1", "same B"), ("2", None), ("3", "no such word"), ("4", "A über w17 w59999 x1"), (None, "c d"), ("6", " ".join(f"w{i}" for i in range(0, 3000, 3)))]
    docs = documents(rows).selectExpr("*", "1 AS query", "2 AS score", "3 AS sizes")
    for top in (5, 50):
        assert result(docs, queries(wanted), top=top) == brute_force([(i, t) for i, t, _ in rows], wanted, top)


def test_empty_tables(documents, queries):
    assert result(documents([]), queries([("1", "a")])) == []
    assert result(documents([None]), queries([("1", "a")])) == []
    assert result(documents(["a"]), queries([])) == []


def test_queries_in_blocks_and_many_possible_documents(documents, queries, monkeypatch):
    monkeypatch.setattr(module, "QUERIES_AT_ONCE", 2)
    monkeypatch.setattr(module, "BROADCAST_ROWS", 1)
    texts = [f"w{i % 3} w{i % 5} w{i % 7}" for i in range(60)]
    wanted = [(str(i), f"w{i}") for i in range(5)]
    assert result(documents(texts), queries(wanted), top=4) == brute_force(enumerate(texts), wanted, 4)


def test_bounds_spare_most_documents(sample, spark, data_root, monkeypatch):
    """Every result equals that of scoring all documents, though few are scored."""
    target = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    scored, exact = [], module._exact
    monkeypatch.setattr(module, "_exact", lambda docs, ids, *rest: scored.append(ids.count()) or exact(docs, ids, *rest))
    assert result(sample, target, top=3) == brute_force([(r.doc_id, r.text) for r in sample.collect()], [(r.item_id, r.text) for r in target.collect()], 3)
    assert max(scored) < sample.count() / 2
