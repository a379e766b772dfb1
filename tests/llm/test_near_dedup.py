import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from linkdex.llm.near_dedup import near_copies, shared_runs, signature, without_near_copies
from linkdex.llm.words import mixed


def runs(text):
    w = (text or "").encode().split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def brute_force(rows):
    """Classes by comparing all documents that share a run."""
    sets = {i: runs(t) for i, t in rows}
    holders = defaultdict(list)
    for i, s in sets.items():
        for r in s or [()]:
            holders[r].append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    shared = Counter((a, b) for ids in holders.values() for a in ids for b in ids if a < b)
    for (a, b), n in shared.items():
        if not sets[a] or n >= 0.8 * len(sets[a] | sets[b]):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    size = Counter(find(i) for i in sets)
    return {i: (find(i), size[find(i)], find(i) == i) for i in sets}


def result(docs, **sizes):
    return {r.doc_id: (r.class_id, r.class_size, r.kept) for r in near_copies(docs, **sizes).collect()}


def numbered(a, b):
    return [f"w{i}" for i in range(a, b)]


def edited(words, places):
    return " ".join("new" + w if i in places else w for i, w in enumerate(words))


def test_signatures_estimate_similarity():
    a, b = (mixed(np.arange(lo, lo + 900, dtype=np.uint64)) for lo in (1, 101))
    agree = (signature(a, 4000) == signature(b, 4000)).mean()
    assert agree == pytest.approx(800 / 1000, abs=0.03)


def test_odd_rows(documents):
    base = numbered(0, 400)
    rows = [None, "", " ", "a", "a", "a b", " ".join(base), edited(base, {50, 300}), edited(base, range(0, 400, 7)), "w " * 20_000, "w " * 19_000, "\n".join(base)]
    docs = documents(rows).selectExpr("*", "1 AS id", "2 AS band", "3 AS _own2")
    assert result(docs) == brute_force(enumerate(rows))
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 5, 6, 8, 9]
    assert near_copies(documents([])).count() == 0


def test_chain_and_large_group(documents):
    rng = random.Random(1)
    base = numbered(1000, 1400)
    group = [edited(base, set(rng.sample(range(400), 5))) for _ in range(150)]
    chain = [" ".join(numbered(i * 40, i * 40 + 600)) for i in range(8)]
    rows = group + chain
    assert result(documents(rows)) == brute_force(enumerate(rows))


def test_shared_runs_counts_common_values():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 20_000, n)) for n in (0, 1, 9_000, 15_000, 9_000)]
    assert shared_runs(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_loose_group_in_small_tiles(documents):
    rng = random.Random(2)
    base = numbered(0, 300)
    rows = [edited(base, set(rng.sample(range(300), rng.randrange(0, 14)))) for _ in range(200)]
    assert result(documents(rows), tile_rows=7) == brute_force(enumerate(rows))
    assert result(documents(rows), tile_bytes=20_000) == brute_force(enumerate(rows))


def test_sample_equals_brute_force(sample):
    expected = brute_force([(r.doc_id, r.text) for r in sample.collect()])
    assert result(sample) == expected
    assert sum(size > 1 for _, size, _ in expected.values()) > 50


def test_copies_that_repeat_a_passage(documents):
    rows = []
    for i in range(8):
        passage, rest = numbered(1000 * i, 1000 * i + 20), numbered(1000 * i + 100, 1000 * i + 176)
        rows += [" ".join(passage * n + passage[:4] + rest) for n in (1, 1000)]
    assert result(documents(rows)) == {i: (i - i % 2, 2, i % 2 == 0) for i in range(16)}
