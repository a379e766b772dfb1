import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from linkdex.llm.resampling import importance_ranks, resampled

LOWER = {c: c + 32 for c in range(65, 91)}


def features(text, buckets, runs):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    found = [" ".join(words[i : i + n]) for n in range(runs[0], runs[1] + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(x.encode()) % buckets for x in found]


def brute_force(rows, target, buckets=10_000, runs=(1, 1), least=20, percent=10):
    docs = [(i, *features(text, buckets, runs)) for i, text in rows]
    have, want = Counter(b for _, _, f in docs for b in f), Counter(b for text in target for b in features(text, buckets, runs)[1])
    all_have, all_want = sum(have.values()) + buckets, sum(want.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * all_have / ((have[b] + 1) * all_want)))
    scored = []
    for i, n, found in docs:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        scored.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((x for x in scored if x[1] >= least), key=lambda x: (-x[4], x[0] is None, x[0]))
    rank = {x[0]: r for r, x in enumerate(able[: percent * len(able) // 100], 1)}
    return sorted(((i, f, w, s, rank.get(i)) for i, _, f, w, s in scored), key=str)


def result(docs, target, **settings):
    return sorted((tuple(r) for r in importance_ranks(docs, target, **settings).collect()), key=str)


@pytest.mark.parametrize("runs", [(1, 1), (1, 3)])
def test_odd_rows(documents, runs):
    texts = [None, "", "   ", "A a B", "Été été x1 \U0001f600a", "one-word", "a b " * 200_000, *(f"w{i} w{i + 1} A" for i in range(30))]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(None, "no id here", "s")]
    target = [None, "a b", "w3 w4", ""]
    settings = {"buckets": 50, "runs": runs, "least_words": 2, "percent": 40}
    found = result(documents(rows).selectExpr("*", "1 AS part", "2 AS buckets"), documents(target), **settings)
    assert found == brute_force([(i, t) for i, t, _ in rows], target, 50, runs, 2, 40)


def test_ties_and_repeated_ids(documents):
    found = importance_ranks(documents([(3, "a b", "s"), (3, "a b", "s"), (1, "c", "s")]), documents(["a"]), least_words=1, percent=100).collect()
    assert sorted(r.rank for r in found) == [1, 2, 3]
    assert len({r.score for r in found if r.doc_id == 3}) == 1


def test_empty_tables(documents):
    assert result(documents([]), documents(["a"])) == []
    assert [r[4] for r in result(documents(["a", "b"]), documents([]), least_words=1, percent=50)].count(1) == 1


def test_drawn_documents_look_like_the_target(documents):
    texts = ["red green blue " * 10 if i % 10 == 0 else "salt pepper oil " * 10 for i in range(100)]
    assert {r.doc_id % 10 for r in resampled(documents(texts), documents(["blue red"])).collect()} == {0}


def test_sample_equals_brute_force(spark, data_root, sample):
    target = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    assert result(sample, target) == brute_force([(r.doc_id, r.text) for r in sample.collect()], [r.text for r in target.collect()])
