import re
from collections import defaultdict

import pytest

from linkdex.llm.mixing import mix_documents, mix_plan


def shared(sizes, weights=(5, 2, 1), budget=1.5, most=2):
    """Targets by the plain procedure: share, stop at the limit, share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), budget * sum(sizes.values())
    while open_ and left > 1e-9:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else left * weight[s] / total
        left -= sum(target[s] for s in full or open_)
        open_ -= full or open_
    return target


def check(docs):
    rows = docs.collect()
    source = {r.doc_id: r.source for r in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    targets = shared(sizes)
    plan = mix_plan(docs).collect()
    assert sorted(r.doc_id for r in plan) == sorted(source)
    for r in plan:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    for s, t in targets.items():
        assert abs(taken[s] - t) <= 1
    return plan


def test_odd_rows(documents):
    check(documents([(0, None, "b"), (1, "", "b"), (2, "one two three", None), (3, "w " * 50_000, "a"), (4, "x y", "é"), (5, "x y", "Z"), (6, "x y", "c"), (7, "q", "d")]))


def test_sources_without_words_and_empty_table(documents):
    assert [r.taken for r in check(documents([None, "", " "]))] == [0, 0, 0]
    assert mix_plan(documents([])).count() == 0


def test_sample_meets_targets_and_reruns_agree(sample):
    assert check(sample) == check(sample.repartition(7))


def test_mixed_documents_are_whole_and_interleaved(sample):
    mixed = mix_documents(sample)
    assert mixed.columns == sample.columns
    texts = {r.doc_id: r for r in sample.collect()}
    rows = mixed.collect()
    assert all(r == texts[r.doc_id] for r in rows)
    words = sum(len((r.text or "").split()) for r in rows)
    assert words == pytest.approx(1.5 * sum(len((r.text or "").split()) for r in texts.values()), rel=0.1)
    assert len({r.source for r in rows[:200]}) == 20


def test_each_quarter_of_the_mix_has_the_overall_shares(documents):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 10 // 4]) for i in range(6000)]
    docs = documents(rows).selectExpr("*", "1 AS finish", "2 AS piece", "3 AS _copy", "4 AS `row`")
    mixed = [r.source for r in mix_documents(docs).collect()]
    quarter = len(mixed) // 4
    for source in "abc":
        overall = mixed.count(source) / len(mixed)
        for k in range(4):
            assert mixed[k * quarter : (k + 1) * quarter].count(source) / quarter == pytest.approx(overall, abs=0.03)
