import zlib
from collections import defaultdict

from linkdex.llm import sharding
from linkdex.llm.sharding import difference, shard_plan


def check(docs, spread):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    rows = shard_plan(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    loads, slots, shards = dict.fromkeys(range(16), 0), defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r.doc_id]
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert max(loads.values()) - min(loads.values()) <= spread


def test_differencing_two_ways():
    # 8, 7, 6, 5, 4 differ by 2 after differencing, the method's known answer for this example.
    found = difference([[x, 0] for x in (8, 7, 6, 5, 4)])
    loads = [sum(x for x, places in zip((8, 7, 6, 5, 4), found, strict=True) if places[0] == s) for s in (0, 1)]
    assert sorted(loads) == [14, 16]


def test_odd_rows(documents):
    check(documents([None, "", "é", "a", "a", "b" * 5000]), 5001)
    assert shard_plan(documents([])).count() == 0


def test_sample_is_even(sample):
    check(sample, 2000)


def test_several_levels(sample, monkeypatch):
    monkeypatch.setattr(sharding, "TASK_ITEMS", 9)
    monkeypatch.setattr(sharding, "PIECE_ROWS", 100)
    check(sample, 30_000)
