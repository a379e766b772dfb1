import os
import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkdex.llm.packing import WordTokens, packed_documents, packed_sequences, packings

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), capacity):
            part = ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for inside in sequences.values():
        end = 0
        for offset, length in sorted(inside):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def best_fit_decreasing(lengths, capacity):
    gaps = Counter()
    for length in sorted(lengths, reverse=True):
        gap = min((g for g, n in gaps.items() if n and g >= length), default=capacity)
        gaps[gap] -= gap < capacity or gaps[gap] > 0
        gaps[gap - length] += 1
    return sum(gaps.values())


ODD = [None, "", " ", "A café ́x", "it's we'll 'sx don't", "<|endoftext|> a<|endoftext|>b", "x y z \x0b\x1c a\x85b", "ΑΣ Σ İ ß", "\U0001f600 日本語 12345", "long words " * 60_000, "y" * 50_000, "same text here"] + ["same text here"] * 30


@pytest.mark.parametrize("capacity", [16, 2048])
def test_odd_rows(documents, capacity):
    docs = documents([(i, t, "s") for i, t in enumerate(ODD)] + [(None, "no id", "s"), (3, "an id again", "s")])
    found = packed_documents(docs.selectExpr("*", "1 AS length", "2 AS number", "3 AS `group`"), TOKENIZER, capacity).collect()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected_pieces(rows, capacity), key=str)
    check_places(found, capacity)


def test_sequences_hold_the_ids_of_their_documents(documents):
    docs = documents(["a b c", "d e", "f", None])
    (row,) = packed_sequences(docs, TOKENIZER).collect()
    places = {r.doc_id: r for r in packed_documents(docs, TOKENIZER).collect()}
    ids = Tokenizer.from_file(TOKENIZER).encode("d e", add_special_tokens=False).ids
    assert row.ids[places[1].offset :][: places[1].length] == [*ids, 0]
    assert len(row.ids) == sum(r.length for r in places.values())


def test_many_words_are_tokenised_as_one_text():
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    with open(TOKENIZER) as file:
        tokens = WordTokens(file.read())
    tokens._tokenizer = counting = Counting(tokens._tokenizer)
    # The second text has words with control characters, made up for this test.
    texts = [" ".join(f"w{i}" for i in range(3000)), "a\x01b \x01 c \x01\x01 d", "", "w7 d c"]
    ids, at = tokens(pa.array(texts))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert counting.texts < 700


def test_empty_table(documents):
    assert packed_documents(documents([]), TOKENIZER).collect() == []


@pytest.mark.parametrize("seed", range(12))
def test_plans_use_every_piece_and_few_sequences(seed):
    draw = random.Random(seed)
    capacity = draw.choice([10, 64, 2048])
    lengths = [min(capacity, 1 + int(draw.expovariate(draw.choice([1, 3, 8]) / capacity))) for _ in range(3000)]
    plan = packings(Counter(lengths), capacity)
    used = Counter()
    for inside, times in plan:
        assert sum(inside) <= capacity and times > 0
        for length in inside:
            used[length] += times
    assert used == Counter(lengths)
    n = sum(times for _, times in plan)
    assert ceil(sum(lengths) / capacity) <= n <= best_fit_decreasing(lengths, capacity) + 1


def test_sample(sample):
    found = packed_documents(sample, TOKENIZER).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected_pieces([(r.doc_id, r.text) for r in sample.collect()], 2048))
    assert check_places(found, 2048) <= best_fit_decreasing([r.length for r in found], 2048) + 1
