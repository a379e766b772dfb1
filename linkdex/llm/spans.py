"""Spans found in texts, and how they are reported."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from linkdex.llm.words import slices

#: Kind, start and end in code points; the end is exclusive.
Span = tuple[str, int, int]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def clear_of(spans: list[Span]) -> Callable[[int, int], bool]:
    """Whether a stretch from ``start`` to ``end`` touches none of ``spans``, found by binary search."""
    starts: list[int] = []
    ends: list[int] = []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def clear(start: int, end: int) -> bool:
        i = bisect_right(ends, start)
        return i == len(ends) or starts[i] >= end

    return clear


def span_table(docs: DataFrame, kinds: tuple[str, ...], find: Callable[[str], tuple[list[Span], list[Span]]], by_start: bool) -> DataFrame:
    """``doc_id``, a count ``n_<kind>`` of each kind, ``base_sha256`` and ``spans`` for each row of ``docs``.

    ``find`` gives the base spans of a text, which counts and digest are about, and further ones.
    Spans are ordered by start and kind, or by kind and start.
    """
    order = (lambda s: (s[1], kinds.index(s[0]))) if by_start else (lambda s: (kinds.index(s[0]), s[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, digests, spans = [], [], []
            for text in batch.column("text").to_pylist():
                base, more = find(text or "")
                base.sort(key=order)
                counts.append([sum(s[0] == kind for s in base) for kind in kinds])
                digests.append(hashlib.sha256(joined(base).encode()).hexdigest())
                spans.append(joined(sorted(base + more, key=order)))
            columns = [pa.array([row[i] for row in counts], pa.int64()) for i in range(len(kinds))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.array(digests), pa.array(spans)], ["doc_id", *(f"n_{k}" for k in kinds), "base_sha256", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {', '.join(f'n_{k} long' for k in kinds)}, base_sha256 string, spans string")
