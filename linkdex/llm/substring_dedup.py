"""Removing long passages that occur more than once, by a compacted De Bruijn graph.

The graph's edges are all runs of 35 words.  Consecutive runs whose lowest eight-word gram (the
anchor) is the same occurrence form one path of up to 28 edges; equal runs have equal anchors.
Paths are grouped by anchor and content:

* An anchor seen once has no repeated edge nearby.
* A path that occurs twice as a whole is repeated throughout, and is never taken apart.
* Where several different paths share an anchor, the graph branches.  One copy of each is
  expanded to its edges, and those on two paths are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex.llm.tables import spread_join, text_id
from linkdex.llm.words import RunHashes, lowest, slices, split, utf8
from linkdex.session import stored

#: Words of a passage that counts as repeated.
WINDOW = 35
ANCHOR = 8


def _paths(window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split(batch.column("text"))
            runs = RunHashes(words.codes)
            grams = runs.windows(ANCHOR)
            anchors = lowest(grams, window - ANCHOR + 1)
            edges = np.flatnonzero(words.left[: len(anchors)] >= window)
            anchors = anchors[edges]
            new = np.ones(len(edges), bool)
            new[1:] = (np.diff(anchors) != 0) | (np.diff(edges) != 1)
            first = np.flatnonzero(new)
            n = np.diff(np.append(first, len(edges)))
            start = edges[first]
            content = runs(start, start + n - 1 + window)
            text = words.text_of[start]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text)), pa.array(grams[anchors[first]].view(np.int64)), pa.array(content.view(np.int64)), pa.array((start - words.first[text]).astype(np.int32)), pa.array(n.astype(np.int32))],
                ["id", "anchor", "content", "start", "n"],
            )

    return scan


def _ranges(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """The list each struct of ``lists`` stands in, and the struct's fields."""
    count = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), count), *(f.to_numpy(zero_copy_only=False) for f in lists.flatten().flatten())


def _edges(window: int):
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split(batch.column("text"))
            text, start, n, alone, anchor = _ranges(batch.column("paths"))
            codes = RunHashes(words.codes).windows(window)
            path = np.repeat(np.arange(len(n)), n)
            at = start[path] + np.arange(len(path)) - np.repeat(np.cumsum(n) - n, n)
            place = words.first[text[path]] + at
            inside = place + window <= words.first[text[path] + 1]  # false only for an id with several texts
            path, at, place = path[inside], at[inside], place[inside]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text[path])), pa.array(codes[place].view(np.int64)), pa.array(at.astype(np.int32)), pa.array(alone[path]), pa.array(anchor[path])],
                ["id", "edge", "start", "alone", "anchor"],
            )

    return expand


def repeated_runs(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``id, spans`` for each text with repeated passages; spans are ``start, n`` in words and may overlap.

    ``docs`` has the columns ``id, text``.  A run of ``window`` words is repeated if the same words
    stand in a row anywhere else, in the same text too.
    """
    paths = docs.mapInArrow(_paths(window), "id long, anchor long, content long, start int, n int")
    seen_twice = stored(paths.groupBy("anchor").count().where("count > 1"), "anchor-counts")
    paths = stored(spread_join(paths, seen_twice, ["anchor"], "count", "left_semi"), "repeated-anchors")
    kinds = paths.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.max("n").alias("n"), F.min(F.struct("id", "start")).alias("at"))
    kinds = stored(kinds, "path-kinds")
    copied = kinds.where("copies > 1").select("anchor", "content", "copies")
    whole = spread_join(paths, copied, ["anchor", "content"], "copies", "left_semi").select("id", "start", (F.col("n") + window - 1).alias("n"))

    branches = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    open_paths = kinds.join(branches, "anchor").select("at.id", F.struct("at.start", "n", (F.col("copies") == 1).alias("alone"), "anchor").alias("path"))
    open_paths = open_paths.groupBy("id").agg(F.collect_list("path").alias("paths"))
    edges = docs.join(open_paths, "id").mapInArrow(_edges(window), "id long, edge long, start int, alone boolean, anchor long")
    edges = stored(edges, "path-edges")
    shared = edges.groupBy("anchor", "edge").count().where("count > 1").select("anchor", "edge")
    parts = edges.where("alone").join(shared, ["anchor", "edge"], "left_semi").select("id", "start", F.lit(window).alias("n"))
    return whole.unionByName(parts).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, at = utf8(batch.column("text"))
        text, start, n = _ranges(batch.column("spans"))
        bounds = np.searchsorted(text, np.arange(len(batch) + 1))
        n_words, n_removed, kept = [], [], []
        for i in range(len(batch)):
            words = data[at[i] : at[i + 1]].tobytes().split()
            own = slice(bounds[i], bounds[i + 1])
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, np.minimum(start[own], len(words)), 1)
            np.add.at(change, np.minimum(start[own] + n[own], len(words)), -1)
            stays = np.cumsum(change[:-1]) == 0
            n_words.append(len(words))
            n_removed.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(compress(words, stays)).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for each row of ``docs``, ``text`` without repeated passages.

    Every word inside a run of ``window`` words that also starts anywhere else is removed, all
    copies alike; the other words are joined by single spaces.  Runs are judged on the input, not
    on what is left.  Words stand between ASCII whitespace.  A null text has none.  Repeated rows
    are copies of each other.  Rows that share a ``doc_id`` but not a text are cut at the places
    found in any of them.
    """
    own = docs.select(text_id().alias("id"), "doc_id", "text")
    spans = repeated_runs(own.select("id", "text"), window)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return own.join(spans, "id", "left").select("doc_id", "text", "spans").mapInArrow(_cut, f"doc_id {id_type}, n_words long, n_removed long, text string")


def repeats_report(spark, data_dir: str) -> DataFrame:
    """How many words of each document stand in repeated passages, and a digest of the rest."""
    cut = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
