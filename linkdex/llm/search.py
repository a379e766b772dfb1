"""Ranked lexical search with bit-sliced Bloom signatures.

A signature is a table of bits with a column for each of some documents.  A term sets a few bits of
its document's column, at rows that its hash chooses.  Combining those rows by AND tells for all
documents of the table at once which of them may hold the term; it never misses one.  Separate bits
for "at least 2, 3, 5, 9 times" bound how often.  Weighted sums of such bits bound the score of every
document from above, so only documents whose bound reaches the best scores found are read again
and scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkdex.llm.words import ALPHANUMERIC, mixed, slices, split
from linkdex.session import stored

#: Results for each query.
TOP = 50
#: A term's occurrences are told apart by the highest of these numbers that they reach.
LEVELS = (1, 2, 3, 5, 9)
#: Bits that a term sets, and bits that a signature has at least for each term and level of a document.
HASHES, BITS_PER_TERM = 5, 12
#: Documents and bits in a signature table at most; eight documents may need more bits.
TABLE_DOCS, TABLE_BITS = 1 << 10, 1 << 23
#: Text that becomes signature tables together.
SLICE_BYTES = 1 << 22
#: Queries that are answered together at most, and characters in them.
QUERIES_AT_ONCE, QUERY_CHARS = 500, 100_000
#: Documents that may be scored exactly without a shuffle; their ids take 8 MB when broadcast.
BROADCAST_ROWS = 1_000_000
#: Stands for a missing ``doc_id`` and so comes last among equal scores.
_NO_ID = (1 << 63) - 1

_LEVEL_CODES = mixed(np.arange(1, len(LEVELS) + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, code and occurrences of each different term of each text, and the terms of each text with repeats."""
    words = split(texts, ALPHANUMERIC, lower=True)
    text = words.text_of
    order = np.lexsort((words.codes, text))
    codes, text = words.codes[order], text[order]
    first = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (text[1:] != text[:-1]))[: len(codes)])
    return text[first], codes[first], np.diff(np.append(first, len(codes))), words.counts.astype(np.int64)


def _rows(codes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The ``HASHES`` rows of each term in a table of ``width`` rows, a power of two."""
    code = mixed(codes ^ _LEVEL_CODES[level])
    step = mixed(code) | np.uint64(1)
    return ((code[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) & np.uint64(width - 1)).astype(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """An index of ``docs`` as rows of ``doc_ids, sizes, width, bits``, each for some documents of like size.

    ``sizes`` has the terms of each document with repeats; documents without terms are left out.
    ``bits`` is a table of ``width`` rows with a bit for each document, padded to whole bytes.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            text, codes, times, sizes = _term_counts(batch.column("text"))
            level = np.searchsorted(LEVELS, times, "right")
            entries = np.bincount(text, level, len(batch))
            width = 1 << np.ceil(np.log2(np.maximum(64, BITS_PER_TERM * entries))).astype(np.int64)
            for w in np.unique(width[sizes > 0]).tolist():
                own = np.flatnonzero((width == w) & (sizes > 0))
                most = max(8, min(TABLE_DOCS, TABLE_BITS // w))
                for part in np.split(own, range(most, len(own), most)):
                    column = np.full(len(batch), -1)
                    column[part] = np.arange(len(part))
                    table = np.zeros((w, -(-len(part) // 8) * 8), bool)
                    for i in range(len(LEVELS)):
                        there = (column[text] >= 0) & (level > i)
                        table[_rows(codes[there], i, w), column[text[there]][:, None]] = True
                    ids = batch.column("doc_id").take(pa.array(part))
                    yield pa.RecordBatch.from_pydict({"doc_ids": [ids.to_pylist()], "sizes": [sizes[part]], "width": [w], "bits": [np.packbits(table, axis=1).tobytes()]}, schema=schema)

    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("width", pa.int64()), ("bits", pa.binary())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_ids array<long>, sizes array<long>, width long, bits binary")


class Queries:
    """The terms of some queries, with their weights, and the scores that documents get."""

    def __init__(self, texts: list[str | None], docs: DataFrame, documents: int, terms: int):
        """``documents`` and ``terms`` count those of ``docs`` that have terms, and all their terms with repeats."""
        query, codes, _, _ = _term_counts(pa.array(texts, pa.string()))
        self.codes, which = np.unique(codes, return_inverse=True)
        found = _holders(docs, self.codes)
        held = np.array([found.get(c, 0) for c in self.codes.view(np.int64).tolist()], np.float64)
        weights = np.floor(1000 * np.log((2.0 * documents + 2) / (2 * held + 1)))
        self.weights = np.zeros((len(texts), len(self.codes)))
        self.weights[query, which] = weights[which]
        if self.weights.sum(axis=1).max(initial=0) < 1 << 24:  # sums are exact in single precision
            self.weights = self.weights.astype(np.float32)
        self.documents, self.terms = documents, terms

    def _share(self, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term counts that occurs so many times in documents of these sizes, in millionths."""
        longer = 50 + (50 * sizes * self.documents) // self.terms
        return (1_000_000_000 * times) // (1000 * times + 20 * longer)

    def bounds(self, sizes: np.ndarray, width: int, bits: bytes) -> np.ndarray:
        """A number for each query and document that its score doesn't exceed."""
        table = np.frombuffer(bits, np.uint8).reshape(width, -1)
        total = np.zeros((len(self.weights), len(sizes)), np.int64)
        below = np.zeros(len(sizes), np.int64)
        there, held = np.arange(len(self.codes)), np.uint8(255)
        for level in range(len(LEVELS)):
            held = np.bitwise_and.reduce(table[_rows(self.codes[there], level, width)], axis=1) & held
            some = held.any(axis=1)
            there, held = there[some], held[some]
            marks = np.unpackbits(held, axis=1)[:, : len(sizes)].astype(self.weights.dtype)
            most = np.minimum(LEVELS[level + 1] - 1, sizes) if level + 1 < len(LEVELS) else sizes
            share = self._share(most, sizes)
            total += (self.weights[:, there] @ marks).astype(np.int64) * np.maximum(0, share - below)
            below = np.maximum(below, share)
        return total

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The exact score of each query and text."""
        text, codes, times, sizes = _term_counts(texts)
        term = np.minimum(np.searchsorted(self.codes, codes), max(0, len(self.codes) - 1))
        known = self.codes[term] == codes if len(self.codes) else np.zeros(len(codes), bool)
        text, term = text[known], term[known]
        share = self._share(times[known].astype(np.int64), sizes[text])
        total = np.zeros((len(texts), len(self.weights)), np.int64)
        for i in range(len(texts)):
            own = slice(*np.searchsorted(text, (i, i + 1)))
            total[i] = self.weights[:, term[own]].astype(np.int64) @ share[own]
        return total.T


_FOUND = "query int, doc_id long, score long"


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> Iterator[pa.RecordBatch]:
    """The ``top`` best of ``ids`` for each row of ``scores`` above 0, equal ones by id."""
    order = np.argsort(ids, kind="stable")
    order = order[np.argsort(-scores[:, order], axis=1, kind="stable")[:, :top]]
    query = np.repeat(np.arange(len(scores), dtype=np.int32), order.shape[1])
    score = np.take_along_axis(scores, order, 1).ravel()
    some = score > 0
    yield pa.RecordBatch.from_arrays([pa.array(query[some]), pa.array(ids[order.ravel()][some]), pa.array(score[some])], ["query", "doc_id", "score"])


def _top(found: DataFrame, top: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top)


def _exact(docs: DataFrame, ids: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The ``top`` results of each query among the documents in ``ids``, by their exact scores."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield from _best(np.asarray(batch.column("doc_id")), queries.scores(batch.column("text")), top)

    few = ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return _top(docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi").mapInArrow(scan, _FOUND), top)


def _bounded(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The ``top`` documents of each query by their bounds."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _best(np.array(row["doc_ids"]), queries.bounds(np.array(row["sizes"]), row["width"], row["bits"]), top)

    return _top(index.mapInArrow(scan, _FOUND), top)


def _not_excluded(index: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """The ids of all documents whose bound reaches the ``least`` score of some query."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds = queries.bounds(np.array(row["sizes"]), row["width"], row["bits"])
                yield pa.RecordBatch.from_arrays([pa.array(np.array(row["doc_ids"])[(bounds >= least[:, None]).any(axis=0)])], ["doc_id"])

    return index.mapInArrow(scan, "doc_id long").distinct()


def _holders(docs: DataFrame, codes: np.ndarray) -> dict[int, int]:
    """How many of ``docs`` hold each of the terms ``codes``, which are sorted."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(codes), np.int64)
        for batch in slices(batches):
            words = split(batch.column("text"), ALPHANUMERIC, lower=True)
            at = np.minimum(np.searchsorted(codes, words.codes), len(codes) - 1)
            known = codes[at] == words.codes
            total += np.bincount(np.unique(words.text_of[known] * len(codes) + at[known]) % len(codes), minlength=len(codes))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(codes[some].view(np.int64)), pa.array(total[some])], ["code", "held"])

    if not len(codes):
        return {}
    held = docs.select("text").mapInArrow(scan, "code long, held long").groupBy("code").agg(F.sum("held").alias("held"))
    return {r["code"]: r["held"] for r in held.collect()}  # at most a row for each term of these queries


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Ids and texts of the queries, some at a time."""
    block, chars = [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        if block and (len(block) == QUERIES_AT_ONCE or chars + len(row["text"] or "") > QUERY_CHARS):
            yield block
            block, chars = [], 0
        block.append((row["item_id"], row["text"]))
        chars += len(row["text"] or "")
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents for each row of ``queries`` (``item_id, text``).

    A term's weight grows with its rarity; it counts more the more often a document holds it, and
    less the longer the document is.  Only scores above 0 count, equal ones go by ``doc_id``.  The
    result is that of scoring every document: the bounds only spare those that can't be in it.

    A null text has no terms.  Documents without an id come last among equal scores.  Rows that
    share an id are documents, or queries, of their own.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    index = stored(signatures(docs), "search-signatures")
    documents, terms = index.select(F.explode("sizes").alias("size")).agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    names = f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}"
    found = spark.createDataFrame([], f"{names}, rank int, doc_id long, score long").drop("query")
    for block in _blocks(queries):
        wanted = Queries([text for _, text in block], docs, documents, terms)
        likely = stored(_bounded(index, wanted, top).select("doc_id").distinct(), "likely-documents")
        least = np.ones(len(block), np.int64)
        for row in _exact(docs, likely, wanted, top).where(F.col("rank") == top).collect():
            least[row["query"]] = row["score"]
        best = _exact(docs, stored(_not_excluded(index, wanted, least), "possible-documents"), wanted, top)
        ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], names)
        named = stored(best.join(F.broadcast(ids), "query"), "search-results")
        found = found.unionByName(named.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))
    return found


def search_report(spark, data_dir: str) -> DataFrame:
    """The documents that fit each benchmark item best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
