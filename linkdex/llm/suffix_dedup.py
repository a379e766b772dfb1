"""Finding long repeated passages with a sparse suffix array.

Only suffixes that start at content-selected positions are kept: of 19 neighbouring eight-word
grams the one with the lowest hash.  Equal passages choose equal positions, so every repeated
passage of 50 words has such a suffix with at least 32 of its words ahead.  Of suffixes whose
first 32 words occur twice, those with equal surroundings, up to 18 more words on either side,
are one entry of the array: they match each other in full.

Where two entries share their first 32 words, they are neighbours in sorted order.  One comparison,
to the right and then to the left, tells how far their match extends.  Where more do, an entry can
also match one that is not its neighbour, if many share the words ahead but few those before; there
the runs of 50 words around each entry are counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex.llm.tables import text_id
from linkdex.llm.words import RunHashes, Words, lowest, mixed, slices, split
from linkdex.session import stored

#: Words of the shortest passage that counts.
PASSAGE = 50
GRAM = 8
#: Neighbouring positions of which one is kept.
CHOICE = 19
#: Words that a kept suffix has ahead in any repeated passage.
AHEAD = PASSAGE - CHOICE + 1
#: Words on either side of those that can belong to a passage that chooses the suffix.
SIDE = PASSAGE - AHEAD
#: Positions of the filters by which texts are scanned again: 16 MB each, whatever the corpus's size.
FILTER_BITS = 1 << 27
_BITMAP = 1 << 15  # positions in one of Spark's bitmaps


def _suffixes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where the kept suffixes start, and the hashes of their first 32 words."""
    chosen = lowest(RunHashes(words.codes).windows(GRAM), CHOICE)
    at = np.unique(chosen[words.left[: len(chosen)] >= CHOICE + GRAM - 1])
    at = at[words.left[at] >= AHEAD]
    return at, RunHashes(words.codes)(at, at + AHEAD)


def _sides(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the words after the first 32 of each suffix, and of those before it backwards; 0 beyond the text."""
    text, codes = words.text_of[at], np.append(words.codes | np.uint64(1), np.uint64(0))
    out = []
    for steps in (np.arange(AHEAD, AHEAD + SIDE), -np.arange(1, SIDE + 1)):
        places = at[:, None] + steps
        outside = (places < words.first[text][:, None]) | (places >= words.first[text + 1][:, None])
        out.append(codes[np.where(outside, len(words.codes), places)])
    return out[0], out[1]


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """For each row of ``codes`` the hashes of its first 0, 1, 2 ... codes."""
    out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = mixed(out[:, i] * np.uint64(3) + codes[:, i])
    return out


def _entry(ahead: np.ndarray, after: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The hash of a suffix with all its surroundings."""
    return mixed(ahead ^ mixed(_prefix_hashes(after)[:, -1] + mixed(_prefix_hashes(before)[:, -1])))


def _place(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - FILTER_BITS.bit_length() + 1)).astype(np.int64)


def _held(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = _place(codes)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _filter(codes: DataFrame):
    """A filter that passes every code of a table with the column ``ahead``, as a broadcast variable."""
    place = F.shiftrightunsigned("ahead", 64 - FILTER_BITS.bit_length() + 1)
    parts = codes.groupBy(F.expr(f"shiftrightunsigned(ahead, {64 - FILTER_BITS.bit_length() + 1}) div {_BITMAP}").alias("part")).agg(F.bitmap_construct_agg(place % _BITMAP).alias("bitmap"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"] * (_BITMAP // 8) :][: _BITMAP // 8] = np.frombuffer(row["bitmap"], np.uint8)
    return codes.sparkSession.sparkContext.broadcast(bits)


def _signed(codes: np.ndarray) -> pa.Array:
    return pa.array(codes.view(np.int64))


def _all_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([_signed(_suffixes(split(batch.column("text")))[1])], ["ahead"])


def _occurrences(again):
    """Id, start, first words and entry of each suffix that passes the filter, and the words that its text has on either side."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split(batch.column("text"))
            at, ahead = _suffixes(words)
            passed = _held(again.value, ahead)
            at, ahead = at[passed], ahead[passed]
            after, before = _sides(words, at)
            text = words.text_of[at]
            numbers = [(at - words.first[text]).astype(np.int32), *((x > 0).sum(axis=1).astype(np.int32) for x in (before, after))]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(text)), *map(pa.array, numbers), _signed(ahead), _signed(_entry(ahead, after, before))], ["id", "start", "before", "after", "ahead", "entry"])

    return scan


def _surroundings(several):
    """The suffixes that pass the filter, with the words on either side as bytes that sort as the words do."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split(batch.column("text"))
            at, ahead = _suffixes(words)
            passed = _held(several.value, ahead)
            at, ahead = at[passed], ahead[passed]
            after, before = _sides(words, at)
            entry = _entry(ahead, after, before)
            _, first = np.unique(entry, return_index=True)
            sides = [pa.array([row.tobytes() for row in x[first].astype(">u8")], pa.binary()) for x in (after, before)]
            yield pa.RecordBatch.from_arrays([_signed(ahead[first]), _signed(entry[first]), *sides], ["ahead", "entry", "after", "before"])

    return scan


def _codes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u8").reshape(-1, SIDE).astype(np.uint64)


def _same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words each row of ``a`` shares with that of ``b`` from the first on."""
    return np.cumprod((a == b) & (a > 0), axis=1).sum(axis=1)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The match of two neighbouring entries ``a`` and ``b``, for both, if it is long enough."""
    for batch in batches:
        a, b = ({f.name: x for f, x in zip(c.type, c.flatten())} for c in (batch.column("a"), batch.column("b")))
        right, left = _same(_codes(a["after"]), _codes(b["after"])), _same(_codes(a["before"]), _codes(b["before"]))
        long = left + AHEAD + right >= PASSAGE
        for entry in (a["entry"], b["entry"]):
            yield pa.RecordBatch.from_arrays([entry.filter(pa.array(long)), *(pa.array(x[long].astype(np.int32)) for x in (left, right))], ["entry", "left", "right"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of 50 words around each entry, as hashes, with the number of words before the suffix."""
    for batch in batches:
        after, before = _codes(batch.column("after")), _codes(batch.column("before"))
        ahead, entry = (batch.column(c).to_numpy().view(np.uint64) for c in ("ahead", "entry"))
        rights, lefts = _prefix_hashes(after), _prefix_hashes(before)
        for k in range(SIDE + 1):
            whole = (np.ones(len(batch), bool) if k == 0 else before[:, k - 1] > 0) & (np.ones(len(batch), bool) if k == SIDE else after[:, SIDE - k - 1] > 0)
            run = mixed(ahead ^ mixed(rights[:, SIDE - k] + mixed(lefts[:, k] + np.uint64(k))))
            yield pa.RecordBatch.from_arrays([_signed(entry[whole]), _signed(run[whole]), pa.array(np.full(whole.sum(), k, np.int32))], ["entry", "run", "left"])


def _matches(own: DataFrame, entries: DataFrame) -> DataFrame:
    """``entry, left, right``: how far entries match others with the same first 32 words, to both sides of these."""
    several = entries.groupBy("ahead").agg(F.count("*").alias("n")).where("n > 1").select("ahead")
    around = own.mapInArrow(_surroundings(_filter(several)), "ahead long, entry long, after binary, before binary")
    around = stored(around.dropDuplicates(["ahead", "entry"]), "repeated-suffixes")
    row = F.struct("after", "before", "entry")
    groups = stored(around.groupBy("ahead").agg(F.count("*").alias("n"), F.min(row).alias("a"), F.max(row).alias("b")).where("n > 1"), "suffix-neighbours")
    two = groups.where("n = 2").select("a", "b").mapInArrow(_compared, "entry long, left int, right int")
    runs = around.join(groups.where("n > 2").select("ahead"), "ahead", "left_semi").mapInArrow(_runs, "entry long, run long, left int")
    runs = stored(runs, "runs-of-words")
    again = runs.join(runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run"), "run", "left_semi")
    # Runs around one suffix overlap, so together they are one span.
    return two.unionByName(again.groupBy("entry").agg(F.max("left").alias("left"), (SIDE - F.min("left")).alias("right")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_repeated, spans`` for each text with a passage of 50 words or more that another place has too.

    ``spans`` are the repeated passages as ``start, end`` in words, merged and in order, and
    ``n_repeated`` counts their words.  Texts without any have no row.  Words stand between ASCII
    whitespace.  Repeated rows are copies of each other.  Documents without ``doc_id`` appear
    under a negative number.

    Texts are scanned three times and never move.  Each scan keeps what passes a filter of the last
    one's result; on a corpus that fills the filters more passes, with the same outcome.
    """
    own = docs.select(text_id().alias("id"), "text")
    twice = own.mapInArrow(_all_starts, "ahead long").groupBy("ahead").agg(F.count("*").alias("n")).where("n > 1")
    found = own.mapInArrow(_occurrences(_filter(twice.select("ahead"))), "id long, start int, before int, after int, ahead long, entry long")
    found = stored(found, "suffix-occurrences")
    entries = stored(found.groupBy("ahead", "entry", "before", "after").agg(F.count("*").alias("n")), "suffix-entries")
    equal = entries.where(f"n > 1 AND before + after >= {SIDE}").select("entry", F.col("before").alias("left"), F.col("after").alias("right"))
    # The check column is no grouping key, so the join deals both sides out anew and can split a hot passage.
    reach = equal.unionByName(_matches(own, entries)).groupBy("entry").agg(F.max("left").alias("left"), F.max("right").alias("right"), F.max(F.xxhash64("entry")).alias("check"))
    spans = found.withColumn("check", F.xxhash64("entry")).join(reach, ["entry", "check"])
    spans = spans.select("id", (F.col("start") - F.col("left")).alias("start"), (F.col("start") + AHEAD + F.col("right")).alias("end")).distinct()
    spans = spans.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    merged = F.expr("""
        aggregate(spans, cast(array() as array<struct<start:int,end:int>>), (done, s) ->
          if(size(done) > 0 AND element_at(done, -1).end >= s.start,
             concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
             concat(done, array(s))))""")
    spans = spans.select(F.col("id").alias("doc_id"), merged.alias("spans"))
    return spans.select("doc_id", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)").alias("n_repeated"), "spans")


def repeated_passages_report(spark, data_dir: str) -> DataFrame:
    """The documents with long passages that stand elsewhere too, and where those are."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
