"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document's weighted set holds its runs of five words, each with weight 1 + ln(occurrences).
Every run sends arrivals at exponential intervals, faster for higher weights, to random places of
the signature; the first arrival at a place stays.  No run sends more once its next arrival would
come after every place is taken.  Two documents agree in a place with the probability Jaccard
similarity of their weighted sets.  A document that repeats runs has a second signature, in which
all its runs weigh the same: there it agrees with others by the similarity of the plain sets, however
often it repeats a passage.  Documents that agree in all places of a band are compared word for word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex.llm.tables import text_id
from linkdex.llm.words import RunHashes, mixed, slices, split, utf8
from linkdex.operators.components import component_labels
from linkdex.session import stored

SHINGLE = 5
SIMILARITY = 0.8
#: At similarity 0.8 of their plain sets two documents share one of 20 bands of 6 places with probability 0.997.
BANDS = 20
ROWS = 6


def signature(runs: np.ndarray, places: int) -> np.ndarray:
    """The ProbMinHash signature of the given run hashes, repeats included."""
    runs, count = np.unique(runs, return_counts=True)
    rate = 1 + np.log(count)
    first = np.full(places, np.inf)
    winner = np.zeros(places, np.uint64)
    time = np.zeros(len(runs))
    done = 0
    while len(runs):
        ahead = 1 + 8 * places // len(runs)  # arrivals per run to look at together
        steps = np.arange(done + 1, done + ahead + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mixed(runs[:, None] + steps)
        gaps = -np.log(((random >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)) / rate[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        early = times < first.max()
        place, at = (mixed(random[early]) % np.uint64(places)).astype(np.int64), times[early]
        np.minimum.at(first, place, at)
        won = at == first[place]
        winner[place[won]] = np.broadcast_to(runs[:, None], times.shape)[early][won]
        on = times[:, -1] < first.max()
        runs, rate, time = runs[on], rate[on], times[on, -1]
        done += ahead
    return winner


def shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's runs of five words; a shorter text is one run, an empty one has none."""
    words = split(texts)
    runs = RunHashes(words.codes)
    windows = runs.windows(SHINGLE)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        yield windows[a : b - SHINGLE + 1] if b - a >= SHINGLE else runs(np.array([a]), np.array([b]))[: b - a]


def bands(runs: np.ndarray) -> np.ndarray:
    """The bands of a document with the given run hashes: by equal weights, and by how often it repeats each run."""
    if not len(runs):
        return np.zeros(1, np.uint64)
    plain = np.unique(runs)
    keys = []
    for weighed in (plain, runs) if len(plain) < len(runs) else (plain,):
        places = signature(weighed, BANDS * ROWS).reshape(BANDS, ROWS)
        key = np.arange(1, BANDS + 1, dtype=np.uint64)
        for k in range(ROWS):
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + places[:, k])
        keys.append(key)
    return np.unique(np.concatenate(keys))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, at = utf8(batch.column("text"))
        digests = [hashlib.md5(b" ".join(data[a:b].tobytes().split())).digest() for a, b in zip(at[:-1], at[1:], strict=True)]
        found = [bands(runs) for runs in shingles(batch.column("text"))]
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.binary()), pa.array(np.diff(at)), lists], ["id", "digest", "bytes", "bands"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(slices(batches, "text_a"), "text_b"):
        near = []
        for a, b in zip(shingles(batch.column("text_a")), shingles(batch.column("text_b")), strict=True):
            a, b = np.unique(a), np.unique(b)
            both = len(np.intersect1d(a, b, assume_unique=True))
            near.append(both >= SIMILARITY * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def shared_runs(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of ``sets`` (each without repeats) have in common."""
    values, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    order = order[holders[column[order]] > 1]
    row, column = row[order], column[order]
    shared = np.diag([float(len(s)) for s in sets])
    own = np.diag_indices(len(sets))
    for low in range(0, len(values), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        if a < b:
            held, at = np.unique(column[a:b], return_inverse=True)
            table = np.zeros((len(sets), len(held)), np.float32)
            table[row[a:b], at] = 1
            product = table @ table.T
            product[own] = 0
            shared += product
    return shared


def _linked(tile: pa.Table) -> pa.Table:
    """Links between the classes of a tile that hold similar documents, one for each class and group."""
    texts = tile.column("text").combine_chunks()
    of = tile.column("of").to_numpy()
    shared = shared_runs([np.unique(s) for s in shingles(texts)])
    size = np.diag(shared)
    near = shared >= SIMILARITY * (size[:, None] + size - shared)
    label = of
    while True:
        lower = np.where(near, label, np.iinfo(np.int64).max).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    links = np.unique(np.stack([of, label], axis=1)[of != label], axis=0)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _relabelled(table: DataFrame, merged: DataFrame, column: str) -> DataFrame:
    """``table`` with the classes in ``column`` that ``merged`` joins under their new number."""
    table = table.join(merged.toDF("_old", "_new"), F.col(column) == F.col("_old"), "left")
    return table.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")


def _undecided(buckets: DataFrame) -> DataFrame:
    """The rows of bands that hold more than one class, with the first document of the band and its class."""
    first = F.min_by(F.struct("id", "of"), "turn")
    bands = buckets.groupBy("band").agg(F.min("of").alias("low"), F.max("of").alias("high"), first.alias("first"))
    bands = bands.where("low < high").select("band", F.col("first.id").alias("first"), F.col("first.of").alias("first_of"))
    return stored(buckets.join(stored(bands, "open-bands"), "band"), "near-bands")


def _tiles(buckets: DataFrame, rows: int, size: int) -> DataFrame:
    """``tile, id, of``: documents of a band dealt so that any two meet unless both are of the first one's class.

    Each band's documents of that class and its others are dealt to pieces of about ``rows``
    documents or ``size`` bytes; a tile is two pieces, at least one of them of others.
    """
    buckets = buckets.withColumn("other", F.col("of") != F.col("first_of"))

    def pieces(which: str):
        return F.expr(f"cast(ceil(greatest(count_if({which}) / {rows}, sum(if({which}, bytes, 0)) / {size})) as int)")

    counts = stored(buckets.groupBy("band").agg(pieces("other").alias("others"), pieces("NOT other").alias("firsts")), "band-pieces")
    dealt = buckets.join(counts, "band").withColumn("piece", F.expr("if(other, pmod(hash(id), others), others + pmod(hash(id), firsts))"))
    dealt = dealt.withColumn("with", F.explode(F.expr("sequence(0, if(other, others + firsts, others) - 1)"))).where("with <> piece")
    return dealt.select(F.struct("band", F.least("piece", "with").alias("i"), F.greatest("piece", "with").alias("j")).alias("tile"), "id", "of")


def near_copies(docs: DataFrame, tile_rows: int = 256, tile_bytes: int = 4 << 20) -> DataFrame:
    """``doc_id, class_id, class_size, kept`` for each row of ``docs``.

    Documents are linked if the Jaccard similarity of their sets of five-word runs is 0.8 or more;
    classes are what links connect.  ``class_id`` is the smallest ``doc_id`` in the class, the
    document that stays.  Words stand between ASCII whitespace, unchanged.  Texts with the same
    words are one document here, texts without words too.  Documents without ``doc_id`` count
    under a negative number; repeated rows share their fate.

    First, one document of each band is compared with all others in it, which joins most of a large
    group of copies.  That one is then done.  If the rest of the band still holds several classes,
    all documents outside the next one's class are compared with the whole rest, in tiles of about twice ``tile_rows``
    documents or ``tile_bytes`` bytes.  A tile returns links between classes, never its pairs.
    """
    own = docs.select("doc_id", text_id().alias("id"), "text")
    signed = own.select("id", "text").mapInArrow(_sign, "id long, digest binary, bytes long, bands array<long>")
    signed = stored(signed, "signatures")
    texts = signed.groupBy("digest").agg(F.min("id").alias("id"), F.min_by(F.struct("bytes", "bands"), "id").alias("first"))
    texts = stored(texts.select("digest", "id", "first.*"), "distinct-texts")
    buckets = texts.select("id", "bytes", F.explode("bands").alias("band"), F.xxhash64("id").alias("turn"), F.col("id").alias("of"))
    buckets = _undecided(buckets)
    bodies = own.select("id", "text").join(buckets.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    bodies = stored(bodies, "near-texts")

    pairs = buckets.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    pairs = pairs.join(bodies.toDF("a", "text_a"), "a").join(bodies.toDF("b", "text_b"), "b")
    stars = component_labels(pairs.mapInArrow(_similar, "a long, b long"))
    buckets = _undecided(_relabelled(buckets.where("id <> first").drop("first", "first_of"), stars, "of"))
    tiles = _tiles(buckets, tile_rows, tile_bytes).join(bodies, "id")
    merged = component_labels(tiles.groupBy("tile").applyInArrow(_linked, "a long, b long"))
    classes = _relabelled(_relabelled(texts.select("digest", F.col("id").alias("class_id")), stars, "class_id"), merged, "class_id")

    member = stored(signed.select("id", "digest").join(stored(classes, "text-classes"), "digest").select("id", "class_id"), "near-members")
    sizes = stored(member.groupBy("class_id").agg(F.count("*").alias("class_size")), "class-sizes")
    return member.join(sizes, "class_id").select(F.col("id").alias("doc_id"), "class_id", "class_size", (F.col("id") == F.col("class_id")).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: one document of each class, with all columns."""
    gone = near_copies(docs).where("NOT kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(gone, text_id() == gone["_id"], "left_anti")


def near_copies_report(spark, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and which document of it stays."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
