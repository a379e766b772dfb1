"""Mixing sources to target weights by weighted fair queueing.

The shuffled documents of each source wait in its own queue.  A document's virtual finish time
is the words of its source up to its end, divided by the source's target.  All queues served in
the order of these times advance together, and reach their targets when the budget is spent, at
time 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkdex.llm.tables import text_id
from linkdex.session import stored

#: Weights of the sources in code-point order, repeated from the start when they run out.
WEIGHTS = (5, 2, 1)
#: Words to take, as a share of all words there are.
BUDGET = 1.5
#: How often a document may be taken.
MOST_REPEATS = 2
#: A queue is summed in pieces of about this many documents, so that no task gets a whole source.
PIECE_ROWS = 20_000
_PIECE_BITS = 10
#: Pieces of a queue by whose sizes whole documents are put in order.
QUEUE_PIECES = 1 << _PIECE_BITS
#: Pieces of all queues that are broadcast at most, about 50 MB; beyond, documents are joined with them by a shuffle.
BROADCAST_PIECES = 1 << 20


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target`` from one row of ``source, source_size`` per source.

    Each source gets its weight's share of the budget, but no more than ``most_repeats`` times its
    size; what it can't use is shared again by weight.  So every target is
    ``min(limit, weight * level)`` for one common level.  With the sources in the order in which
    they reach their limits, that level is the highest of (budget left) / (weights left).
    The windows hold one row per source, never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    left = F.lit(budget) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
        .withColumn("limit", F.col("source_size") * most_repeats)
        .withColumn("level", left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def mix_plan(docs: DataFrame, weights=WEIGHTS, budget: float = BUDGET, most_repeats: int = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """``doc_id, size, source_size, target, taken, finish`` for each row, in the order of the mix.

    ``taken`` counts the words that the mix takes from the document, repeats included; the
    document at which its source reaches the target counts in part.  ``finish`` is the virtual
    time at which the document is first taken whole; over 1 it never is.  The shuffle is a hash
    of ``doc_id`` and ``seed``, so reruns agree.  A null source is a source of its own, the last
    one.  Documents without words take no part (``taken`` 0).
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    pieces = F.lit(sizes.count() // PIECE_ROWS + 1)
    sizes = sizes.withColumn("turn", F.xxhash64("doc_id", F.lit(seed))).withColumn("piece", F.pmod("turn", pieces))
    per_piece = sizes.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
    before = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(per_piece.groupBy("source").agg(F.sum("piece_size").alias("source_size")), weights, budget, most_repeats)
    offsets = per_piece.withColumn("offset", F.coalesce(F.sum("piece_size").over(before), F.lit(0)))
    offsets = offsets.alias("o").join(targets.alias("t"), F.expr("o.source <=> t.source")).select("o.source", "piece", "offset", "source_size", "target")
    queue = Window.partitionBy("s.source", "s.piece").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("offset") + F.sum("size").over(queue)
    rounds = [F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - F.col("source_size") * k - F.col("end") + F.col("size"))) for k in range(most_repeats)]
    return (
        sizes.alias("s")
        .join(offsets.alias("p"), F.expr("s.source <=> p.source AND s.piece = p.piece"))
        .select("doc_id", "size", "source_size", "target", end.alias("end"))
        .select("doc_id", "size", "source_size", "target", sum(rounds[1:], rounds[0]).alias("taken"), F.try_divide(F.col("end"), F.col("target")).alias("finish"))
        .orderBy("finish", "doc_id")
    )


def mix_documents(docs: DataFrame, weights=WEIGHTS, budget: float = BUDGET, most_repeats: int = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """``docs`` in the order of the mix, each row as often as the mix takes it.

    The queues are those of ``mix_plan``, but a document's place is known only to within one of the
    ``QUEUE_PIECES`` of its queue: it comes from the piece's words and the document's own hash.  So
    a small table of pieces is all that the documents are joined with, and texts move once, into the
    order of the mix.  The k-th copy of a document finishes as much later as its source needs for a
    whole round.  Documents stay whole; those that finish by time 1 are in, so a source may miss its
    target by about a piece, or by a document.

    A document without words is in no mix.  Rows that share a ``doc_id`` and text go together.
    """
    turn = F.xxhash64(text_id(), F.lit(seed))
    inside = F.shiftrightunsigned(F.shiftleft(turn, _PIECE_BITS), 11) / float(1 << 53)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", word_count(F.col("text")).alias("size"), F.shiftrightunsigned(turn, 64 - _PIECE_BITS).alias("piece"), inside.alias("inside"))
    pieces = stored(rows.groupBy("source", "piece").agg(F.sum("size").alias("piece_size")), "queue-pieces")
    targets = source_targets(pieces.groupBy("source").agg(F.sum("piece_size").alias("source_size")), weights, budget, most_repeats)
    before = F.coalesce(F.sum("piece_size").over(Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    queues = pieces.withColumn("before", before).alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source")).select("p.*", "source_size", "target")
    queues = queues if pieces.count() > BROADCAST_PIECES else F.broadcast(queues)
    at = F.col("before") + F.col("inside") * F.col("piece_size")
    copies = F.explode(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda k: F.try_divide(F.col("at") + k * F.col("source_size"), F.col("target"))))
    taken = rows.where("size > 0").alias("d").join(queues.alias("q"), F.expr("d.source <=> q.source AND d.piece = q.piece")).select("row", "source_size", "target", at.alias("at"))
    return taken.select("row", copies.alias("finish")).where("finish <= 1").orderBy("finish", "row.doc_id").select("row.*")


def mix_report(spark, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources at their target weights."""
    return mix_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
