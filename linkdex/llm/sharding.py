"""Sharding into equal bytes by Karmarkar-Karp differencing.

Equal texts stay together, so the units are groups of documents.  Differencing keeps partial
partitions, each a row of shard loads.  It takes the two whose loads differ most and puts the
heaviest shard of one on the lightest of the other, until one partition is left.  Here each task
does so for a bounded number of groups; the partial partitions that result are then combined in
the same way, level by level.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkdex.session import stored

SHARDS = 16
#: Partial partitions that one task combines.
TASK_ITEMS = 4096
#: Documents that are numbered together within a shard.
PIECE_ROWS = 50_000


def difference(loads: list[list[int]]) -> list[list[int]]:
    """For each row of shard loads, the final shard of each of its places."""
    k = len(loads[0])
    made: list[tuple[int, int, list[tuple[int, int]]]] = []
    heap = []
    for i, load in enumerate(loads):
        order = sorted(range(k), key=load.__getitem__, reverse=True)
        heap.append((load[order[-1]] - load[order[0]], i, [load[p] for p in order], order))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, heavy, places_a = heapq.heappop(heap)
        _, b, light, places_b = heapq.heappop(heap)
        sums = [x + y for x, y in zip(heavy, reversed(light), strict=True)]
        pairs = list(zip(places_a, reversed(places_b), strict=True))
        order = sorted(range(k), key=sums.__getitem__, reverse=True)
        made.append((a, b, pairs))
        heapq.heappush(heap, (sums[order[-1]] - sums[order[0]], len(loads) + len(made) - 1, [sums[p] for p in order], order))
    shards = [[0] * k for _ in range(len(loads) + len(made))]
    for rank, place in enumerate(heap[0][3]):
        shards[-1][place] = rank
    for i in range(len(made) - 1, -1, -1):
        a, b, pairs = made[i]
        for place, (in_a, in_b) in enumerate(pairs):
            shards[a][in_a] = shards[b][in_b] = shards[len(loads) + i][place]
    return shards[: len(loads)]


def _shard_groups(shards: int):
    def run(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values(["bytes", "digest"], ascending=False)
        found = difference([[int(size)] + [0] * (shards - 1) for size in groups["bytes"]])
        return groups.assign(shard=[places[0] for places in found])

    return run


def _turn_partitions(parts: pd.DataFrame) -> pd.DataFrame:
    parts = parts.sort_values("part")
    found = difference([[int(x) for x in load] for load in parts["loads"]])
    return pd.DataFrame({"part": parts["part"], "turned": found})


def group_shards(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``digest, bytes, shard`` for groups given as ``digest, bytes``."""
    parts = groups.count() // TASK_ITEMS + 1
    placed = groups.withColumn("part", F.pmod(F.xxhash64("digest"), F.lit(parts)))
    placed = stored(placed.groupBy("part").applyInPandas(_shard_groups(shards), "digest binary, bytes long, part long, shard int"), "group-shards")
    while parts > 1:
        loads = placed.groupBy("part", "shard").agg(F.sum("bytes").alias("bytes")).groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("shard", "bytes"))).alias("by"))
        loads = loads.select("part", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.coalesce(F.try_element_at("by", s), F.lit(0))).alias("loads"))
        turned = loads.groupBy(F.expr(f"part div {TASK_ITEMS}")).applyInPandas(_turn_partitions, "part long, turned array<int>")
        placed = placed.join(turned, "part").select("digest", "bytes", F.expr(f"part div {TASK_ITEMS}").alias("part"), F.get("turned", F.col("shard")).alias("shard"))
        placed = stored(placed, "group-shards")
        parts = (parts - 1) // TASK_ITEMS + 1
    return placed.select("digest", "bytes", "shard")


def shard_plan(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes and one more.  The law is ``bytes``: shards get nearly
    equal sizes, as far as whole groups of equal texts allow.  ``slot`` numbers the documents of a
    shard from 0 without gaps.  ``grown_shard`` is null: under this law a further shard moves
    documents between all of them.  Null and empty texts are equal.  Repeated rows get a slot each.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("digest"))
    rows = stored(rows, "document-bytes")
    placed = group_shards(rows.groupBy("digest").agg(F.sum("size").alias("bytes")), shards)
    rows = rows.join(placed.select("digest", "shard"), "digest")
    rows = stored(rows.withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.lit(rows.count() // PIECE_ROWS + 1))), "document-shards")
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "piece").agg(F.count("*").alias("rows")).select("shard", "piece", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    slot = F.col("offset") + F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id", "digest")) - 1
    return rows.join(offsets, ["shard", "piece"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", slot.cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def shard_report(spark, data_dir: str) -> DataFrame:
    """The shard and the place in it of every document, with nearly equal bytes per shard."""
    return shard_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
