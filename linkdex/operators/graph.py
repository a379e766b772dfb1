"""Friendship-graph operators over the directed edge set ``(user_id, friend_id)``.

Edges are directed: a row says ``user_id`` lists ``friend_id``.  A *pair* is the unordered
key ``(user_a, user_b)`` of an edge with the smaller id first; it is *reciprocal* when both
users list each other and they differ.

Scale notes.  Friend lists follow a heavy tail and one hub account can be listed by almost
everyone.  Intersections are therefore never computed by shipping whole friend lists to every
pair (which costs the sum of squared degrees); instead each reciprocal pair sends only the list
of its end with fewer values to the other end, where they are compared, so a hub pair costs the
size of the small end.  Degree-like counts are aggregated with
map-side partial aggregation, so a hot key never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkdex.operators.candidates import best_candidates, block, low
from linkdex.operators.shared_values import shared_values, unpacked
from linkdex.session import stored

A, B = "user_a", "user_b"


def edge_set(log: DataFrame) -> DataFrame:
    """Distinct directed edges of a friendship log; rows with a null friend are dropped.

    Repeats, timestamps and channel do not matter; self-loops are kept.
    """
    return log.where(F.col("friend_id").isNotNull()).select("user_id", "friend_id").distinct()


def out_sizes(values: DataFrame, name: str = "size") -> DataFrame:
    """Number of distinct values per user of a ``(user_id, value)`` table."""
    return values.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))


def linked_pairs(edges: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """One row per unordered pair of an edge: ``user_a, user_b, reciprocal``.

    With ``sizes`` (``user_id, size``) the pair also carries ``size_a`` and ``size_b``, taken
    from the edge rows themselves, so no extra join of the pair table is needed: a reciprocal
    pair has an edge row from each side.
    """
    e = edges if sizes is None else edges.join(sizes, "user_id", "left")
    keyed = e.withColumn(A, F.least("user_id", "friend_id")).withColumn(B, F.greatest("user_id", "friend_id"))
    aggs = [
        F.bool_or(F.col("user_id") == F.col(A)).alias("_from_a"),
        F.bool_or(F.col("user_id") == F.col(B)).alias("_from_b"),
    ]
    if sizes is not None:
        aggs += [
            F.max(F.when(F.col("user_id") == F.col(A), F.col("size"))).alias("size_a"),
            F.max(F.when(F.col("user_id") == F.col(B), F.col("size"))).alias("size_b"),
        ]
    grouped = keyed.groupBy(A, B).agg(*aggs)
    cols = [A, B, (F.col("_from_a") & F.col("_from_b") & (F.col(A) != F.col(B))).alias("reciprocal")]
    if sizes is not None:
        cols += ["size_a", "size_b"]
    return grouped.select(*cols)


def common_neighbor_values(pairs: DataFrame, values: DataFrame, sizes: DataFrame, out: str = "common") -> DataFrame:
    """Per pair, the sorted distinct values both users hold; empty unless the pair is reciprocal.

    ``pairs``, ``values`` and ``sizes`` are as in ``shared_values``; a null counts as one value and
    sorts first.  Every input pair gets a row: pairs join the matches as rows without a value, so
    that both are grouped in one shuffle.
    """
    found = shared_values(pairs, values, sizes).select(A, B, F.struct("block", "low").alias("_found"))
    every = found.unionByName(pairs.select(A, B), allowMissingColumns=True).repartition(A, B)
    common = F.flatten(F.transform(F.collect_list("_found"), lambda s: unpacked(s["block"], s["low"])))
    return every.groupBy(A, B).agg(F.sort_array(common).alias(out))


def mutual_friends(edges: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual``: for every linked pair, the ids both users list.

    Non-reciprocal pairs (one-sided edges and self-loops) get an empty list; self-loops count
    as listed, so ``a`` is mutual to ``(a, b)`` when both list ``a``.
    """
    values = edges.select("user_id", F.col("friend_id").alias("value"))
    sizes = out_sizes(values)
    pairs = linked_pairs(edges, sizes)
    return common_neighbor_values(pairs, values, sizes, "mutual")


def mutual_friend_counts(edges: DataFrame) -> DataFrame:
    """``user_a, user_b, n_mutual``: the size of each pair's mutual list, counted without building it."""
    values = edges.select("user_id", F.col("friend_id").alias("value"))
    sizes = out_sizes(values)
    pairs = linked_pairs(edges, sizes)
    none = pairs.select(A, B, F.lit(0).cast("bigint").alias("n"))
    found = shared_values(pairs, values, sizes).select(A, B, F.size("low").cast("bigint").alias("n"))
    return found.unionByName(none).groupBy(A, B).agg(F.sum("n").alias("n_mutual"))


def canonical_pairs(wanted: DataFrame, first: str = A, second: str = B) -> DataFrame:
    """Requested pairs keyed smaller id first, whatever order they were given in."""
    return wanted.select(
        F.least(first, second).alias(A), F.greatest(first, second).alias(B)
    ).distinct()


def select_pairs(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep the rows of a pair result whose pair was requested (in either id order)."""
    return df.join(canonical_pairs(wanted), [A, B], "left_semi")


def mutual_friends_for_pairs(edges: DataFrame, wanted: DataFrame) -> DataFrame:
    """Mutual friends computed only for the requested pairs that are linked.

    Only edges between requested users are paired, so beyond one count of each user's friends
    the cost follows the request, not the whole graph.
    """
    values = edges.select("user_id", F.col("friend_id").alias("value"))
    keyed = edges.withColumn(A, F.least("user_id", "friend_id")).withColumn(B, F.greatest("user_id", "friend_id"))
    asked = select_pairs(keyed, wanted).select("user_id", "friend_id")
    sizes = out_sizes(values)
    pairs = linked_pairs(asked, sizes)
    return common_neighbor_values(pairs, values, sizes, "mutual")


def latest_listings(log: DataFrame) -> DataFrame:
    """``user_a, user_b``: each user with the friend they listed last; ties go to the smaller id."""
    last = F.min(F.struct((-F.unix_micros("listed_at")).alias("age"), "friend_id"))["friend_id"]
    latest = log.where("friend_id IS NOT NULL").groupBy("user_id").agg(last.alias("friend_id"))
    return canonical_pairs(latest, "user_id", "friend_id")


def pairs_with_user(edges: DataFrame, user_id: int) -> DataFrame:
    """Every linked pair that includes ``user_id``, as ``user_a, user_b``."""
    touching = edges.where((F.col("user_id") == user_id) | (F.col("friend_id") == user_id))
    return canonical_pairs(touching, "user_id", "friend_id")


def friend_counts(log: DataFrame) -> DataFrame:
    """Per id of the log: distinct ids it lists, distinct ids listing it, and ids in both.

    Self-loops are ignored for counting.  Ids whose only rows have a null friend (or only a
    self-loop) get zeros.  Each pair contributes to both ends, and all contributions are
    summed in one partially aggregated ``groupBy``.
    """
    edges = edge_set(log).where(F.col("user_id") != F.col("friend_id"))
    keyed = edges.withColumn(A, F.least("user_id", "friend_id")).withColumn(B, F.greatest("user_id", "friend_id"))
    pairs = keyed.groupBy(A, B).agg(
        F.bool_or(F.col("user_id") == F.col(A)).alias("ab"),
        F.bool_or(F.col("user_id") == F.col(B)).alias("ba"),
    )
    def one(c: str) -> Column:
        return F.col(c).cast("bigint")

    both = (F.col("ab") & F.col("ba")).cast("bigint")
    contrib = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col(A).alias("user_id"), one("ab").alias("f"), one("ba").alias("l"), both.alias("r")),
                F.struct(F.col(B).alias("user_id"), one("ba").alias("f"), one("ab").alias("l"), both.alias("r")),
            )
        ).alias("c")
    ).select("c.*")
    zero = F.lit(0).cast("bigint")
    ids = log.select(
        F.explode(F.array("user_id", "friend_id")).alias("user_id")
    ).where(F.col("user_id").isNotNull())
    ids = ids.select("user_id", zero.alias("f"), zero.alias("l"), zero.alias("r"))
    return contrib.unionByName(ids).groupBy("user_id").agg(
        F.sum("f").alias("n_friends"), F.sum("l").alias("n_listed_by"), F.sum("r").alias("n_reciprocal")
    )


def degree_distribution(counts: DataFrame) -> DataFrame:
    """``n_friends, n_users``: how many users list each number of distinct friends."""
    return counts.groupBy("n_friends").agg(F.count("*").alias("n_users"))


def top_degree_users(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most distinct listed friends, ties to the smaller id.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition; the final ranking runs over those ``k`` rows only.
    """
    top = counts.select("user_id", "n_friends").orderBy(F.desc("n_friends"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("n_friends"), F.asc("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "n_friends")


def undirected_friendships(edges: DataFrame) -> DataFrame:
    """Reciprocal pairs as undirected friendships, ``user_a < user_b``."""
    return linked_pairs(edges).where("reciprocal").select(A, B)


def both_directions(pairs: DataFrame) -> DataFrame:
    """An undirected pair table as directed ``user_id, friend_id`` rows in both directions."""
    return pairs.select(F.col(A).alias("user_id"), F.col(B).alias("friend_id")).unionByName(
        pairs.select(F.col(B).alias("user_id"), F.col(A).alias("friend_id"))
    )


def triangle_count(edges: DataFrame) -> DataFrame:
    """Number of sets of three users who are pairwise reciprocal friends.

    Each friendship points from the user with fewer friends to the one with more (ties by id), so
    a triangle is found once, from its first user, and no user points to many others, hubs included.
    """
    friendships = undirected_friendships(edges)
    degrees = out_sizes(both_directions(friendships))
    low = degrees.select(F.col("user_id").alias(A), F.struct("size", "user_id").alias("_a"))
    high = degrees.select(F.col("user_id").alias(B), F.struct("size", "user_id").alias("_b"))
    ranked = friendships.join(low, A).join(high, B)
    arrows = ranked.select(F.least("_a", "_b")["user_id"].alias("x"), F.greatest("_a", "_b")["user_id"].alias("y"))
    paths = arrows.join(arrows.toDF("y", "z"), "y")
    closed = paths.join(arrows.toDF("x", "z"), ["x", "z"], "left_semi")
    return closed.agg(F.count("*").alias("n_triangles"))


def one_sided_edges(log: DataFrame) -> DataFrame:
    """Edges listed by one side only, with the first time they were listed."""
    listed = (
        log.where(F.col("friend_id").isNotNull() & (F.col("user_id") != F.col("friend_id")))
        .groupBy("user_id", "friend_id")
        .agg(F.min("listed_at").alias("first_listed_at"))
    )
    reverse = listed.select(F.col("friend_id").alias("_u"), F.col("user_id").alias("_f"))
    return listed.join(
        reverse, (F.col("user_id") == F.col("_u")) & (F.col("friend_id") == F.col("_f")), "left_anti"
    )


def reciprocity_by_channel(log: DataFrame) -> DataFrame:
    """Per channel (null is its own group): distinct edges listed there, and how many of
    them the other user lists back under any channel."""
    tagged = (
        log.where(F.col("friend_id").isNotNull() & (F.col("user_id") != F.col("friend_id")))
        .select("channel", "user_id", "friend_id")
        .distinct()
    )
    reverse = edge_set(log).select(F.col("friend_id").alias("_u"), F.col("user_id").alias("_f"), F.lit(1).alias("_back"))
    flagged = tagged.join(
        reverse, (F.col("user_id") == F.col("_u")) & (F.col("friend_id") == F.col("_f")), "left"
    )
    return flagged.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count("_back").alias("n_reciprocated"),
    ).select(
        "channel", "n_edges", "n_reciprocated", (F.col("n_reciprocated") / F.col("n_edges")).cast("double").alias("share")
    )


def friend_recommendations(edges: DataFrame, max_connector: int = 1000, k: int = 10) -> DataFrame:
    """For each user, the ``k`` unlinked users sharing the most friends with them.

    Friendships are reciprocal pairs.  A connector with more than ``max_connector``
    friendships is ignored, which bounds the candidate pairs any one connector contributes
    to ``max_connector``².  Each connector sends its whole friend list to each friend, where the
    lists are counted.  Only users with more than ``max_connector`` friendships, who are few but
    get very many lists, have their candidates counted one row each, spread over all tasks.
    """
    pairs = stored(linked_pairs(edges), "linked-pairs")
    directed = both_directions(pairs.where("reciprocal"))
    busy = F.broadcast(stored(out_sizes(directed).where(F.col("size") > max_connector).select("user_id"), "busy-users"))
    lists = directed.join(busy, "user_id", "left_anti").groupBy("user_id").agg(F.collect_list("friend_id").alias("friends"))
    lists = stored(lists.select("friends"), "connector-lists")

    blocks = F.array_distinct(F.transform("friends", block))
    halves = F.transform(blocks, lambda b: F.struct(b.alias("block"), F.transform(F.filter("friends", lambda f: block(f) == b), low).alias("low")))
    sent = lists.select("friends", halves.alias("halves")).select(F.explode("friends").alias("user_id"), "halves").join(busy, "user_id", "left_anti")
    linked = both_directions(pairs).join(busy, "user_id", "left_anti").groupBy("user_id", block(F.col("friend_id")).alias("block"))
    linked = linked.agg(F.collect_list(low(F.col("friend_id"))).alias("low")).withColumn("linked", F.lit(True))
    ranked = best_candidates(sent.select("user_id", F.inline("halves")).withColumn("linked", F.lit(False)).unionByName(linked), k)

    met = lists.select(F.explode("friends").alias("user_id"), "friends").join(busy, "user_id", "left_semi")
    counted = met.select("user_id", F.explode("friends").alias("candidate_id")).groupBy("user_id", "candidate_id").agg(F.count("*").alias("n_common"))
    known = both_directions(pairs).join(busy, "user_id", "left_semi").withColumnRenamed("friend_id", "candidate_id")
    unlinked = counted.where("user_id <> candidate_id").join(known, ["user_id", "candidate_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.desc("n_common"), F.asc("candidate_id"))
    of_busy = unlinked.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.unionByName(of_busy)


def recommendation_hits(recommended: DataFrame, edges: DataFrame) -> DataFrame:
    """By rank, how many of the ``recommended`` people are linked to the user in ``edges``, in either direction."""
    pairs = recommended.select("rank", F.least("user_id", "candidate_id").alias(A), F.greatest("user_id", "candidate_id").alias(B))
    linked = linked_pairs(edges).select(A, B, F.lit(1).alias("_hit"))
    counts = pairs.join(linked, [A, B], "left").groupBy("rank").agg(F.count(F.lit(1)).alias("n_recommended"), F.count("_hit").alias("n_hits"))
    return counts.withColumn("hit_rate", F.col("n_hits") / F.col("n_recommended"))


def merged_lists(log_edges: DataFrame, export_edges: DataFrame, per_line: int = 5000) -> DataFrame:
    """``user_id, line_part, line, n_log_only, n_export_only``: the friend lists of two edge sets as one export.

    A line is ``user<TAB>f1,f2`` with at most ``per_line`` friends in ascending order; longer lists
    go on in further lines.  The counts say how many of a line's friends only one side has.
    """
    sides = log_edges.withColumn("side", F.lit(1)).unionByName(export_edges.withColumn("side", F.lit(2)))
    listings = sides.groupBy("user_id", "friend_id").agg(F.sum("side").alias("side"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("friend_id"))
    parted = listings.withColumn("line_part", F.floor((place - 1) / per_line) + 1)
    friends = F.array_join(F.sort_array(F.collect_list("friend_id")).cast("array<string>"), ",")
    return parted.groupBy("user_id", "line_part").agg(
        friends.alias("_friends"), F.count_if(F.col("side") == 1).alias("n_log_only"), F.count_if(F.col("side") == 2).alias("n_export_only")
    ).select("user_id", "line_part", F.concat_ws("\t", F.col("user_id").cast("string"), "_friends").alias("line"), "n_log_only", "n_export_only")
