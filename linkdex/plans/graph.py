"""Reports over the friendship log: edges, pairs, mutual friends, degrees, circles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkdex.operators import graph as g
from linkdex.operators.bursts import listing_bursts as _bursts
from linkdex.operators.communities import friend_communities as _communities
from linkdex.operators.components import connected_components as _components
from linkdex.operators.cores import friend_cores as _cores
from linkdex.operators.influence import user_influence as _influence
from linkdex.sources.tables import read_edge_log

HUB_ACCOUNT = 5000000007


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.edge_set(read_edge_log(spark, data_dir))


def friend_edge_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed edges of the friendship log."""
    return _edges(spark, data_dir)


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unordered key per listed friendship, and whether both users list each other."""
    return g.linked_pairs(_edges(spark, data_dir))


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every linked pair, the friends both users list."""
    return g.mutual_friends(_edges(spark, data_dir))


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every linked pair, how many friends the two users share."""
    return g.mutual_friend_counts(_edges(spark, data_dir))


def hub_mutual_friends(spark: SparkSession, data_dir: str, hub: int = HUB_ACCOUNT) -> DataFrame:
    """Mutual friends of every linked pair that includes the hub account only."""
    edges = _edges(spark, data_dir)
    return g.mutual_friends_for_pairs(edges, g.pairs_with_user(edges, hub))


def requested_pairs_mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual friends of each user and the friend they listed last."""
    log = read_edge_log(spark, data_dir)
    return g.mutual_friends_for_pairs(g.edge_set(log), g.latest_listings(log))


def friend_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users list each number of distinct friends."""
    return g.degree_distribution(g.friend_counts(read_edge_log(spark, data_dir)))


def friend_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly knit a circle each user belongs to: real circles against many loose contacts."""
    return _cores(read_edge_log(spark, data_dir))


def listing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 hours in which each user listed the most new friends."""
    return _bursts(read_edge_log(spark, data_dir))


def friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: distinct friends listed, distinct listers, and ids in both sets."""
    return g.friend_counts(read_edge_log(spark, data_dir))


def top_degree_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users listing the most distinct friends."""
    return g.top_degree_users(g.friend_counts(read_edge_log(spark, data_dir)), 20)


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of triangles of reciprocal friendships."""
    return g.triangle_count(_edges(spark, data_dir))


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten unlinked people per user, ranked by shared friends (hub connectors ignored)."""
    return g.friend_recommendations(_edges(spark, data_dir), max_connector=1000, k=10)


def recommendation_backtest(spark: SparkSession, data_dir: str, cutoff: str = "2026-05-01 00:00:00Z") -> DataFrame:
    """How many recommendations from the rows known at ``cutoff`` became friendships later, by rank."""
    log = read_edge_log(spark, data_dir)
    known = g.edge_set(log.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp")))
    return g.recommendation_hits(g.friend_recommendations(known, max_connector=1000, k=10), g.edge_set(log))


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each user is listed by users who are themselves much listed."""
    return _influence(read_edge_log(spark, data_dir))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in groups with many friendships inside and few between them."""
    return _communities(read_edge_log(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friendship circles: the smallest id of each id's connected component."""
    return _components(read_edge_log(spark, data_dir))


def one_sided_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friendships listed by one side only, with their first listing time."""
    return g.one_sided_edges(read_edge_log(spark, data_dir))


def reciprocity_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, listed edges and how many are listed back."""
    return g.reciprocity_by_channel(read_edge_log(spark, data_dir))


# Plain-SQL statements of the same results, over the raw ``friend_edges`` table.

FRIEND_EDGE_SET_SQL = """
SELECT DISTINCT user_id, friend_id FROM friend_edges WHERE friend_id IS NOT NULL
"""

FRIEND_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT user_id, friend_id FROM friend_edges WHERE friend_id IS NOT NULL)
SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
       count(*) = 2 AND least(user_id, friend_id) <> greatest(user_id, friend_id) AS reciprocal
FROM e GROUP BY 1, 2
"""

MUTUAL_FRIENDS_SQL = """
WITH e AS (SELECT DISTINCT user_id, friend_id FROM friend_edges WHERE friend_id IS NOT NULL),
p AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         count(*) = 2 AND least(user_id, friend_id) <> greatest(user_id, friend_id) AS reciprocal
  FROM e GROUP BY 1, 2),
m AS (
  SELECT p.user_a, p.user_b, ea.friend_id AS f
  FROM p JOIN e ea ON ea.user_id = p.user_a
         JOIN e eb ON eb.user_id = p.user_b AND eb.friend_id = ea.friend_id
  WHERE p.reciprocal)
SELECT p.user_a, p.user_b,
       coalesce(list_sort(list(m.f) FILTER (WHERE m.f IS NOT NULL)), []::BIGINT[]) AS mutual
FROM p LEFT JOIN m ON p.user_a = m.user_a AND p.user_b = m.user_b
GROUP BY p.user_a, p.user_b
"""

MUTUAL_FRIEND_COUNTS_SQL = f"""
SELECT user_a, user_b, CAST(len(mutual) AS BIGINT) AS n_mutual FROM ({MUTUAL_FRIENDS_SQL})
"""

HUB_MUTUAL_FRIENDS_SQL = f"""
SELECT * FROM ({MUTUAL_FRIENDS_SQL}) WHERE user_a = {HUB_ACCOUNT} OR user_b = {HUB_ACCOUNT}
"""

FRIEND_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT user_id, friend_id FROM friend_edges
           WHERE friend_id IS NOT NULL AND friend_id <> user_id),
ids AS (SELECT user_id AS id FROM friend_edges UNION SELECT friend_id FROM friend_edges WHERE friend_id IS NOT NULL),
o AS (SELECT user_id AS id, count(*) AS n FROM e GROUP BY 1),
i AS (SELECT friend_id AS id, count(*) AS n FROM e GROUP BY 1),
r AS (SELECT a.user_id AS id, count(*) AS n FROM e a JOIN e b ON a.user_id = b.friend_id AND a.friend_id = b.user_id GROUP BY 1)
SELECT ids.id AS user_id, coalesce(o.n, 0)::BIGINT AS n_friends, coalesce(i.n, 0)::BIGINT AS n_listed_by,
       coalesce(r.n, 0)::BIGINT AS n_reciprocal
FROM ids LEFT JOIN o USING (id) LEFT JOIN i USING (id) LEFT JOIN r USING (id)
"""

FRIEND_DEGREE_DISTRIBUTION_SQL = f"""
SELECT n_friends, count(*) AS n_users FROM ({FRIEND_COUNTS_SQL}) GROUP BY n_friends
"""

REQUESTED_PAIRS_MUTUAL_FRIENDS_SQL = f"""
SELECT m.* FROM ({MUTUAL_FRIENDS_SQL}) m SEMI JOIN (
  SELECT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b
  FROM friend_edges WHERE friend_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY listed_at DESC, friend_id) = 1
) r ON m.user_a = r.a AND m.user_b = r.b
"""

TOP_DEGREE_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_friends DESC, user_id) AS INTEGER) AS rank, user_id, n_friends
FROM ({FRIEND_COUNTS_SQL}) ORDER BY n_friends DESC, user_id LIMIT 20
"""

TRIANGLE_COUNT_SQL = """
WITH e AS (SELECT DISTINCT user_id, friend_id FROM friend_edges WHERE friend_id IS NOT NULL AND friend_id <> user_id),
u AS (SELECT a.user_id AS x, a.friend_id AS y FROM e a JOIN e b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
      WHERE a.user_id < a.friend_id)
SELECT CAST(count(*) AS BIGINT) AS n_triangles
FROM u p JOIN u q ON p.y = q.x JOIN u r ON r.x = p.x AND r.y = q.y
"""

ONE_SIDED_EDGES_SQL = """
WITH l AS (SELECT user_id, friend_id, min(listed_at) AS first_listed_at FROM friend_edges
           WHERE friend_id IS NOT NULL AND friend_id <> user_id GROUP BY 1, 2)
SELECT l.* FROM l WHERE NOT EXISTS (SELECT 1 FROM l r WHERE r.user_id = l.friend_id AND r.friend_id = l.user_id)
"""

RECIPROCITY_BY_CHANNEL_SQL = """
WITH t AS (SELECT DISTINCT channel, user_id, friend_id FROM friend_edges
           WHERE friend_id IS NOT NULL AND friend_id <> user_id),
e AS (SELECT DISTINCT user_id, friend_id FROM friend_edges WHERE friend_id IS NOT NULL)
SELECT t.channel, count(*)::BIGINT AS n_edges, count(e.user_id)::BIGINT AS n_reciprocated,
       count(e.user_id) / count(*) AS share
FROM t LEFT JOIN e ON e.user_id = t.friend_id AND e.friend_id = t.user_id
GROUP BY t.channel
"""

FRIEND_RECOMMENDATIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, friend_id FROM friend_edges WHERE friend_id IS NOT NULL),
f AS (SELECT a.user_id AS u, a.friend_id AS v FROM e a JOIN e b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
      WHERE a.user_id <> a.friend_id),
deg AS (SELECT u, count(*) AS d FROM f GROUP BY u),
c AS (SELECT x.v AS user_id, y.v AS candidate_id, count(*) AS n_common
      FROM f x JOIN f y ON x.u = y.u JOIN deg ON deg.u = x.u
      WHERE deg.d <= 1000 AND x.v <> y.v GROUP BY 1, 2),
ok AS (SELECT * FROM c WHERE NOT EXISTS (
         SELECT 1 FROM e WHERE (e.user_id = c.user_id AND e.friend_id = c.candidate_id)
                            OR (e.user_id = c.candidate_id AND e.friend_id = c.user_id))),
r AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, candidate_id) AS INTEGER) AS rank,
             candidate_id, n_common::BIGINT AS n_common FROM ok)
SELECT * FROM r WHERE rank <= 10
"""

#: Recommendations from the rows that had arrived before 1 May 2026 UTC, held against the whole log.
RECOMMENDATION_BACKTEST_SQL = f"""
WITH known AS (SELECT * FROM friend_edges WHERE epoch_us(ingested_at) < 1777593600000000),
rec AS ({FRIEND_RECOMMENDATIONS_SQL.replace("friend_edges", "known")}),
hit AS (SELECT rank, EXISTS (SELECT 1 FROM friend_edges x WHERE (x.user_id = rec.user_id AND x.friend_id = rec.candidate_id)
                             OR (x.user_id = rec.candidate_id AND x.friend_id = rec.user_id)) AS h FROM rec)
SELECT rank, count(*)::BIGINT AS n_recommended, count(*) FILTER (WHERE h)::BIGINT AS n_hits, count(*) FILTER (WHERE h) / count(*) AS hit_rate
FROM hit GROUP BY rank
"""

CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE l(user_id, friend_id) AS (
  SELECT user_id, friend_id FROM friend_edges WHERE friend_id IS NOT NULL
  UNION SELECT friend_id, user_id FROM friend_edges WHERE friend_id IS NOT NULL),
ids AS (SELECT user_id AS id FROM friend_edges UNION SELECT friend_id FROM friend_edges WHERE friend_id IS NOT NULL),
walk(id, reach) USING KEY (id) AS (
  SELECT id, id FROM ids
  UNION
  SELECT l.friend_id, min(w.reach) FROM walk w JOIN l ON l.user_id = w.id
  GROUP BY l.friend_id HAVING min(w.reach) < coalesce((SELECT reach FROM recurring.walk r WHERE r.id = l.friend_id), 9223372036854775807))
SELECT id AS user_id, reach AS component_id FROM walk
"""

LISTING_BURSTS_SQL = """
WITH e AS (SELECT user_id, friend_id, min(listed_at) AS t FROM friend_edges WHERE friend_id <> user_id GROUP BY 1, 2),
c AS (SELECT user_id, t, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(t)
             RANGE BETWEEN CURRENT ROW AND 86399999999 FOLLOWING) AS n FROM e)
SELECT user_id, t AS burst_start, n AS n_new FROM c
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, t) = 1
"""
