"""Reports joining the friendship log to profile birth dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from linkdex.operators import graph as g
from linkdex.operators import profiles as p
from linkdex.sources.tables import read_edge_log, read_line_table
from linkdex.sources.text import parse_profiles

AS_OF = dt.date(2026, 7, 1)
CUTOFF_YEAR = 1995


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_profiles(read_line_table(spark, data_dir, "profile_lines"))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.edge_set(read_edge_log(spark, data_dir))


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per profiled id with its birth date; the last line for an id wins."""
    return _profiles(spark, data_dir)


def profile_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed years of age of every profiled user on the report date."""
    return p.profile_ages(_profiles(spark, data_dir), AS_OF)


def friend_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each friend edge with the friend's birth date (null when unknown)."""
    return p.friend_birthdays(_edges(spark, data_dir), _profiles(spark, data_dir))


def _ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.profile_ages(_profiles(spark, data_dir), AS_OF)


def friend_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each friend edge with the friend's age, skipping friends without a usable date."""
    return p.friend_ages(_edges(spark, data_dir), _ages(spark, data_dir), "skip")


def min_friend_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each user's youngest friend."""
    return p.min_friend_age(_edges(spark, data_dir), _ages(spark, data_dir), "skip")


def youngest_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youngest friend age per user and every friend of that age."""
    return p.youngest_friends(_edges(spark, data_dir), _ages(spark, data_dir))


def min_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users per youngest-friend age."""
    return p.min_age_histogram(min_friend_age(spark, data_dir))


def missing_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed friends without a usable birth date, with their number of listers."""
    return p.missing_profiles(_edges(spark, data_dir), _profiles(spark, data_dir))


def mutual_friend_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared friend birth dates per linked pair, and how many fall after 1995."""
    return p.mutual_friend_birthdays(_edges(spark, data_dir), _profiles(spark, data_dir), CUTOFF_YEAR)


def impute_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted birth year for ids without a usable birth date, from their friends."""
    return p.impute_birth_year(_edges(spark, data_dir), _profiles(spark, data_dir))


#: The first day that reminders are for, and the number of days.
REMINDERS_FROM, REMINDER_DAYS = dt.date(2027, 2, 26), 7


def birthday_reminders(spark: SparkSession, data_dir: str, start: dt.date = REMINDERS_FROM, days: int = REMINDER_DAYS) -> DataFrame:
    """Each user's friends who have a birthday in the coming days, and the age they reach."""
    edges = read_edge_log(spark, data_dir).select("user_id", "friend_id")
    return p.birthday_reminders(edges, _profiles(spark, data_dir), start, days)


# Plain-SQL statements over the raw ``friend_edges`` and ``profile_lines`` tables.

PROFILES_SQL = """
WITH f AS (SELECT src, line_no, string_split(line, ',') AS fields FROM profile_lines),
d AS (SELECT src, line_no, CAST(fields[1] AS BIGINT) AS user_id,
             CASE WHEN regexp_full_match(fields[10], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN CAST(try_strptime(fields[10], '%m/%d/%Y') AS DATE) END AS dob
      FROM f)
SELECT user_id, dob FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src DESC, line_no DESC) AS rn FROM d)
WHERE rn = 1
"""

READ_PROFILES_SQL = PROFILES_SQL

_AGE = "CAST(trunc((20260701 - (year(dob) * 10000 + month(dob) * 100 + day(dob))) / 10000) AS BIGINT)"

PROFILE_AGES_SQL = f"SELECT user_id, dob, {_AGE} AS age FROM ({PROFILES_SQL})"

_EDGES = "(SELECT DISTINCT user_id, friend_id FROM friend_edges WHERE friend_id IS NOT NULL)"

FRIEND_BIRTHDAYS_SQL = f"""
SELECT e.user_id, e.friend_id, p.dob FROM {_EDGES} e LEFT JOIN ({PROFILES_SQL}) p ON p.user_id = e.friend_id
"""

FRIEND_AGES_SQL = f"""
SELECT e.user_id, e.friend_id, a.age FROM {_EDGES} e JOIN ({PROFILE_AGES_SQL}) a ON a.user_id = e.friend_id
WHERE a.age IS NOT NULL
"""

MIN_FRIEND_AGE_SQL = f"SELECT user_id, min(age) AS min_age FROM ({FRIEND_AGES_SQL}) GROUP BY user_id"

MIN_AGE_HISTOGRAM_SQL = f"SELECT min_age, count(*)::BIGINT AS n_users FROM ({MIN_FRIEND_AGE_SQL}) GROUP BY min_age"

YOUNGEST_FRIENDS_SQL = f"""
WITH fa AS ({FRIEND_AGES_SQL}), m AS (SELECT user_id, min(age) AS min_age FROM fa GROUP BY user_id)
SELECT m.user_id, m.min_age, list_sort(list(DISTINCT fa.friend_id)) AS friend_ids
FROM m JOIN fa ON fa.user_id = m.user_id AND fa.age = m.min_age GROUP BY m.user_id, m.min_age
"""

MISSING_PROFILES_SQL = f"""
WITH l AS (SELECT friend_id, count(*)::BIGINT AS n_listers FROM {_EDGES} GROUP BY friend_id)
SELECT l.friend_id, p.user_id IS NOT NULL AS has_profile, l.n_listers
FROM l LEFT JOIN ({PROFILES_SQL}) p ON p.user_id = l.friend_id WHERE p.dob IS NULL
"""

MUTUAL_FRIEND_BIRTHDAYS_SQL = f"""
WITH e AS {_EDGES},
p AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         count(*) = 2 AND least(user_id, friend_id) <> greatest(user_id, friend_id) AS reciprocal
  FROM e GROUP BY 1, 2),
d AS (SELECT DISTINCT e.user_id, pr.dob FROM e LEFT JOIN ({PROFILES_SQL}) pr ON pr.user_id = e.friend_id),
m AS (
  SELECT DISTINCT p.user_a, p.user_b, da.dob
  FROM p JOIN d da ON da.user_id = p.user_a
         JOIN d db ON db.user_id = p.user_b AND da.dob IS NOT DISTINCT FROM db.dob
  WHERE p.reciprocal),
g AS (SELECT user_a, user_b, list_sort(list(dob), 'ASC', 'NULLS FIRST') AS dobs FROM m GROUP BY 1, 2)
SELECT p.user_a, p.user_b, coalesce(g.dobs, []::DATE[]) AS dobs,
       CAST(coalesce(len(list_filter(g.dobs, lambda x: x IS NOT NULL AND year(x) > 1995)), 0) AS BIGINT) AS n_born_after
FROM p LEFT JOIN g ON p.user_a = g.user_a AND p.user_b = g.user_b
"""

BIRTHDAY_REMINDERS_SQL = f"""
WITH days AS (SELECT CAST(unnest(range(DATE '2027-02-26', DATE '2027-03-05', INTERVAL 1 DAY)) AS DATE) AS birthday),
due AS (SELECT user_id, birthday, CAST(year(birthday) - year(dob) AS BIGINT) AS turns FROM ({PROFILES_SQL}) JOIN days
        ON dob < DATE '2027-02-26' AND (strftime(birthday, '%m%d') = strftime(dob, '%m%d')
           OR strftime(dob, '%m%d') = '0229' AND strftime(birthday, '%m%d') = '0301'))
SELECT e.user_id, e.friend_id, birthday, turns FROM {_EDGES} e JOIN due ON due.user_id = e.friend_id WHERE e.user_id <> e.friend_id
"""
