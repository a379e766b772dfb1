"""Reports over comma-separated text: tokens, indexes, frequencies and saved indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkdex.operators import text as t
from linkdex.sources.tables import read_line_table
from linkdex.sources.text import parse_index


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, data_dir, "corpus_lines")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus token occurrence with its file, line and position."""
    return t.tokenize_lines(_corpus(spark, data_dir))


def inverted_index_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus inverted index with posting lists in numeric order."""
    return t.inverted_index(_corpus(spark, data_dir), order="numeric")


def read_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A saved inverted index as token and posting-list rows, one per line."""
    return parse_index(read_line_table(spark, data_dir, "index_lines"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences recorded on each line of a saved index."""
    return t.token_counts(read_index(spark, data_dir))


def token_line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus token: distinct lines holding it and total occurrences."""
    return t.token_line_frequency(t.tokenize_lines(_corpus(spark, data_dir)))


def repeated_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus line texts occurring more than once, with their first copy."""
    return t.repeated_lines(_corpus(spark, data_dir))


def token_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus tokens that differ only by case, outer spaces or Unicode composition."""
    return t.token_variant_groups(t.tokenize_lines(_corpus(spark, data_dir)))


def profile_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile file indexed as comma-separated text: most frequent tokens, all ties."""
    return t.top_tokens(read_line_table(spark, data_dir, "profile_lines"))


#: A batch of searches: each finds the lines that hold all of its tokens.
SEARCHES = {1: ["US", "FURNITURE"], 2: ["US", "caf\u00e9"], 3: ["US", ""], 4: ["MACHINERY"]}


def corpus_search(spark: SparkSession, data_dir: str, searches: dict[int, list[str]] = SEARCHES) -> DataFrame:
    """The corpus lines that answer each search, with the occurrences of its tokens."""
    rows = [(i, token) for i, tokens in searches.items() for token in tokens]
    return t.search_lines(_corpus(spark, data_dir), spark.createDataFrame(rows, "search_id int, token string"))


def frequent_token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token pairs on at least one in 1,000 corpus lines, and how much that exceeds chance."""
    return t.frequent_token_pairs(_corpus(spark, data_dir))


# Plain-SQL statements over the raw line tables.  ``_TOKENS`` applies the line-split rule.

_TOKEN_LISTS = """
SELECT src, line_no,
       CASE WHEN line = '' THEN ['']
            WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS toks
FROM {table}
"""


def _tokens_sql(table: str) -> str:
    lists = _TOKEN_LISTS.format(table=table)
    return f"""
SELECT src, line_no, CAST(unnest(range(1, len(toks) + 1)) AS BIGINT) AS pos, unnest(toks) AS token
FROM ({lists})
"""


TOKENIZE_LINES_SQL = _tokens_sql("corpus_lines")

INVERTED_INDEX_NUMERIC_SQL = f"""
SELECT token, list_sort(list(line_no)) AS postings FROM ({TOKENIZE_LINES_SQL}) GROUP BY token
"""

READ_INDEX_SQL = """
SELECT src, line_no, regexp_extract(line, '^(.*)\t([^\t]*)$', 1) AS token,
       CASE WHEN regexp_extract(line, '^(.*)\t([^\t]*)$', 2) = '[]' THEN []::BIGINT[]
            ELSE list_transform(string_split(regexp_extract(regexp_extract(line, '^(.*)\t([^\t]*)$', 2), '^\\[(.*)\\]$', 1), ', '),
                                lambda x: CAST(x AS BIGINT)) END AS postings
FROM index_lines WHERE contains(line, '\t')
"""

TOKEN_COUNTS_SQL = f"SELECT src, line_no, token, CAST(len(postings) AS BIGINT) AS n FROM ({READ_INDEX_SQL})"

TOKEN_LINE_FREQUENCY_SQL = f"""
SELECT token, count(DISTINCT (src, line_no))::BIGINT AS n_lines, count(*)::BIGINT AS n_occurrences
FROM ({TOKENIZE_LINES_SQL}) GROUP BY token
"""

REPEATED_CORPUS_LINES_SQL = """
SELECT line, count(*)::BIGINT AS n_copies, min(struct_pack(s := src, l := line_no)).s AS first_src, min(struct_pack(s := src, l := line_no)).l AS first_line_no
FROM corpus_lines WHERE line <> '' GROUP BY line HAVING count(*) >= 2
"""

TOKEN_VARIANT_GROUPS_SQL = f"""
WITH c AS (SELECT token, count(*)::BIGINT AS n FROM ({TOKENIZE_LINES_SQL}) GROUP BY token),
f AS (SELECT token, lower(trim(nfc_normalize(token), ' ')) AS folded, n FROM c)
SELECT token, folded, n AS n_occurrences FROM f
WHERE folded IN (SELECT folded FROM f GROUP BY folded HAVING count(*) >= 2)
"""


def _top_sql(table: str) -> str:
    return f"""
WITH c AS (SELECT token, count(*) AS n FROM ({_tokens_sql(table)}) GROUP BY token)
SELECT coalesce(list_sort(list(token) FILTER (WHERE n = (SELECT max(n) FROM c))), []::VARCHAR[]) AS tokens,
       coalesce(max(n), 0)::BIGINT AS max_count FROM c
"""


PROFILE_TOP_TOKENS_SQL = _top_sql("profile_lines")
CORPUS_TOP_TOKENS_SQL = _top_sql("corpus_lines")

CORPUS_TOP_TOKENS_JOB_SQL = f"""
SELECT tokens, max_count,
       '[' || coalesce(array_to_string(tokens, ', '), '') || ']' || chr(9) || CAST(max_count AS VARCHAR) AS line
FROM ({CORPUS_TOP_TOKENS_SQL})
"""

STREAM_INVERTED_INDEX_SQL = f"""
SELECT token, list_transform(list_sort(list(CAST(line_no AS VARCHAR))), lambda x: CAST(x AS BIGINT)) AS postings
FROM ({TOKENIZE_LINES_SQL}) GROUP BY token
"""

FREQUENT_TOKEN_PAIRS_SQL = f"""
WITH d AS (SELECT DISTINCT src, line_no, token FROM ({TOKENIZE_LINES_SQL})),
c AS (SELECT token, count(*) AS n FROM d GROUP BY token),
n AS (SELECT count(*) AS n_all FROM corpus_lines),
p AS (SELECT a.token AS token_a, b.token AS token_b, count(*)::BIGINT AS n_lines
      FROM (d JOIN c USING (token) JOIN n ON n >= n_all / 1000) a
      JOIN (d JOIN c USING (token) JOIN n ON n >= n_all / 1000) b ON a.src = b.src AND a.line_no = b.line_no AND a.token < b.token
      GROUP BY 1, 2)
SELECT token_a, token_b, n_lines, n_lines * n_all::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM p JOIN n ON n_lines >= n_all / 1000 JOIN c a ON a.token = token_a JOIN c b ON b.token = token_b
"""

_SEARCHES = ", ".join(f"({i}, '{token}')" for i, tokens in SEARCHES.items() for token in tokens)

CORPUS_SEARCH_SQL = f"""
WITH s(search_id, token) AS (VALUES {_SEARCHES})
SELECT search_id, src, line_no, count(*)::BIGINT AS n_hits FROM s JOIN ({TOKENIZE_LINES_SQL}) t USING (token)
GROUP BY search_id, src, line_no
HAVING count(DISTINCT token) = (SELECT count(*) FROM s other WHERE other.search_id = s.search_id)
"""

INDEX_MERGE_SQL = f"""
WITH e AS (SELECT token, unnest(postings) AS n FROM ({READ_INDEX_SQL}) UNION ALL SELECT token, line_no FROM ({TOKENIZE_LINES_SQL})),
t AS (SELECT token FROM ({READ_INDEX_SQL}) UNION SELECT token FROM e),
p AS (SELECT t.token, coalesce(list_transform(list_sort(list(CAST(n AS VARCHAR)) FILTER (WHERE n IS NOT NULL)), lambda x: CAST(x AS BIGINT)), []::BIGINT[]) AS postings
      FROM t LEFT JOIN e USING (token) GROUP BY t.token)
SELECT token, postings, token || chr(9) || '[' || coalesce(array_to_string(postings, ', '), '') || ']' AS line FROM p
"""
