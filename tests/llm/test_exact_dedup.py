import hashlib
import re
from collections import defaultdict

from linkdex.llm.exact_dedup import exact_copies


def brute_force(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(i)
    return sorted((i, min(ids), len(ids), i == min(ids), digest) for digest, ids in groups.items() for i in ids)


def result(docs):
    return sorted(tuple(r) for r in exact_copies(docs).collect())


def test_odd_rows(documents):
    rows = [None, "", "a  b", "a\tb", "a b ", " a b", "é", "é", "x" * 100_000, "x" * 100_000, " ", " "]
    assert result(documents(rows)) == brute_force(enumerate(rows))


def test_clashing_columns_and_empty_table(documents):
    docs = documents(["a", "a", "b"]).selectExpr("*", "1 AS word", "2 AS digest", "3 AS place")
    assert result(docs) == brute_force(enumerate(["a", "a", "b"]))
    assert result(documents([])) == []


def test_a_row_without_id_yields_to_one_with_an_id(documents):
    found = {r.doc_id: r.kept for r in exact_copies(documents([(None, "a", "s"), (5, "a", "s")])).collect()}
    assert found == {None: False, 5: True}


def test_sample_equals_brute_force(sample):
    assert result(sample) == brute_force([(r.doc_id, r.text) for r in sample.collect()])


def test_sample_equals_sql(sample):
    import duckdb

    from linkdex.llm.exact_dedup import EXACT_COPIES_SQL

    con = duckdb.connect()
    con.register("documents", sample.toArrow())
    assert result(sample) == sorted(con.sql(EXACT_COPIES_SQL).fetchall())
