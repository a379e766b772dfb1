from linkdex.operators import text as t
from linkdex.sources.text import parse_index
from tests.conftest import line_table

CORPUS = ["a,b,a", "b,,c,,", ",,,", "", ",", ",", ",", ",", ",", "b, a,A", "a"]


def test_inverted_index_text_order(spark):
    got = {r.token: r.postings for r in t.inverted_index(line_table(spark, CORPUS)).collect()}
    assert got == {"": [2, 4], " a": [10], "A": [10], "a": [1, 1, 11], "b": [1, 10, 2], "c": [2]}


def test_inverted_index_numeric_order(spark):
    got = {r.token: r.postings for r in t.inverted_index(line_table(spark, CORPUS), order="numeric").collect()}
    assert got["b"] == [1, 2, 10]


def test_top_tokens_keep_ties(spark):
    row = t.top_tokens(line_table(spark, CORPUS)).first()
    assert (row.tokens, row.max_count) == (["a", "b"], 3)


def test_empty_inputs_give_empty_top(spark):
    empty = line_table(spark, []).limit(0)
    row = t.top_tokens(empty).first()
    assert (row.tokens, row.max_count) == ([], 0)
    row = t.argmax_with_ties(t.token_counts(parse_index(empty)), "token", "n").first()
    assert (row.tokens, row.max_count) == ([], 0)


def test_saved_index_lines(spark):
    lines = ["a\t[1, 10, 2]", "\t[]", "x\ty\t[3]", "no tab here", " B\t[5, 5]", "a\t[7]"]
    idx = parse_index(line_table(spark, lines))
    got = [(r.token, r.postings) for r in idx.orderBy("line_no").collect()]
    assert got == [("a", [1, 10, 2]), ("", []), ("x\ty", [3]), (" B", [5, 5]), ("a", [7])]
    top = t.argmax_with_ties(t.token_counts(idx), "token", "n").first()
    assert (top.tokens, top.max_count) == (["a"], 3)


def test_tokens_positions_and_law(spark):
    lines = line_table(spark, CORPUS)
    toks = t.tokenize_lines(lines)
    got = [(r.line_no, r.pos, r.token) for r in toks.where("line_no = 2").orderBy("pos").collect()]
    assert got == [(2, 1, "b"), (2, 2, ""), (2, 3, "c")]
    index_total = sum(len(r.postings) for r in t.inverted_index(lines).collect())
    assert toks.count() == index_total


def test_frequency_repeats_and_variants(spark):
    cafe_one, cafe_two = "café", "café"
    lines = line_table(spark, ["a,a,b", "a", "a", cafe_one, cafe_two + ", A", ""])
    freq = {r.token: (r.n_lines, r.n_occurrences) for r in t.token_line_frequency(t.tokenize_lines(lines)).collect()}
    assert freq["a"] == (3, 4)
    rep = t.repeated_lines(lines).collect()
    assert [(r.line, r.n_copies, r.first_line_no) for r in rep] == [("a", 2, 2)]
    groups = {r.token: r.folded for r in t.token_variant_groups(t.tokenize_lines(lines)).collect()}
    assert groups == {cafe_one: cafe_one, cafe_two: cafe_one, "a": "a", " A": "a"}


def test_pairs_of_a_very_long_line(spark):
    many = [f"t{i:04d}" for i in range(400)]
    lines = line_table(spark, [",".join(many), ",".join(many + ["rare"]), "a,b,a", "b,a", ""])
    got = {(r.token_a, r.token_b): (r.n_lines, r.lift) for r in t.frequent_token_pairs(lines, per_thousand=400).collect()}
    assert len(got) == 400 * 399 // 2 + 1
    assert got["a", "b"] == got["t0000", "t0399"] == (2, 2.5)


def test_search_with_repeats_and_without_result(spark):
    lines = line_table(spark, ["a,b,a", "a", "b,,c", "A,b", ",,"])
    searches = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, "nowhere"), (2, "a"), (3, "")], "search_id int, token string")
    assert {tuple(r) for r in t.search_lines(lines, searches).collect()} == {(1, "f.txt", 1, 3), (3, "f.txt", 3, 1)}


def test_merged_index_keeps_repeats_and_empty_lists(spark):
    schema = "token string, postings array<bigint>"
    saved = spark.createDataFrame([("a", [2, 10]), ("a", [10]), ("none", []), ("b", [])], schema)
    added = spark.createDataFrame([("a", [1, 2]), ("b", [7])], schema)
    assert {r.token: r.postings for r in t.merge_index(saved, added).collect()} == {"a": [1, 10, 10, 2, 2], "b": [7], "none": []}
