import re
from collections import defaultdict

from linkdex.llm.decontamination import benchmark_hits, decontaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[i : i + 10])].add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if of := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= of
        out.append((doc, len(w), len(hit), len(found), sorted(map(str, found)), bool(hit)))
    return sorted(out)


def check(docs, benchmark):
    found = sorted(tuple(r) for r in benchmark_hits(docs, benchmark).collect())
    assert found == brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in benchmark.collect()])
    return found


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


def test_odd_rows(spark, documents):
    ten = "One two THREE four, five six seven eight nine ten"
    tests = items(spark, [None, "", "!!", "a b", "Étude", ten, ten, f"zero {ten} eleven twelve", "w w w w w w w w w w w w"])
    docs = documents([None, "", ten, ten[4:], f"x.{ten}.y", f"{ten} {ten}", "a b a b a", "étude", "Étude", "w " * 30_000, "w " * 9, f"one {ten} eleven", "a\nB"])
    found = check(docs.selectExpr("*", "1 AS code", "2 AS item_id", "3 AS id"), tests)
    assert [r[-1] for r in found] == [False, False, True, False, True, True, True, False, True, True, False, True, True]
    assert [r.doc_id for r in decontaminated(docs, tests).orderBy("doc_id").collect()] == [0, 1, 3, 7, 10]


def test_empty_tables(spark, documents):
    assert benchmark_hits(documents([]), items(spark, ["a b"])).count() == 0
    assert check(documents(["a b"]), items(spark, [])) == [(0, 2, 0, 0, [], False)]


def test_sample_equals_brute_force(spark, sample, data_root):
    found = check(sample, spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet"))
    assert sum(r[-1] for r in found) > 10


def test_documents_without_id(spark, documents):
    text = "one two three four five six seven eight nine ten"
    docs = documents([(None, f"x {text}", "src0"), (None, "a clean text", "src0"), (None, None, "src0"), (3, text, "src0")])
    rows = benchmark_hits(docs, items(spark, [text])).collect()
    assert sorted((r.n_words, r.n_hit, r.contaminated) for r in rows) == [(0, 0, False), (3, 0, False), (10, 10, True), (11, 10, True)]
    kept = decontaminated(docs, items(spark, [text]))
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {"a clean text", None}
