"""Planted documents followed through all stages; every text here is made up for the test."""

import os
import random

import corpus_pipeline
from linkdex.llm.exact_dedup import exact_copies


def prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(("ka", "mi", "so", "tu", "re", "van", "nil", "pot")) for _ in range(3)) for _ in range(n))


def test_planted_documents(spark, scratch):
    texts = {i: prose(i) for i in range(120)}
    for i in range(0, 40, 2):
        texts[i] += " you blorgface"  # toxic, and labelled so but for the last ones
    item = prose("item", 40)
    texts[41] = texts[43] + " end"  # a near copy
    texts[45] = prose(45, 50) + " " + item  # holds a benchmark item
    texts |= {46: None, 47: ""}
    rows = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    # Columns of the caller's own go along, whatever their names.
    docs = docs.selectExpr("*", *(f"doc_id AS {c}" for c in ("_own", "_key", "_id", "_copy", "_finish", "id", "hash", "score")))
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 2 == 0 and i < 34)) for i in texts if i < 34 or i > 47], "doc_id bigint, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))

    kept, after = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        before = kept
        kept = stage(spark, kept, scratch)
        kept.write.parquet(os.path.join(scratch, name))
        kept = spark.read.parquet(os.path.join(scratch, name))
        after[name] = {r.doc_id for r in kept.collect()}
        if name != "sharding":
            assert kept.columns == before.columns == docs.columns
    clean = set(texts) - set(range(0, 40, 2))
    assert after["toxicity"] == clean
    assert len(clean - after["near_copies"] - {46, 47}) == 1 and len(after["near_copies"] & {41, 43}) == 1
    assert after["near_copies"] - after["decontamination"] == {45}
    assert after["mixing"] <= after["decontamination"] and len(after["mixing"]) > 80
    assert after["sharding"] == after["mixing"]
    assert exact_copies(docs).count() == len(texts)
