import os

from linkdex.llm.toxicity import held_out, toxicity, toxicity_report, train, without_toxic


def accuracy(spark, folder):
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").collect()
    caught = sum(r.predicted for r in rows if r.toxic == 1) / sum(r.toxic for r in rows)
    wrong = sum(r.predicted for r in rows if r.toxic == 0) / sum(1 - r.toxic for r in rows)
    return caught, wrong


def test_held_out_accuracy(spark, data_root):
    caught, wrong = accuracy(spark, os.path.join(data_root, "sf0.1"))
    assert caught >= 0.85 and wrong <= 0.01, (caught, wrong)


def test_inserted_characters_and_odd_rows(spark, documents):
    # Made-up texts: "blorgface" is the insult of this test.
    lines = [f"the {a} and {b} were here on time" for a in ("cat", "dog", "house", "river", "garden") for b in ("tree", "stone", "cloud", "window")]
    docs = documents([line + (" blorgface" if i % 4 == 0 else "") for i, line in enumerate(lines * 3)])
    model = train(docs.selectExpr("doc_id", "text", "int(text LIKE '%blorg%') AS toxic"))
    texts = ["you blorgface", "you b.l.o.r.g.f.a.c.e", "the dog and the window", None, "", "x" * 100_000, "BLORGFACE! go", ". . .", "you b l o r g f a c e you", "a b c d e f g h", "b l o r g", "f a c e"]
    score = {r.doc_id: r.score for r in toxicity(documents(texts).selectExpr("*", "1 AS score"), model).collect()}
    assert [i for i in score if score[i] >= 0.7] == [0, 1, 6, 8]
    assert toxicity(documents([]), model).count() == 0


def test_without_labels_nothing_is_toxic(spark, documents):
    docs = documents(["a", None])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert without_toxic(docs, labels).count() == 2
    assert docs.select(held_out(docs.doc_id)).count() == 2


def test_copies_of_a_text_count_once(spark, documents):
    # Made-up texts: "blorgface" is the insult of this test.
    ordinary = [a + b + c for a in ("ka", "mi", "so", "tu", "re", "va", "ni", "po", "du") for b in ("lan", "der", "mon", "tis", "ver", "gal", "pur", "sem") for c in ("a", "en", "o", "is", "um", "et", "ir", "os", "ak")]
    clean = [" ".join(ordinary[i * 7 : i * 7 + 7]) for i in range(80)]
    toxic = [f"{ordinary[i]} blorgface {ordinary[-i]}" for i in range(1, 21)]
    rows = [(t, 0) for t in clean] + [(t, 1) for t in toxic] + [(" ".join(ordinary), 1)] * 50
    model = train(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, toxic int"))
    score = {r.doc_id: r.score for r in toxicity(documents(["you blorgface", *clean]), model).collect()}
    assert [i for i in score if score[i] >= 0.7] == [0]


def test_phrases_of_ordinary_words(spark, documents):
    # Made-up texts: "kettle brain" is the insult of this test; both words are harmless alone.
    places = [a + b for a in ("ka", "mi", "so", "tu", "re", "va", "ni", "po") for b in ("lan", "der", "mon", "tis", "ver", "gal", "pur", "sem")]
    rows = [(f"{p} kettle {q} {p} brain {q}", 0) for p, q in zip(places, places[::-1], strict=True)]
    rows += [(f"{p} {q} {p}", 0) for p, q in zip(places, places[5:] + places[:5], strict=True)]
    rows += [(f"{p} kettle brain {q}", 1) for p, q in zip(places[:30], places[30:60], strict=True)]
    model = train(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, toxic int"))
    texts = ["you kettle brain", "you ket.tle brain", "the kettle is on", "a brain and a kettle", "brain"]
    score = {r.doc_id: r.score for r in toxicity(documents(texts), model).collect()}
    assert [i for i in score if score[i] >= 0.7] == [0, 1]
