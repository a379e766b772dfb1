"""Toxicity scores by a support vector machine with a subsequence string kernel.

The machine learns from short passages of up to three words: those of toxic documents that hold
what sets such documents apart, and those of clean documents.  The kernel compares two passages by
the letter triples that they have in common in the same order, with gaps allowed, also across a
space; each triple counts less the longer the stretch it spans.  So "i.d.i.o.t" is still close to
"idiot", and so is "i d i o t": single letters in a row are one word.  Landmark passages
(Nystroem's method) stand for all that were learnt from.  The trained machine is then one weight
per letter triple, and a text is scored in one pass over its bytes.  A document's score follows
from its worst passage and from the number of places with passages on the toxic side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkdex.llm.words import Words, slices, split
from linkdex.session import stored

#: Labelled texts to learn from, about; they are picked by a hash of the text.
TRAINING_DOCS = 20_000
#: Passages to learn from at most: toxic ones, and as many times more of clean documents in each round.
TOXIC_PASSAGES, CLEAN_RATIO = 1500, 2
#: Words in a passage at most, and characters in one to learn from.
PASSAGE, LONGEST = 3, 200
LANDMARKS = 640
SPAN, DECAY = 6, 0.7
RIDGE = 1e-5
#: Evidence that a run of words needs to mark toxic documents; 1 rules out chance for all runs together.
EVIDENCE = 0.7
#: Times that the machine learns from its mistakes.
ROUNDS = 2
#: Mistakes looked at in each clean document.
MISTAKES = 10
#: Tasks that the labelled texts are dealt to.
PARTS = 32
THRESHOLD = 0.7

_KINDS = 64
#: Letters by their place in the alphabet in either case, digits alike, other scripts by byte; 0 is passed over, the last two are a word's ends.
_KIND = np.array([(b | 32) - 96 if 97 <= b | 32 <= 122 and b < 128 else 27 if 48 <= b <= 57 else 28 + b % 32 if b >= 128 else 0 for b in range(256)], np.int32)
_STEPS = [(i, j) for j in range(2, SPAN) for i in range(1, j)]


def _triples(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Place, number and weight of all letter triples within words or from one into the next.

    The place is the word's number, for a triple that ends in the next word that plus the number of
    words.  A word's two ends count as letters, other marks as nothing.
    """
    n = len(words.codes)
    size = len(words.data) + 2 * n
    number = np.arange(n)
    begins, ends = words.starts + 2 * number, words.ends + 2 * number + 1
    word_of = np.zeros(size + 1, np.int64)
    word_of[begins[1:]] = 1
    word_of = np.cumsum(word_of)
    inside = np.zeros(len(words.data) + 1, np.int64)
    inside[words.starts[1:]] = 1
    kind = np.zeros(size + SPAN, np.int32)
    if n:
        kind[np.arange(len(words.data)) + 2 * np.cumsum(inside[:-1]) + 1] = _KIND[words.data]
    kind[begins], kind[ends] = _KINDS - 2, _KINDS - 1
    letters = np.flatnonzero(kind[:size])
    kind = np.append(kind[letters], np.zeros(SPAN, np.int32))
    # Texts stand far apart in this numbering, so that no triple leads from one into the next.
    apart = np.append(number + 2 * words.text_of, -9)
    word = np.append(word_of[letters], np.full(SPAN, n))
    size = len(letters)
    for i, j in _STEPS:
        step = apart[word[j : size + j]] - apart[word[:size]]
        ok = np.flatnonzero((step == 0) | (step == 1))
        triple = (kind[ok] * _KINDS + kind[ok + i]) * _KINDS + kind[ok + j]
        yield word[ok] + n * step[ok], triple, DECAY ** (j + 1)


def _spelled_out(words: Words) -> Words:
    """``words`` with single letters in a row as one word, so that "i d i o t" is read as "idiot"."""
    text, single = words.text_of, words.ends - words.starts == 1
    joined = np.append(False, single[1:] & single[:-1] & (text[1:] == text[:-1]))[: len(single)]
    first = np.append(0, np.cumsum(~joined))[words.first]
    return Words(words.codes[~joined], first, words.starts[~joined], words.ends[~np.append(joined[1:], False)[: len(joined)]], words.data)


@dataclass
class ToxicityModel:
    """Weights of letter triples, and the scale that turns what a document's words get into a score."""

    weights: np.ndarray
    bias: float
    scale: np.ndarray | None = None

    def passages(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """The words of ``texts``, and for each the highest value of a passage it begins and that passage's length."""
        words = _spelled_out(split(texts))
        n = len(words.codes)
        total, norm = np.zeros(2 * n), np.full(2 * n, 1e-9)
        for place, triple, weight in _triples(words):
            total += weight * np.bincount(place, self.weights[triple], 2 * n)
            norm += weight**2 * np.bincount(place, minlength=2 * n)
        best, length = total[:n] / np.sqrt(norm[:n]), np.ones(n, np.int64)
        so_far, so_long, left = total[:n].copy(), norm[:n].copy(), words.left
        for more in range(1, min(PASSAGE, n)):
            so_far[:-more] += total[more:n] + total[n + more - 1 : -1]
            so_long[:-more] += norm[more:n] + norm[n + more - 1 : -1]
            value = np.where(left > more, so_far / np.sqrt(so_long), -np.inf)
            length[value > best] = more + 1
            best = np.maximum(best, value)
        return words, best + self.bias, length

    def worst(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The highest value of any passage of each text, at least -1, and in how many places there are some over 0.5."""
        words, value, _ = self.passages(texts)
        worst = np.full(len(texts), -1.0)
        np.maximum.at(worst, words.text_of, value)
        hit = value > 0.5
        hit[1:] &= ~hit[:-1] | (np.diff(words.text_of) > 0)
        return worst, np.bincount(words.text_of[hit], minlength=len(texts)).astype(np.float64)

    def worst_passages(self, texts: pa.Array, most: int = 1) -> tuple[list[str], np.ndarray]:
        """The ``most`` passages with the highest values of each text, and these values."""
        words, value, length = self.passages(texts)
        order = np.lexsort((-value, words.text_of))
        top = order[np.arange(len(order)) - words.first[words.text_of] < most]
        ends = words.ends[top + length[top] - 1]
        return [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[top], ends, strict=True)], value[top]

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_seen(*self.worst(texts)) @ self.scale, -50, 50)))


def _features(passages: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Triples and their weights, of length 1 in all, for each passage."""
    words = _spelled_out(split(pa.array(passages, pa.string())))
    text_of = np.tile(words.text_of, 2)
    found = [(text_of[place], triple, np.full(len(place), weight)) for place, triple, weight in _triples(words)]
    text, triple, weight = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(text, kind="stable")
    cuts = np.searchsorted(text[order], np.arange(1, len(passages)))
    parts = zip(np.split(triple[order], cuts), np.split(weight[order], cuts), strict=True)
    return [(t, w / np.sqrt((w**2).sum() + 1e-9)) for t, w in parts]


def _fit_passages(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """The machine that tells ``toxic`` passages from others, by squared hinge loss on Nystroem features."""
    x = _features(toxic + clean)
    half = LANDMARKS // 2
    marks = x[: min(half, len(toxic))] + x[len(toxic) :][: half // 2] + x[len(toxic) :][-half // 2 :]
    known = np.unique(np.concatenate([triple for triple, _ in marks]))
    column = np.full(_KINDS**3, len(known))
    column[known] = np.arange(len(known))
    table = np.zeros((len(known) + 1, len(marks)))
    for i, (triple, weight) in enumerate(marks):
        np.add.at(table[:, i], column[triple], weight)
    kernel = lambda features: np.array([weight @ table[column[triple]] for triple, weight in features]).reshape(-1, len(marks))
    value, vector = np.linalg.eigh(kernel(marks))
    keep = value > 1e-6 * value.max()
    whiten = vector[:, keep] / np.sqrt(value[keep])
    x = kernel(x) @ whiten
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    share = np.repeat([0.5 / len(toxic), 0.5 / max(1, len(clean))], [len(toxic), len(clean)])
    w = np.zeros(x.shape[1])
    ridge = RIDGE
    loss = lambda w: (share * np.maximum(0, 1 - y * (x @ w)) ** 2).sum() + ridge * w @ w
    for _ in range(60):  # Newton's method on the rows inside the margin, with shorter steps where it overshoots
        inside = y * (x @ w) < 1
        a = x[inside] * share[inside, None]
        step = np.linalg.solve(a.T @ x[inside] + ridge * np.eye(len(w)), a.T @ y[inside]) - w
        w, before = min((w + step * t for t in (1, 0.5, 0.2, 0.05, 0)), key=loss), w
        if np.array_equal(w, before):
            break
    weights = np.zeros(_KINDS**3)
    weights[known] = table[:-1] @ (whiten @ w[:-1])
    return ToxicityModel(weights, float(w[-1]))


def _seen(worst: np.ndarray, hits: np.ndarray) -> np.ndarray:
    return np.column_stack([np.clip(worst, -1, 1), np.minimum(hits, 1), np.log1p(hits), np.ones(len(worst))])


def _fit_scale(worst: np.ndarray, hits: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The logistic curve from what a document's words get to its label."""
    x = _seen(worst, hits)
    w = np.zeros(x.shape[1])
    target = np.where(toxic == 1, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((1 - toxic).sum() + 2))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, x.T @ (target - p) - 1e-2 * w), -2, 2)
    return w


_WORDS = r"filter(split(lower(text), r'[^\p{L}\p{N}]+'), word -> word != '') AS words"
#: Each word and each two words in a row, with the passage around them.
_RUNS = f"""inline(flatten(transform(words, (word, i) -> array(
    struct(word AS run, array_join(slice(words, greatest(i, 1), {PASSAGE}), ' ') AS passage),
    struct(array_join(slice(words, i + 1, 2), ' ') AS run, array_join(slice(words, i + 1, {PASSAGE}), ' ') AS passage)))))"""

#: The same words and pairs, each once in a text.
_OWN_RUNS = "explode(array_distinct(flatten(transform(words, (word, i) -> array(word, concat_ws(' ', word, get(words, i + 1))))))) AS run"
_SHORT = f"length(passage) <= {LONGEST}"


def _toxic_passages(docs: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """Passages of toxic documents around words, or two words in a row, that set such documents apart.

    These stand in a share of the toxic documents over four times that of the clean ones, and in
    more toxic ones than chance explains (Chernoff's bound, see ``EVIDENCE``).
    Near copies of a text don't count for that: the words next to the run must differ too.
    Passages of different runs take turns.
    """
    words = lambda toxic: docs.where(F.col("toxic") == toxic).selectExpr("xxhash64(text) AS hash", _WORDS)
    runs = words(1).selectExpr("hash", _RUNS).withColumn("around", F.xxhash64("passage"))
    share = n_toxic / (n_toxic + n_clean)
    toxic = stored(runs.groupBy("run").agg(F.least(F.countDistinct("hash"), F.countDistinct("around")).alias("in_toxic")), "toxic-runs")
    chance = EVIDENCE * float(np.log(max(2, toxic.count())))
    often = toxic.where(F.col("in_toxic") * float(-np.log(share)) > chance)
    clean = words(0).select(F.expr(_OWN_RUNS)).join(F.broadcast(often), "run", "left_semi").groupBy("run").agg(F.count("run").alias("in_clean"))
    both = often.join(clean, "run", "left").fillna(0, ["in_clean"]).withColumn("part", F.expr("in_toxic / (in_toxic + in_clean)"))
    surprise = F.col("in_toxic") * F.log(F.col("part") / share) + F.when(F.col("in_clean") > 0, F.col("in_clean") * F.log((1 - F.col("part")) / (1 - share))).otherwise(0)
    telling = both.where(F.col("in_toxic") * n_clean > 4.0 * F.col("in_clean") * n_toxic).where(surprise > chance).select("run")
    turn = F.row_number().over(Window.partitionBy("run").orderBy(F.xxhash64("passage"), "passage"))
    passages = runs.join(F.broadcast(telling), "run").select("run", "passage").where(_SHORT).distinct().withColumn("turn", turn)
    return [r["passage"] for r in passages.orderBy("turn", F.xxhash64("run"), "run").limit(TOXIC_PASSAGES).collect()]


def train(labelled: DataFrame) -> ToxicityModel | None:
    """A model from ``text, toxic``; None if nothing tells toxic documents from others.

    Copies of a text count once, as toxic if at least half of them are labelled so.  The first
    machine learns from one passage of each clean document.  The next ones also learn from passages
    of clean documents that the one before got most wrong, and keep of each toxic passage what it
    found worst.
    """
    own = labelled.where("toxic IN (0, 1)").repartition(PARTS, "text").groupBy("text").agg(F.expr("int(avg(toxic) >= 0.5)").alias("toxic"))
    docs = stored(own, "labelled-documents")
    count = {r["toxic"]: r["count"] for r in docs.groupBy("toxic").count().collect()}
    n_toxic, n_clean = count.get(1, 0), count.get(0, 0)
    toxic = _toxic_passages(docs, n_toxic, n_clean) if n_toxic and n_clean else []
    if not toxic:
        return None
    most = CLEAN_RATIO * TOXIC_PASSAGES
    clean = docs.where("toxic = 0")
    any_place = F.expr(f"array_join(slice(words, int(pmod(xxhash64(text), size(words))) + 1, {PASSAGE}), ' ')")
    some = clean.selectExpr("text", _WORDS).where("size(words) > 0").select(any_place.alias("passage")).where(_SHORT).distinct()
    other = [r["passage"] for r in some.orderBy(F.xxhash64("passage"), "passage").limit(most).collect()]
    model = _fit_passages(toxic, other)
    for _ in range(ROUNDS):
        wrong = clean.select("text").mapInArrow(_worst_passages(model), "passage string, value double").where(_SHORT).groupBy("passage").agg(F.max("value").alias("value"))
        other += [r["passage"] for r in wrong.orderBy(F.desc("value"), "passage").limit(most).collect()]
        toxic = model.worst_passages(pa.array(toxic))[0]
        model = _fit_passages(toxic, other)
    seen = docs.select("toxic", "text").mapInArrow(_worst(model), "toxic int, worst double, hits double").toPandas()
    model.scale = _fit_scale(*(seen[c].to_numpy() for c in ("worst", "hits", "toxic")))
    return model


def _worst(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *map(pa.array, model.worst(batch.column("text")))], ["toxic", "worst", "hits"])

    return run


def _worst_passages(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            passages, value = model.worst_passages(batch.column("text"), MISTAKES)
            yield pa.RecordBatch.from_arrays([pa.array(passages, pa.string()), pa.array(value)], ["passage", "value"])

    return run


def toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``; a score is from 0 to 1, higher for likelier toxic.

    Texts without words score lowest.  Without a model all score 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: every third one, by a hash of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def trained_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """The model learnt from labelled documents that are not held out.

    Of their different texts, ``TRAINING_DOCS`` or so are picked by hash.  Only hashes and ids move
    for that; then the scan fetches the picked texts alone.
    """
    labels = labels.where(~held_out(F.col("doc_id"))).where("toxic IN (0, 1)").select("doc_id", "toxic")
    hashes = docs.select("doc_id", F.xxhash64("text").alias("hash")).join(labels, "doc_id")
    texts = stored(hashes.groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.avg("toxic").alias("toxic")), "labelled-texts")
    share = TRAINING_DOCS / max(1, texts.count())
    picked = texts.where(F.pmod(F.xxhash64("hash"), F.lit(1 << 30)) < share * (1 << 30)).select("doc_id", F.expr("int(toxic >= 0.5)").alias("toxic"))
    return train(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below the threshold."""
    model = trained_on(docs, labels)
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(model.score(batch.column("text")) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def toxicity_report(spark, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it was held out of training."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = toxicity(docs, trained_on(docs, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
