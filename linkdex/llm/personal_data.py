"""Finding personal data: by form, and by a skip-chain conditional random field.

Addresses, card and phone numbers have forms that a pattern finds.  The same number is often
written again in another way that no pattern accepts.  So the tokens with digits or an @ form a
chain, and those that hold the same letters and digits are joined to one shared node, which has the
label of the known ones among them.  Loopy message passing over both kinds of edges gives tokens like
a known one its label, at any distance and however many there are.  How each sort of token is
labelled by itself, and how labels follow each other, is counted over the whole corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkdex.llm.spans import Span, clear_of, span_table
from linkdex.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: Tokens of the field: what may hold personal data in any spelling.
TOKEN = re.compile(r"(?<![0-9@(+])[(+]?[0-9](?:[ ().,/_-]{0,2}[0-9])+|[^\s@]{1,64}@[^\s@]{1,255}")
#: How much more likely equal labels are for tokens that hold the same letters and digits, as a logarithm.
SKIP = 4.0
ROUNDS = 6


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def known_forms(text: str) -> list[Span]:
    """The spans of all four kinds, leftmost and not overlapping within a kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:  # from each @ to the left, so that a long word costs no more than its length
        before = text[end:at]
        local = len(before) - len(before.rstrip(LOCAL))
        if local and (m := DOMAIN.match(text, at)):
            found.append(("email", at - local, m.end()))
            end = m.end()
        else:
            end = at + 1
        at = text.find("@", end)
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def _tokens(text: str, base: list[Span]) -> list[tuple[int, int, str, str, int]]:
    """Start, end, sort, key and known label (0: none) of the field's tokens, in the order of the text."""
    out = [(s, e, text[s:e], LABELS.index(kind)) for kind, s, e in base]
    if "@" in text or DIGIT.search(text):
        clear = clear_of(base)
        out += [(*m.span(), m[0], 0) for m in TOKEN.finditer(text) if clear(*m.span())]
    rows = []
    for start, end, token, label in sorted(out):
        key = re.sub(r"[^0-9a-z]", "", token.lower())
        digits = len(DIGIT.findall(token))
        rows.append((start, end, f"{'@' in token:d}{min(digits, 20)}{'.' in token:d}", key[-9:] if digits == len(key) else key, label))
    return rows


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        seen: Counter = Counter()
        for text in batch.column("text").to_pylist():
            before = 0
            for _, _, sort, _, label in _tokens(text or "", known_forms(text or "")):
                seen["sort", sort, label] += 1
                seen["next", str(before), label] += 1
                before = label
        what, value, label = zip(*seen, strict=True) if seen else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(what, pa.string()), pa.array(value, pa.string()), pa.array(label, pa.int32()), pa.array(list(seen.values()), pa.int64())], ["what", "value", "label", "n"])


def field_weights(docs: DataFrame) -> dict[tuple[str, str], np.ndarray]:
    """Log-probabilities of the labels by sort of token and by the label before, from all of ``docs``.

    There are at most 84 sorts and 5 labels, so the result does not grow with the corpus.
    """
    counts = docs.select("text").mapInArrow(_count, "what string, value string, label int, n long").groupBy("what", "value", "label").agg(F.sum("n").alias("n"))
    table: dict = defaultdict(lambda: np.ones(len(LABELS)))
    for r in counts.collect():
        table[r["what"], r["value"]][r["label"]] += r["n"]
    return {k: np.log(v / v.sum()) for k, v in table.items()}


def consistent_labels(tokens, weights) -> np.ndarray:
    """The likeliest label of each token after loopy message passing; known labels are fixed."""
    flat = np.full(len(LABELS), -math.log(len(LABELS)))
    only = lambda labels: np.where(np.isin(np.arange(len(LABELS)), list(labels)), 0.0, -1e9)
    alike, known = Counter(t[3] for t in tokens), defaultdict(set)
    for t in tokens:
        if t[4]:
            known[t[3]].add(t[4])
    shared = {key: len(tokens) + i for i, key in enumerate(k for k, n in alike.items() if n > 1)}
    node = [only([t[4]]) if t[4] else np.maximum(weights.get(("sort", t[2]), flat), -3.0) for t in tokens]
    node = np.array(node + [only(known[key] or range(len(LABELS))) for key in shared])
    follow = np.maximum([weights.get(("next", str(i)), flat) for i in range(len(LABELS))], -3.0) / 4
    same = SKIP * np.eye(len(LABELS))
    edges = [(i, i + 1, follow) for i in range(len(tokens) - 1)]
    edges += [(i, shared[t[3]], same) for i, t in enumerate(tokens) if t[3] in shared and not t[4]]
    a, b = (np.array([e[k] for e in edges], int) for k in (0, 1))
    pair = np.array([e[2] for e in edges]).reshape(-1, len(LABELS), len(LABELS))
    right = np.zeros((len(edges), len(LABELS)))
    left = right.copy()
    for _ in range(ROUNDS):
        belief = node.copy()
        np.add.at(belief, b, right)
        np.add.at(belief, a, left)
        new_right = (pair + (belief[a] - left)[:, :, None]).max(axis=1)
        new_left = (pair + (belief[b] - right)[:, None, :]).max(axis=2)
        right, left = (m - m.max(axis=1, keepdims=True) for m in (new_right, new_left))
    belief = node.copy()
    np.add.at(belief, b, right)
    np.add.at(belief, a, left)
    return belief[: len(tokens)].argmax(axis=1)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for each row of ``docs``.

    Counts and digest are about the known forms; ``spans`` also has the tokens that the field
    labels like them.  A null text has none.
    """
    weights = field_weights(docs)

    def find(text: str) -> tuple[list[Span], list[Span]]:
        base = known_forms(text)
        tokens = _tokens(text, base)
        if len(tokens) == len(base):
            return base, []
        labels = consistent_labels(tokens, weights)
        return base, [(LABELS[label], t[0], t[1]) for t, label in zip(tokens, labels, strict=True) if label and not t[4]]

    return span_table(docs, KINDS, find, by_start=False)


def personal_data_report(spark, data_dir: str) -> DataFrame:
    """Where addresses, card and phone numbers stand in each document."""
    return personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
