"""Toxicity scores from a subsequence string kernel and a support vector machine.

Words are compared by the three-letter subsequences they share; letters may lie apart, and
each letter in between lowers the weight. An insult therefore stays recognisable with
characters inserted or left out, and signs that are neither letter nor digit are skipped
altogether. Words spelled out letter by letter are read as one.

A text is described by its similarity to a set of landmark words (Nystrom landmarks): for
each landmark, the similarities of all different words of the whole text add up, to a limit
that keeps long texts comparable with short ones. Landmarks are the words that
tell toxic from other labelled texts best. A support vector machine with squared hinge loss
is trained on these similarities, so its plane is a weighted sum of kernel values.

Training uses a bounded sample of labelled texts; scoring reads every whole text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Offsets of the second and third letter, and the weight of such a subsequence.
DECAY = 0.6
GAPS = [(a, b, DECAY ** (b - 2)) for b in range(2, 5) for a in range(1, b)]
#: Similarities up to here say nothing and count as none.
FLOOR = 0.6
#: So many words equal to a landmark say all there is to say.
ENOUGH = 3
CHUNK = 4_000_000
_SPELLED = re.compile(r"(?<!\S)(\S) (?=\S(?!\S))")


@dataclass(frozen=True)
class ToxicityModel:
    """``slots``: column of each subsequence that a landmark has, else -1. ``landmarks``: its
    weight in each landmark. ``weights`` and ``bias``: the machine's plane."""

    slots: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    bias: float


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Every character as one of 64 classes: a to z, 37 for all other letters and digits, and 255
    for signs, which are skipped. Class 0 marks the start of a word."""
    table = np.full(0x110000, 255, dtype=np.uint8)
    for i in range(0x110000):
        if chr(i).isalnum():
            table[i] = 27 + i % 37
    table[97:123] = np.arange(1, 27)
    return table


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, code, weight) of every weighted three-letter subsequence of ``words``, which are
    lower-case, in the order of the words."""
    chars = np.frombuffer("\x00".join(["", *words]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    start = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words])[:-1])) if words else np.zeros(0, np.int64)
    classes, owner = _classes()[chars], np.zeros(len(chars), dtype=np.int64)
    classes[start], owner[start] = 0, 1
    owner = np.cumsum(owner) - 1
    use = classes != 255
    c, owner = classes[use].astype(np.int64), owner[use]
    found = []
    for a, b, weight in GAPS:
        if len(c) > b:
            same = owner[b:] == owner[:-b]
            code = (c[:-b] << 12 | c[a:len(c) - b + a] << 6 | c[b:])[same]
            found.append((owner[:-b][same], code, np.full(len(code), weight)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    word, code, weight = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(word, kind="stable")
    return word[order], code[order], weight[order]


def landmark_table(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The slots and weights of ``words`` as landmarks, each with length 1."""
    word, code, weight = subsequences(words)
    codes, column = np.unique(code, return_inverse=True)
    table = np.zeros((len(codes), len(words)), dtype=np.float32)
    np.add.at(table, (column, word), weight)
    slots = np.full(1 << 18, -1, dtype=np.int32)
    slots[codes] = np.arange(len(codes))
    return slots, table / np.maximum(np.sqrt((table**2).sum(0)), 1e-9)


def similarities(words: list[str], slots: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the words that resemble any landmark by more than FLOOR, and their
    similarity to each, counted from FLOOR up.

    The share of a word's own subsequences that occur in any landmark bounds every one of its
    similarities, so most words are left out before the product.
    """
    word, code, weight = subsequences(words)
    whole = np.bincount(word, weight**2, minlength=len(words))
    column = slots[code]
    known = column >= 0
    shared = np.bincount(word[known], weight[known] ** 2, minlength=len(words))
    near = shared > FLOOR**2 * whole
    known &= near[word]
    word, column, weight = word[known], column[known], weight[known]
    if not len(word):
        return np.zeros(0, np.int64), np.zeros((0, table.shape[1]), np.float32)
    first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
    own = word[first]
    each, marks = np.nonzero(table)  # a subsequence occurs in few landmarks
    values, size = table[each, marks], np.bincount(each, minlength=len(table))
    begin = np.cumsum(size) - size
    out = np.empty((len(own), table.shape[1]), dtype=np.float32)
    ends = np.append(first, len(word))
    for i in range(0, len(own), 8192):  # a bounded number of words at a time
        j = min(i + 8192, len(own))
        use, row = column[ends[i]:ends[j]], np.repeat(np.arange(j - i), np.diff(ends[i:j + 1]))
        many = size[use]
        at = np.arange(many.sum()) + np.repeat(begin[use] - (np.cumsum(many) - many), many)
        parts = np.repeat(weight[ends[i]:ends[j]], many) * values[at]
        cells = np.bincount(np.repeat(row * table.shape[1], many) + marks[at], parts, minlength=(j - i) * table.shape[1])
        out[i:j] = cells.reshape(j - i, -1)
    out = np.maximum(0, np.minimum(1, out / np.sqrt(whole[own])[:, None].astype(np.float32)) - FLOOR) / (1 - FLOOR)
    some = out.any(axis=1)
    return own[some], out[some]


def describe(texts: list[str | None], slots: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each text, the summed similarity of its different words to each landmark, ENOUGH at most."""
    out = np.zeros((len(texts), table.shape[1]), dtype=np.float32)
    number: defaultdict[str, int] = defaultdict(count().__next__)
    split = [_SPELLED.sub(r"\1", t.lower()).split() if t else [] for t in texts]
    sizes = [len(words) for words in split]
    codes = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, sum(sizes))
    own, similar = similarities(list(number), slots, table)
    if len(own):
        at = np.full(len(number), -1)
        at[own] = np.arange(len(own))
        row, text = at[codes], np.repeat(np.arange(len(texts)), sizes)
        text, row = text[row >= 0], row[row >= 0]
        first = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
        for a, b in zip(first, np.append(first[1:], len(text)), strict=True):
            out[text[a]] = np.minimum(similar[np.unique(row[a:b])].sum(axis=0, dtype=np.float64), ENOUGH)
    return out


def _chunks(texts: list[str | None]) -> Iterator[list[str | None]]:
    some, size = [], 0
    for t in texts:
        some.append(t)
        size += len(t or "")
        if size >= CHUNK:
            yield some
            some, size = [], 0
    if some:
        yield some


def telling_words(rows: DataFrame, limit: int) -> list[str]:
    """The words whose documents differ most between the labels, by likelihood ratio. ``rows``
    has ``text`` and ``toxic``."""
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\s]", "")
    words = rows.select("toxic", F.explode(F.array_distinct(F.split(plain, r"\s+"))).alias("word")).filter("length(word) >= 3")
    n_toxic, n_all = rows.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    counts = words.groupBy("word").agg(F.sum("toxic").cast("double").alias("t"), F.count(F.lit(1)).cast("double").alias("n")).filter("n >= 2")
    rate = n_toxic / n_all

    def part(seen: Column, share: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (F.col("n") * share))).otherwise(0.0)

    gain = part(F.col("t"), rate) + part(F.col("n") - F.col("t"), 1 - rate)
    return [r.word for r in counts.orderBy((gain * F.signum(F.col("t") / F.col("n") - rate)).desc(), "word").limit(limit).collect()]


def separate(x: np.ndarray, toxic: np.ndarray, cost: float = 100.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss, both labels weighing the
    same, by Newton steps."""
    y, full = np.where(toxic, 1.0, -1.0), np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    each = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())) * cost
    damp = np.diag(np.append(np.ones(x.shape[1]), 1e-3))

    def loss(w: np.ndarray) -> float:
        return w @ damp @ w / 2 + (each * np.maximum(0, 1 - y * (full @ w)) ** 2).sum() / 2

    w = np.zeros(full.shape[1])
    for _ in range(50):
        bad = y * (full @ w) < 1
        goal = np.linalg.solve(damp + (full[bad] * each[bad, None]).T @ full[bad], (full[bad] * each[bad, None]).T @ y[bad])
        step = 1.0
        while step > 1e-6 and loss(w + step * (goal - w)) > loss(w) - 1e-12:
            step /= 2
        if step <= 1e-6:
            break
        w = w + step * (goal - w)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
        rows_per_label: int = 2000, landmarks: int = 128) -> ToxicityModel | None:
    """Train on at most ``rows_per_label`` labelled texts of each label, those with the smallest
    id hashes. Returns None unless both labels occur."""
    known = labels.filter(F.col(toxic).isin(0, 1)).select(F.col(doc_id).alias("label_id"), F.col(toxic).cast("int").alias("toxic"))
    order = F.xxhash64("label_id")
    picked = known.filter("toxic = 1").orderBy(order).limit(rows_per_label) \
        .union(known.filter("toxic = 0").orderBy(order).limit(rows_per_label))
    # Bounded by twice rows_per_label.
    rows = docs.join(F.broadcast(picked), F.col(doc_id) == F.col("label_id")).filter(F.col(text).isNotNull()) \
        .select(F.col(text).alias("text"), "toxic")
    if rows.select("toxic").distinct().count() < 2:
        return None
    words = telling_words(rows, landmarks)
    if not words:
        return None
    slots, table = landmark_table(words)
    seen = rows.select("toxic", _described(rows, F.col("text"), slots, table).alias("x")).collect()
    plane, bias = separate(np.array([r.x for r in seen], dtype=np.float64), np.array([r.toxic == 1 for r in seen]))
    return ToxicityModel(slots, table, plane, bias)


def _described(df: DataFrame, text: Column, slots: np.ndarray, table: np.ndarray) -> Column:
    shared = df.sparkSession.sparkContext.broadcast((slots, table))

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        rows = [x for some in _chunks(texts.tolist()) for x in describe(some, *shared.value)]
        return pd.Series(rows, index=texts.index, dtype=object)

    return features(text)


def toxicity(df: DataFrame, text: Column, model: ToxicityModel | None) -> Column:
    """The score of each whole text, 0 to 1, above one half on the toxic side. Null and empty
    texts score like texts without a telling word. Without a model every score is 0."""
    if model is None:
        return F.lit(0.0)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        for texts in batches:
            side = [x @ m.weights + m.bias for x in (describe(some, m.slots, m.landmarks) for some in _chunks(texts.tolist()))]
            yield pd.Series(1 / (1 + np.exp(-2 * np.concatenate([*side, np.zeros(0)]).clip(-50, 50))), index=texts.index)

    return score(text)
