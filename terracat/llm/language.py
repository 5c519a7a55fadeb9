"""Language identification with string kernels.

Two texts are as alike as the character n-grams (one to three characters) that both
contain: the blended-spectrum presence kernel, divided by the square root of the two
texts' own n-gram counts. A Nystrom approximation compares every text with a fixed set
of landmark texts only, and one ridge regression per language (one against the rest)
turns those similarities into scores. Scoring a batch is two matrix products.

The model is fitted on a bounded sample: at most ``rows_per_language`` distinct texts of
each language. Everything else reads whole texts of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracat.llm.frames import free_name

UNKNOWN = "und"
SLOT_BITS = 20
BATCH = 256
STRIDE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """``grams`` (n-gram slots in use), ``landmarks`` (landmark x gram presence, scaled),
    ``weights`` (landmark x language) and the languages in column order."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def _slots(text: str) -> Iterator[np.ndarray]:
    """Slots of all n-grams of ``text``, lower-cased, every other character than a letter
    read as a blank. Long texts come in pieces that overlap by two characters."""
    for start in range(0, max(1, len(text)), STRIDE):
        piece = text[start:start + STRIDE + 2].lower()
        c = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        c = np.where(_letters()[c], c, 32).astype(np.uint64)
        h = c
        for n in range(3):
            if n:
                h = h[:-1] * np.uint64(0x100000001B3) + c[n:]
            mixed = (h + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            yield (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def present_grams(text: str) -> np.ndarray:
    """The sorted slots of the n-grams that occur in ``text``."""
    return np.unique(np.concatenate([np.unique(s) for s in _slots(text)]))


def training_texts(labelled: DataFrame, text: str, lang: str, rows_per_language: int) -> DataFrame:
    """(lang, grams) of at most ``rows_per_language`` distinct texts of each language: those
    with the smallest hashes, so the choice depends on neither order nor partitions."""
    @F.pandas_udf("array<int>")
    def grams_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: present_grams(t).astype(np.int32))

    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()) \
        .select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("h"))
    order = Window.partitionBy("lang").orderBy("h")
    chosen = rows.select("lang", "h").distinct() \
        .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= rows_per_language)
    # Bounded by rows_per_language for each language.
    picked = rows.join(F.broadcast(chosen.select("lang", "h")), ["lang", "h"], "left_semi")
    return picked.dropDuplicates(["lang", "h"]).select("lang", "h", grams_of("text").alias("grams"))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 400,
        landmarks_per_language: int = 40, ridge: float = 1e-3) -> LanguageModel:
    """Fit the model on ``labelled``. Without a usable row it knows no language."""
    rows = sorted((r for r in training_texts(labelled, text, lang, rows_per_language).collect() if r.grams),
                  key=lambda r: (r.lang, r.h))
    languages = sorted({r.lang for r in rows})
    if not rows:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))
    picked = [r for name in languages for r in [x for x in rows if x.lang == name][:landmarks_per_language]]
    grams = np.unique(np.concatenate([np.asarray(r.grams) for r in picked]))

    def presence(some: list) -> np.ndarray:
        out = np.zeros((len(some), len(grams)), dtype=np.float32)
        for i, r in enumerate(some):
            g = np.asarray(r.grams)
            at = np.searchsorted(grams, g).clip(max=len(grams) - 1)
            out[i, at[grams[at] == g]] = 1 / np.sqrt(len(g))
        return out

    marks = presence(picked)
    k_mm = (marks @ marks.T).astype(np.float64)
    k_nm = np.vstack([presence(rows[i:i + BATCH]) @ marks.T for i in range(0, len(rows), BATCH)]).astype(np.float64)
    wanted = np.array([[r.lang == name for name in languages] for r in rows], dtype=np.float64)
    left = k_nm.T @ k_nm + ridge * len(rows) * k_mm / len(picked) + 1e-6 * np.eye(len(picked))
    return LanguageModel(languages, grams.astype(np.int64), marks, np.linalg.solve(left, k_nm.T @ wanted).astype(np.float32))


def _score(texts: list[str | None], model: LanguageModel, seen: np.ndarray) -> tuple[list[str], np.ndarray]:
    names, best = [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if t and has_letter(t)] if model.languages else []
    if not known:
        return names, best
    found = np.zeros((len(known), len(model.grams)), dtype=np.float32)
    for row, i in enumerate(known):
        slots = list(_slots(texts[i]))
        for s in slots:
            seen[s] = True
        found[row] = seen[model.grams]
        found[row] /= np.sqrt(np.count_nonzero(seen))
        for s in slots:
            seen[s] = False
    scores = (found @ model.landmarks.T) @ model.weights
    top = scores.argmax(axis=1)
    for row, i in enumerate(known):
        names[i], best[i] = model.languages[top[row]], min(1.0, max(0.0, float(scores[row, top[row]])))
    return names, best


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column (lang, score) for every whole text: the language with the highest
    score, held between 0 and 1. A text that is null or has no letter is ``und`` with
    score 0, and so is every text if the model knows no language."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << SLOT_BITS, dtype=bool)
        for texts in batches:
            rows = texts.tolist()
            parts = [_score(rows[i:i + BATCH], shared.value, seen) for i in range(0, len(rows), BATCH)]
            yield pd.DataFrame({"lang": [n for p in parts for n in p[0]], "score": [s for p in parts for s in p[1]]},
                               index=texts.index)

    return score(F.col(text))


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose language is identified with at least ``min_score``,
    columns unchanged. Texts that are null or hold no letter go."""
    name = free_name(docs, "identified")
    found = docs.withColumn(name, predict(docs, model, text))
    return found.filter((F.col(name)["lang"] != UNKNOWN) & (F.col(name)["score"] >= min_score)).select(*docs.columns)
