"""Text search over features: substring keywords, typo-tolerant weighted
fields, trigram similarity, token matching and localized titles.

Tokenisation and matching are higher-order array expressions evaluated in the
JVM; the query side (tokens, trigrams) is prepared once on the driver.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split rule for "anything not a letter or digit" (Unicode classes).
NON_ALNUM = r"[^\p{L}\p{N}]+"
_PY_NON_ALNUM = re.compile(r"[\W_]+", re.UNICODE)


def tokens(text: Column, split_regex: str = NON_ALNUM) -> Column:
    """Lower-cased tokens of a text column, empty tokens removed."""
    return F.filter(F.split(F.lower(text), split_regex), lambda t: t != "")


def query_tokens(q: str) -> list[str]:
    return [t for t in _PY_NON_ALNUM.split(q.lower()) if t]


def typo_budget(token: str) -> int:
    """Edit distance allowed for a query token: 0 below 3 chars, 1 up to 5, else 2."""
    n = len(token)
    return 0 if n < 3 else 1 if n <= 5 else 2


def fuzzy_field_score(field_tokens: Column, q_tokens: list[str], boost: float) -> Column:
    """boost x number of query tokens within their typo budget of some field token."""
    def near(q: str):
        budget = typo_budget(q)
        return lambda t: F.levenshtein(t, F.lit(q), budget) >= 0

    hits = [F.when(F.coalesce(F.exists(field_tokens, near(q)), F.lit(False)), 1).otherwise(0) for q in q_tokens]
    return F.lit(float(boost)) * reduce(lambda a, b: a + b, hits, F.lit(0))


def trigrams_py(text: str) -> list[str]:
    out = set()
    for w in _PY_NON_ALNUM.split(text.lower()):
        if w:
            p = "  " + w + " "
            out.update(p[i:i + 3] for i in range(len(p) - 2))
    return sorted(out)


def trigrams(text: Column) -> Column:
    """Set of padded word trigrams (two spaces before, one after each word)."""
    words = tokens(text)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(padded, lambda p: F.transform(
        F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)))
    return F.array_distinct(F.flatten(grams))


def trigram_similarity(text: Column, query: str) -> Column:
    q = F.array(*[F.lit(g) for g in trigrams_py(query)])
    a = trigrams(text)
    union = F.size(F.array_union(a, q))
    return F.when(union > 0, F.size(F.array_intersect(a, q)) / union).otherwise(F.lit(0.0))


def contains_ci(value: Column, q: str) -> Column:
    """Case-insensitive literal substring test (Unicode lower-case of both sides)."""
    return F.coalesce(F.locate(q.lower(), F.lower(value)) > 0, F.lit(False))


def localize(m: Column, lang: str, fallback: str = "en") -> Column:
    """struct<title, lang>: requested language, else fallback, else first non-empty entry."""
    kept = F.map_filter(m, lambda k, v: v.isNotNull() & (v != ""))
    first = F.element_at(F.map_entries(kept), 1)
    chosen = (F.when(F.element_at(kept, F.lit(lang)).isNotNull(),
                     F.struct(F.element_at(kept, F.lit(lang)).alias("title"), F.lit(lang).alias("lang")))
              .when(F.element_at(kept, F.lit(fallback)).isNotNull(),
                    F.struct(F.element_at(kept, F.lit(fallback)).alias("title"), F.lit(fallback).alias("lang")))
              .when(F.size(kept) > 0, F.struct(first["value"].alias("title"), first["key"].alias("lang"))))
    return chosen
