"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set when more than half of the hashes of a text's word shingles have
it. Two fingerprints that differ in at most ``distance`` bits link their documents.

Links are found by the pigeonhole rule. The 64 bits are cut into ``distance + 2`` blocks;
two fingerprints within the distance agree in at least two whole blocks, so joining on
every pair of blocks meets all of them, and the Hamming distance of each pair met is then
checked. Only distinct fingerprints take part, and documents join by their fingerprint at
the end, so exact copies cost nothing here.

A pair of blocks that very many distinct fingerprints share would bring as many pairs as
the square of their number. Those fingerprints are cut finer instead of paired: each names
the codes reached by flipping up to ``distance / 2`` of its bits, and fingerprints that
name the same code are within the distance of each other. Each then links to the smallest
one of its code only, which leaves the same components with a link count in proportion to
the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracat.llm.components import components
from terracat.llm.frames import free_name, kept

SEED = 42
STEP = 1 << 16
#: Distinct fingerprints in one pair of blocks above which they are not paired.
CROWD = 64


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The SimHash of ``text``: ASCII letters lower-cased, words split at ASCII white space,
    shingles joined by one blank, XXH64 with seed 42. A shorter text is one shingle; a text
    without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist()
    counts, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_digest
    for at in range(0, n, STEP):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + STEP], ends[at:at + STEP], strict=True)])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of each whole text as a long (its 64 bits)."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in texts], index=texts.index, dtype="int64")

    return hashed(text)


def as_hex(code: Column) -> Column:
    return F.lpad(F.lower(F.hex(code)), 16, "0")


def _mask(first: int, last: int) -> int:
    """Bits first..last-1 as a signed 64-bit number."""
    return int.from_bytes((((1 << last) - 1) ^ ((1 << first) - 1)).to_bytes(8, "big"), "big", signed=True)


def links(codes: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) between the distinct values of the long column ``code`` whose components
    are those of all pairs within ``distance`` bits."""
    count = distance + 2
    cuts = [64 * i // count for i in range(count + 1)]
    blocks = [_mask(cuts[i], cuts[i + 1]) for i in range(count)]
    keys = [blocks[i] | blocks[j] for i, j in combinations(range(count), 2)]
    keyed = codes.select("code", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(k)) for k in keys])).alias("pair", "bits"))
    sizes = keyed.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = keyed.join(sizes, ["pair", "bits"])
    few = met.filter(F.col("n") <= CROWD).select("pair", "bits", "code")
    near = few.withColumnRenamed("code", "a").join(few.withColumnRenamed("code", "b"), ["pair", "bits"]) \
        .filter((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")
    crowded = met.filter(F.col("n") > CROWD).select("code").distinct()
    flips = [0]
    for size in range(1, distance // 2 + 1):
        flips += [int.from_bytes(sum(1 << b for b in some).to_bytes(8, "big"), "big", signed=True)
                  for some in combinations(range(64), size)]
    named = crowded.select("code", F.explode(F.array(*[F.col("code").bitwiseXOR(F.lit(f)) for f in flips])).alias("via"))
    least = named.groupBy("via").agg(F.min("code").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    starred = named.join(least, "via").filter("code <> b").select(F.col("code").alias("a"), "b")
    return near.union(starred).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    distance: int = 2) -> DataFrame:
    """(doc_id, code, component_id) for every row of ``docs``; ``component_id`` is the smallest
    doc_id that can be reached over links, the row's own included.

    Null and empty texts have code 0 and link like others. Rows that repeat a doc_id are
    answered one by one. ``distance`` must be even, as halves of it meet in the middle.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    coded = kept(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("code")))
    first = coded.groupBy("code").agg(F.min("doc_id").alias("least"))
    groups = components(links(first.select("code"), distance))
    joined = first.join(groups, first["code"] == groups["node"], "left") \
        .select("code", "least", F.coalesce("root", "code").alias("root"))
    ids = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    return coded.join(joined.join(ids, "root").select("code", "component_id"), "code") \
        .select("doc_id", "code", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                         distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id. Columns
    stay as they are; rows that repeat a doc_id stay or go together."""
    name = free_name(docs, "dropped_id")
    groups = near_duplicates(docs, doc_id, text, shingle_words, distance)
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(dropped, F.col(doc_id) == F.col(name), "left_anti")
