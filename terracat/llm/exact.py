"""Exact duplicates by content-defined chunk recipes.

A text is cut where its content says so: at the first end of a sentence or line after a
minimum length, at the latest after a maximum length. Each chunk is known by a 64-bit
identifier, and a document by its recipe, the ordered list of identifiers. Texts are equal
when their recipes are, so long documents are read once and never moved: only recipes and
digests travel, some eight bytes for every few hundred characters.

Identifiers are verified over the whole corpus: an identifier that stands for chunks with
different SHA-256 digests is ambiguous, and documents that use one are compared by the
digest of their text as well. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracat.llm.frames import kept


def recipes(docs: DataFrame, doc_id: str, text: str, least: int, most: int) -> DataFrame:
    """(doc_id, text_sha256, chunks) for every row: ``chunks`` holds (id, digest) in order."""
    cut = rf"(?s).{{{least},{most - 1}}}?[.!?\n]|.{{1,{most}}}"
    whole = F.coalesce(F.col(text), F.lit(""))
    chunks = F.transform(F.regexp_extract_all(whole, F.lit(cut), F.lit(0)),
                         lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")))
    return docs.select(F.col(doc_id).alias("doc_id"), F.sha2(whole, 256).alias("text_sha256"), chunks.alias("chunks"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 512,
                     most: int = 8192) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``: of equal
    texts the row with the largest doc_id stays.

    Null and empty texts are equal to each other. Rows that repeat a doc_id are counted one
    by one. A group of any size is only ever summed up: its counts combine before the
    shuffle, and the join back has one row for the group on one side.
    """
    found = kept(recipes(docs, doc_id, text, least, most))
    uses = found.select("doc_id", F.explode("chunks").alias("chunk")).select("doc_id", "chunk.id", "chunk.digest")
    ambiguous = uses.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")) \
        .filter("low <> high").select("id")
    unsure = kept(uses.join(ambiguous, "id").select(F.col("doc_id").alias("unsure_id")).distinct())
    keyed = found.select("doc_id", "text_sha256", F.col("chunks.id").alias("recipe"))
    if unsure.take(1):
        keyed = keyed.join(unsure, F.col("doc_id") == F.col("unsure_id"), "left") \
            .withColumn("proof", F.when(F.col("unsure_id").isNotNull(), F.col("text_sha256")).otherwise("")).drop("unsure_id")
    else:
        keyed = keyed.withColumn("proof", F.lit(""))
    groups = keyed.groupBy("recipe", "proof").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return keyed.join(groups, ["recipe", "proof"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
