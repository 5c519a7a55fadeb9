"""Text jobs over the tables under a folder: each takes (spark, folder) and returns all its rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.llm import exact, jaccard, language, mixing, neighbours, passages, pieces, simhash, toxicity
from terracat.sources.tables import read_table

#: What exact_duplicate_groups returns, for DuckDB.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

DROPOUT = 0.1
SEED = 42


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select(*columns)


def remainder(doc_id: str, parts: int) -> F.Column:
    """The share a document falls in, by the CRC of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, with
    sources weighted 5, 2, 1 in turn and none repeated more than twice."""
    mixed = mixing.mix(_documents(spark, folder, "doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every text with merge-dropout, and whether they decode to it again."""
    vocab = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(_documents(spark, folder, "doc_id", "text"), vocab, dropout=DROPOUT, seed=SEED)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document of its group."""
    groups = simhash.near_duplicates(_documents(spark, folder, "doc_id", "text"))
    return groups.select("doc_id", simhash.as_hex(F.col("code")).alias("fingerprint"), "component_id")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, folder, "doc_id", "text", "lang").withColumn("held_out", remainder("doc_id", 3) == 1)
    model = language.fit(docs.filter(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.predict(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, folder, "doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(remainder("doc_id", 5) != 0)
    score = toxicity.toxicity(docs, F.col("text"), toxicity.fit(docs, labels))
    scored = docs.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document with the same text that stays."""
    return exact.exact_duplicates(_documents(spark, folder, "doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the strings of 200 bytes that occur elsewhere too."""
    return passages.drop_repeats(_documents(spark, folder, "doc_id", "text")).drop("kept_bytes")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of five-word shingles and the smallest document of those that share
    four fifths of them."""
    return jaccard.near_duplicates(_documents(spark, folder, "doc_id", "text"))
