"""Stages of a corpus pipeline: each takes (spark, docs, folder) and returns what it keeps.

``docs`` has the columns of the documents table, further ones are carried along.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.llm import language, lines, mixing, pieces, simhash
from terracat.llm.queries import DROPOUT, SEED


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is identified; those without letters or text go."""
    return language.keep_identified(docs, language.fit(docs))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take recurring template lines out of the texts; ``n_chars`` follows the text."""
    cleaned = lines.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop and repeat documents so that the sources reach their target weights."""
    return mixing.apply_mix(docs, mixing.mix(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document, with merge-dropout."""
    vocab = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(docs.select("doc_id", "source", "text"), vocab, dropout=DROPOUT, seed=SEED)
