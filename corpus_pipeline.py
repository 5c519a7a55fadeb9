"""The corpus pipeline: raw documents to piece ids, in five stages.

Every stage takes (spark, docs, folder) and returns a DataFrame that is written as Parquet
and read again as the next stage's ``docs``. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terracat.llm import stages
from terracat.session import run_folder
from terracat.sources.tables import read_table

STAGES = [
    ("identify_language", stages.identify_language),
    ("drop_boilerplate_lines", stages.drop_boilerplate_lines),
    ("drop_near_duplicates", stages.drop_near_duplicates),
    ("mix_sources", stages.mix_sources),
    ("encode_pieces", stages.encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents under ``folder``; each result goes to the shared
    scratch folder, so a lost executor or a failed stage costs one stage at most."""
    docs, out = read_table(spark, folder, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
