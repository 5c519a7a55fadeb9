"""Small helpers shared by the text operators: free column names, shared checkpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracat.session import checkpoint_root

#: White space that separates words: the six ASCII characters, and nothing else.
WORD = r"[^\x20\x09-\x0D]+"


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use yet, whatever the case of its names."""
    taken = {c.lower() for c in df.columns}
    name, n = stem, 0
    while name.lower() in taken:
        n += 1
        name = f"{stem}_{n}"
    return name


def kept(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder: later steps read the files,
    so costly columns are computed once and a lost executor loses nothing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def joinable(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is, for a
    shuffled join. For narrow tables: it is counted first."""
    return F.broadcast(df) if len(df.select(F.lit(1)).limit(rows + 1).groupBy().count().filter(F.col("count") <= rows).take(1)) else df


def count_words(text: Column) -> Column:
    """Number of words of ``text``; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
