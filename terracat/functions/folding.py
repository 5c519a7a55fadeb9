"""Full Unicode case folding, which the JVM's lower() does not give ('ß' and 'SS' are equal)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(texts: Column) -> Column:
    """Each text of an array of non-null texts, case-folded; a null array stays null."""

    @F.pandas_udf("array<string>")
    def fold(arrays: pd.Series) -> pd.Series:
        return pd.Series([None if a is None else [t.casefold() for t in a] for a in arrays], dtype=object)

    return fold(texts)
