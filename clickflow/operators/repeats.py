"""Rows whose key occurs more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of keys that occur more than once; a key with a null has none.

    The search for repeats shuffles the key columns only.
    """
    found = df.select(*keys).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return df.join(found.where("n > 1").drop("n"), list(keys), "left_semi")
