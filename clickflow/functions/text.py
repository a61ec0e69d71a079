"""Text clean-up helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.nested import as_column


# What may surround a value: spaces, tabs and line breaks.
BLANKS = " \t\n\x0b\f\r"


def strip_blanks(text: Column | str) -> Column:
    """The text without surrounding spaces, tabs and line breaks."""
    return F.btrim(as_column(text), F.lit(BLANKS))


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalize_nfc(text: Column | str) -> Column:
    """Unicode NFC form of the text (Spark has no built-in normalizer).

    Runs as an Arrow-batched pandas UDF, so apply it after filters and
    projections have cut the rows and columns down.
    """
    return _nfc(as_column(text))


def strip_leading_zeros(text: Column | str) -> Column:
    """Drop leading zeros of an all-digit text, keeping one '0'."""
    text = as_column(text)
    stripped = F.regexp_replace(text, r"^0+", "")
    return F.when(
        text.rlike(r"^[0-9]+$"), F.when(stripped == "", F.lit("0")).otherwise(stripped)
    ).otherwise(text)
