"""Flattening nested events into named top-level columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.schemas import BATCH_COLUMN


def flatten_fields(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select each output name from a column or a nested path, in mapping order.

    Output names are explicit because the aliases are irregular
    (``properties.button.hospital[0]`` is ``properties_button_hospital_num``).
    Whole structs can be kept beside their leaves by mapping a name to the
    struct column itself.
    """
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def tag_batch(df: DataFrame, batch: str | None = None) -> DataFrame:
    """Give every row its landing folder in ``partition_0``.

    With ``batch`` the folder is a literal; without, it comes from the file
    each row was read from (the parent folder of the file), unless the frame
    already has the column.
    """
    if batch is not None:
        return df.withColumn(BATCH_COLUMN, F.lit(str(batch)))
    if BATCH_COLUMN in df.columns:
        return df
    # plain cuts, since a pattern would search the long path anew for every row
    return df.withColumn(BATCH_COLUMN, F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1))
