"""Small hand-built inputs for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickflow.schemas import BATCH_COLUMN, CLICK_SCHEMA, PROCEDURE_SCHEMA


def _fill(schema: T.StructType, rec: dict | None):
    if rec is None:
        return None
    out = []
    for f in schema.fields:
        v = rec.get(f.name)
        if isinstance(f.dataType, T.StructType):
            v = _fill(f.dataType, v)
        out.append(v)
    return tuple(out)


def click_rows(spark: SparkSession, records: list[dict], batch: str = "1704067200000") -> DataFrame:
    """Raw click events from partial records; missing fields are null and a
    record without its own folder gets ``batch``."""
    schema = T.StructType([*CLICK_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.StringType(), True)])
    rows = [_fill(schema, {BATCH_COLUMN: batch, **r}) for r in records]
    return spark.createDataFrame(rows, schema)


def procedure_rows(spark: SparkSession, records: list[dict], batch: str = "1704067200000") -> DataFrame:
    """Raw procedure events from partial records, like ``click_rows``."""
    schema = T.StructType([*PROCEDURE_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.StringType(), True)])
    rows = [_fill(schema, {BATCH_COLUMN: batch, **r}) for r in records]
    return spark.createDataFrame(rows, schema)
