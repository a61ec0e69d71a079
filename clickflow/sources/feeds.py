"""Readers of the raw feeds and of other inputs.

Raw feeds are JSON lines under ``<root>/<batch>/`` where ``batch`` is the
folder name (epoch milliseconds of the UTC midnight). They are read with
their fixed schema; the folder becomes ``partition_0``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators.flatten import tag_batch
from clickflow.schemas import AUDIT_SCHEMA, CLICK_SCHEMA, PROCEDURE_SCHEMA, WEATHER_SCHEMA
from clickflow.sources.workspace import path_exists


def _folders(root: str, batches: Sequence[str] | str | None) -> list[str]:
    root = root.rstrip("/")
    if batches is None:
        return [f"{root}/*/"]
    if isinstance(batches, str):
        batches = [batches]
    return [f"{root}/{b}/" for b in batches]


def read_json_feed(
    spark: SparkSession, root: str, schema: T.StructType, batches: Sequence[str] | str | None = None
) -> DataFrame:
    """Every file of the given folders (all folders by default) as JSON
    lines with ``schema``; ``partition_0`` is the folder each row came from.

    The reader runs in permissive mode: a broken line is an all-null row.
    """
    df = spark.read.schema(schema).option("mode", "PERMISSIVE").json(_folders(root, batches))
    return tag_batch(df)


def read_click_events(spark: SparkSession, root: str, batches: Sequence[str] | str | None = None) -> DataFrame:
    """Raw click events of one or more landing folders."""
    return read_json_feed(spark, root, CLICK_SCHEMA, batches)


def read_procedure_events(spark: SparkSession, root: str, batches: Sequence[str] | str | None = None) -> DataFrame:
    """Raw procedure events of one or more landing folders."""
    return read_json_feed(spark, root, PROCEDURE_SCHEMA, batches)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_yearly_csv(
    spark: SparkSession, root: str, year: int | str | None = None, schema: T.StructType | None = WEATHER_SCHEMA, line_breaks: bool = False
) -> DataFrame:
    """One year's CSV folder ``<root>/<year>/`` with a header row in each file;
    the year defaults to the current one, and ``"*"`` reads all. With
    ``schema=None`` types are inferred (an extra pass over the data). With
    ``line_breaks``, quoted text may hold line breaks and doubled quotes, and
    each file is read by one task."""
    year = year or _dt.date.today().year
    reader = spark.read.option("header", True)
    if line_breaks:
        reader = reader.options(multiLine=True, escape='"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(f"{root.rstrip('/')}/{year}/")


def list_landing_files(spark: SparkSession, root: str, batch: str | None = None) -> DataFrame:
    """Listing of a landing area as (batch, path, length).

    Only metadata columns are selected, so file contents are never read.
    With ``batch`` only that folder is listed (an absent folder lists
    nothing), which keeps a daily gate from listing the whole area.
    Spark's file listing skips empty files and names starting with '_' or
    '.', so what it lists are data files.
    """
    path = f"{root.rstrip('/')}/{batch}" if batch else root
    if batch and not path_exists(spark, path):
        empty = "batch string, path string, length bigint, modified_at timestamp"
        return spark.createDataFrame([], empty)
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "length", F.col("modificationTime").alias("modified_at"))
    )
    return df.select(
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("batch"), "path", "length", "modified_at"
    )


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """Stored audit rows from the files ending in '.json' under ``path``."""
    return (
        spark.read.schema(AUDIT_SCHEMA)
        .option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", True)
        .json(path)
    )


def read_check_files(spark: SparkSession, root: str, batch_pattern: str = r"/(\d{13})/") -> DataFrame:
    """Stored check files (JSON lines of ``metric`` and ``value``, as daily
    runs wrote them) as (file, line, batch, metric, value) rows.

    Only files ending in '.json' are read. Each check file is a handful of
    lines, so a file is read whole and split, which keeps each line's
    0-based position; blank lines are skipped. The batch is the folder in
    the path that matches ``batch_pattern`` (epoch milliseconds by default).
    """
    files = (
        spark.read.option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", True)
        .text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file"), F.col("value"))
    )
    lines = files.select("file", F.posexplode(F.split(F.col("value"), "\n")).alias("line", "text"))
    parsed = F.from_json(F.col("text"), "metric string, value bigint")
    return lines.where(F.trim(F.col("text")) != "").select(
        "file",
        F.col("line").cast("int").alias("line"),
        F.regexp_extract(F.col("file"), batch_pattern, 1).alias("batch"),
        parsed.getField("metric").alias("metric"),
        parsed.getField("value").alias("value"),
    )
