"""Incremental ingest of landing files into the event and procedure logs.

A run is a Structured Streaming query with ``trigger(availableNow=True)``:
it processes every file not yet recorded in its checkpoint, appends the
flattened rows to a Parquet log through the file sink (whose manifest makes
each micro-batch land exactly once), records progress only after the write
commits, and stops. Running it again with no new files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators.flatten import tag_batch
from clickflow.plans.logs import click_event_log, procedure_log
from clickflow.schemas import BATCH_COLUMN, CLICK_SCHEMA, PROCEDURE_SCHEMA

# A thousand years.
ANY_AGE = "365000d"

FEEDS = {
    "click": (CLICK_SCHEMA, click_event_log),
    "procedure": (PROCEDURE_SCHEMA, procedure_log),
}


def landing_stream(
    spark: SparkSession,
    landing_root: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """Raw events of every folder under ``landing_root`` as a file stream,
    with the folder in ``partition_0``.

    A file counts as new by its path, however old its modification time: moved
    or copied files may keep an old one. For that the stream remembers every
    path it has seen. ``max_file_age`` bounds this memory, but files that are
    older than the newest one by more are then never read.
    """
    reader = spark.readStream.schema(schema).option("mode", "PERMISSIVE").option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return tag_batch(reader.json(f"{landing_root.rstrip('/')}/*/"))


def ingest_new_files(
    spark: SparkSession,
    landing_root: str,
    out_dir: str,
    checkpoint_dir: str,
    feed: str = "click",
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> None:
    """One ingest run: append the log rows of all new landing files to
    ``out_dir`` (partitioned by folder) and stop when caught up."""
    schema, transform = FEEDS[feed]
    log = transform(landing_stream(spark, landing_root, schema, max_files_per_trigger, max_file_age))
    query = (
        log.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy(BATCH_COLUMN)
        .trigger(availableNow=True)
        .start(out_dir)
    )
    query.awaitTermination()


def log_schema(spark: SparkSession, feed: str = "click") -> T.StructType:
    """The schema of a feed's log, with the folder column as text."""
    schema, transform = FEEDS[feed]
    raw = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.StringType(), True)])
    return transform(spark.createDataFrame([], raw)).schema


def ingested_log(spark: SparkSession, out_dir: str, feed: str = "click") -> DataFrame:
    """The ingested log as committed by the file sink (files of failed or
    unfinished batches are not part of it), read with its known schema so
    the folder stays text."""
    return spark.read.schema(log_schema(spark, feed)).parquet(out_dir)


def ingested_row_counts(spark: SparkSession, out_dir: str, feed: str = "click") -> DataFrame:
    """Rows of the ingested log per landing folder."""
    return ingested_log(spark, out_dir, feed).groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("row_count"))
