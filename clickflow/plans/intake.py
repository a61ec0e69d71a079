"""Take in raw collector lines and set aside those that cannot be read."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.flatten import tag_batch
from clickflow.operators.landing import landing_inventory
from clickflow.schemas import BATCH_COLUMN, CLICK_SCHEMA
from clickflow.sources.feeds import list_landing_files, read_click_events
from clickflow.sources.storage import read_back, write_batch
from clickflow.sources.workspace import new_run, publish_run

LOADED_TABLE = "events"
QUARANTINE_TABLE = "quarantine"


def raw_line_intake(spark: SparkSession, landing_root: str, out_root: str) -> DataFrame:
    """Read every landing folder's lines with the fixed click schema and store
    the events by folder; lines that aren't valid JSON are stored unchanged with
    their folder. A value of the wrong kind makes only its own field null.

    Each run stores both tables anew below ``out_root``, and ``published_run``
    finds the newest complete one. So after a damaged line is mended, a second
    run has it among the events and no longer in quarantine.

    Returns per folder the lines, those quarantined and loaded, loaded events
    without a context, and distinct message ids.
    """
    lines = tag_batch(spark.read.text(f"{landing_root.rstrip('/')}/*/")).withColumnRenamed("value", "line")
    readable = F.try_parse_json("line").isNotNull()
    events = lines.where(readable).select(F.from_json("line", CLICK_SCHEMA).alias("event"), BATCH_COLUMN).select("event.*", BATCH_COLUMN)
    run = new_run(out_root)
    write_batch(events, run, LOADED_TABLE, fmt="parquet")
    write_batch(lines.where(~readable), run, QUARANTINE_TABLE, fmt="parquet")
    publish_run(spark, run)

    events = read_back(spark, run, LOADED_TABLE, events.schema, fmt="parquet")
    loaded = events.groupBy(BATCH_COLUMN).agg(
        F.count("*").alias("loaded"), F.count_if(F.col("context").isNull()).alias("null_context"), F.countDistinct("messageId").alias("distinct_message_ids")
    )
    set_aside = read_back(spark, run, QUARANTINE_TABLE, lines.schema, fmt="parquet").groupBy(BATCH_COLUMN).agg(F.count("*").alias("quarantined"))
    both = loaded.join(set_aside, BATCH_COLUMN, "full").fillna(0)
    return both.select(BATCH_COLUMN, (F.col("loaded") + F.col("quarantined")).alias("lines"), "quarantined", "loaded", "null_context", "distinct_message_ids")


def landing_file_check(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per landing folder: the data files listed there and their size, and the
    events read from them. ``silent_files`` gave no readable event, which a
    count of files or bytes doesn't show.
    """
    files = list_landing_files(spark, landing_root)
    # files meet by folder and name; events carry the name as part of a URL
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    events = read_click_events(spark, landing_root).withColumn("file", name)
    readable = reduce(or_, [F.col(c).isNotNull() for c in CLICK_SCHEMA.names])
    per_file = events.groupBy(F.col(BATCH_COLUMN).alias("batch"), "file").agg(F.count("*").alias("events"), F.count_if(readable).alias("readable"))
    name = F.regexp_extract("path", r"[^/]*$", 0)
    found = files.select("batch", name.alias("file")).join(per_file, ["batch", "file"], "left").groupBy("batch")
    found = found.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("events"), F.count_if(F.coalesce("readable", F.lit(0)) == 0).alias("silent_files"))
    return landing_inventory(files).join(found, "batch").select("batch", "file_count", "total_kb", "events", "silent_files")
