"""Running counts over the click feed read as a stream.

State lives in Spark's state store under each query's checkpoint. Every
trigger writes the query's complete output as a new snapshot keyed by its
batch id (a replayed batch rewrites only its own snapshot). A snapshot becomes
current once it is written in full, and readers take the current one, so a restarted query resumes from its last committed
state without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.time import parse_instant
from clickflow.schemas import BATCH_COLUMN, CLICK_SCHEMA
from clickflow.sources.workspace import current_state, record_state
from clickflow.streaming.ingest import landing_stream


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={batch_id}")
        record_state(batch.sparkSession, f"{path}-complete", str(batch_id))

    return write


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot written by a query's triggers."""
    return spark.read.parquet(f"{path}/epoch={current_state(spark, f'{path}-complete')}")


def _run_complete(agg: DataFrame, checkpoint_dir: str, result_dir: str) -> None:
    query = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_snapshot_writer(result_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def folder_counts_run(spark: SparkSession, landing_root: str, state_dir: str) -> None:
    """One run of the per-folder counters.

    Two stateful queries share the stream: one keeps rows and null ids per
    folder, the other drops repeated (folder, id) pairs and counts what is
    left, which is the exact number of distinct ids. Both hold only what
    exact counting needs: one row per folder, and the set of seen ids.
    """
    state_dir = state_dir.rstrip("/")
    raw = landing_stream(spark, landing_root, CLICK_SCHEMA)
    totals = raw.groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("messageId").isNull()).alias("null_ids")
    )
    distinct = (
        raw.where(F.col("messageId").isNotNull())
        .select(BATCH_COLUMN, "messageId")
        .dropDuplicates([BATCH_COLUMN, "messageId"])
        .groupBy(BATCH_COLUMN)
        .agg(F.count(F.lit(1)).alias("distinct_ids"))
    )
    _run_complete(totals, f"{state_dir}/totals-checkpoint", f"{state_dir}/totals")
    _run_complete(distinct, f"{state_dir}/distinct-checkpoint", f"{state_dir}/distinct")


def folder_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current per-folder rows, null ids and distinct ids."""
    state_dir = state_dir.rstrip("/")
    totals = latest_snapshot(spark, f"{state_dir}/totals")
    distinct = latest_snapshot(spark, f"{state_dir}/distinct")
    j = totals.join(distinct, BATCH_COLUMN, "left")
    return j.select(BATCH_COLUMN, "rows", "null_ids", F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"))


def session_window_run(
    spark: SparkSession,
    landing_root: str,
    state_dir: str,
    gap_seconds: int = 1800,
    bucket_seconds: int = 3600,
) -> None:
    """One run of the streaming session counter: gap-based session windows
    per visitor, kept in the state store with no watermark, so late events
    still merge into (or split) the right sessions.

    A session splits where the gap to the previous event is ``gap_seconds``
    or more at full precision. Spark merges two events exactly one window
    gap apart, so the window gap is one microsecond shorter.

    The windows are grouped by visitor and hour bucket rather than by
    visitor alone, so a crawler's events spread over many state partitions;
    ``session_window_result`` joins sessions that cross a bucket edge.
    """
    state_dir = state_dir.rstrip("/")
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    raw = landing_stream(spark, landing_root, CLICK_SCHEMA)
    ev = raw.select("anonymousId", parse_instant("timestamp").alias("event_at")).where(
        F.col("anonymousId").isNotNull() & F.col("event_at").isNotNull()
    )
    bucket = F.floor(F.unix_seconds("event_at") / F.lit(bucket_seconds)).alias("bucket")
    sessions = ev.groupBy("anonymousId", bucket, F.session_window("event_at", gap).alias("session")).agg(
        F.count(F.lit(1)).alias("events")
    )
    _run_complete(sessions, f"{state_dir}/sessions-checkpoint", f"{state_dir}/sessions")


def session_window_result(spark: SparkSession, state_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per visitor from the latest complete snapshot.

    Within a bucket the windows are the sessions. Between a visitor's
    consecutive non-empty buckets, the last session of one and the first of
    the next are one session when the gap between their events is under
    ``gap_seconds``. Both steps run on one row per (visitor, bucket), so no
    visitor's sessions meet in one task.
    """
    s = latest_snapshot(spark, f"{state_dir.rstrip('/')}/sessions")
    window_us = gap_seconds * 1_000_000 - 1
    per_bucket = s.groupBy("anonymousId", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.unix_micros(F.col("session.start"))).alias("first_us"),
        (F.max(F.unix_micros(F.col("session.end"))) - F.lit(window_us)).alias("last_us"),
    )
    prev_last = F.lag("last_us").over(Window.partitionBy("anonymousId").orderBy("bucket"))
    joined = (F.col("first_us") - prev_last) < F.lit(gap_seconds * 1_000_000)
    return (
        per_bucket.withColumn("joined", F.coalesce(joined, F.lit(False)))
        .groupBy("anonymousId")
        .agg((F.sum("n") - F.count_if("joined")).alias("session_count"))
    )
