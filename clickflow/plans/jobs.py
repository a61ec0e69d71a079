"""The daily jobs: build, store, read back and audit.

Every job writes tables partitioned by landing folder, and running a batch again
replaces exactly that batch's output. Several folders can go through one job in a single pass (a
backfill), with sessions restarting per folder as the daily run has them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.time import DAY_MILLIS, batch_calendar, next_batch
from clickflow.operators.audit import (
    audit_report,
    distinct_key_count,
    label_audit_rows,
    reconcile,
    reconcile_batch,
)
from clickflow.operators.landing import batch_readiness, inventory_columns, landing_inventory
from clickflow.plans.logs import CLICK_LOG_SOURCE, click_event_log, procedure_log
from clickflow.plans.sessions import session_table
from clickflow.schemas import AUDIT_SCHEMA, BATCH_COLUMN, CLICK_SCHEMA, PROCEDURE_SCHEMA
from clickflow.sources.feeds import read_click_events, read_procedure_events
from clickflow.sources.storage import COMPRESSED, JSON_OPTIONS, read_back, write_batch
from clickflow.sources.workspace import current_state, passing_dir, path_exists, record_state

AUDIT_COLUMNS = ["batch", "table_name", "side", "metric", "value"]
LOG_TABLE = "log"
SESSION_TABLE = "log_session"
AUDIT_TABLE = "audit"
CONTEXT_LOG_TABLE = "log_with_context"
CONTEXT_AUDIT_TABLE = "log_with_context_audit"
PROCEDURE_TABLE = "procedure_log"


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _raw_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.StringType(), True)])


def read_folders(spark: SparkSession, root: str, batches: Sequence[str], schema: T.StructType) -> DataFrame:
    """Raw events of the folders that exist; an absent folder reads as no rows."""
    present = [b for b in batches if path_exists(spark, f"{root.rstrip('/')}/{b}")]
    if not present:
        return _empty(spark, _raw_schema(schema))
    if schema is CLICK_SCHEMA:
        return read_click_events(spark, root, present)
    return read_procedure_events(spark, root, present)


def _audit_schema() -> T.StructType:
    return T.StructType([*AUDIT_SCHEMA.fields])


def run_click_batches(spark: SparkSession, raw: DataFrame, out_root: str, fmt: str = "json") -> DataFrame:
    """The daily click job over the folders present in ``raw``.

    Writes the event log and the per-folder session table, reads both back
    with their known schemas, and stores ten count-audit rows per folder.
    Returns the stored audit rows; a folder with no rows writes nothing.
    Tables are stored as JSON lines unless ``fmt`` names another format.
    """
    # The input is read once for the log, and once for the few columns that
    # sessions and counts need; only these are kept, as files, since Spark shuffles
    # a table in memory anew for each branch of the session plan. Sessions are
    # written and then counted for the audit, so they are kept, too.
    with passing_dir(spark, "click-keys") as path:
        keys = raw.select("anonymousId", "timestamp", "messageId", BATCH_COLUMN)
        keys.write.option("compression", "zstd").parquet(path)
        narrow = spark.read.schema(keys.schema).parquet(path)
        present = sorted(r[0] for r in narrow.select(BATCH_COLUMN).distinct().collect())
        if not present:
            return _empty(spark, _audit_schema())
        only = present[0] if len(present) == 1 else None
        log = click_event_log(raw)
        write_batch(log, out_root, LOG_TABLE, fmt, only, scattered=False)
        sessions = session_table(narrow, scope=(BATCH_COLUMN,)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(sessions, out_root, SESSION_TABLE, fmt, only)
            log_back = read_back(spark, out_root, LOG_TABLE, log.schema, present, fmt=fmt)
            ses_back = read_back(spark, out_root, SESSION_TABLE, sessions.schema, present, fmt=fmt)
            audit = reconcile_batch(narrow, log_back, sessions, ses_back, by=[BATCH_COLUMN])
            audit = audit.select(F.col(BATCH_COLUMN).alias("batch"), "table_name", "side", "metric", "value", BATCH_COLUMN)
            write_batch(audit.coalesce(1), out_root, AUDIT_TABLE, fmt, only, plain=True, scattered=False)
        finally:
            sessions.unpersist()
    return read_back(spark, out_root, AUDIT_TABLE, _audit_schema(), present, fmt=fmt).select(*AUDIT_COLUMNS)


def daily_click_batch(
    spark: SparkSession, landing_root: str, out_root: str, batch: str, fmt: str = "json"
) -> DataFrame:
    """One day's click job: read the folder with the fixed click schema, then
    ``run_click_batches``."""
    return run_click_batches(spark, read_folders(spark, landing_root, [batch], CLICK_SCHEMA), out_root, fmt)


def run_daily(
    spark: SparkSession,
    files: DataFrame,
    landing_root: str,
    out_root: str,
    batch: str,
    procedure_root: str | None = None,
) -> DataFrame:
    """The whole daily run for one folder: gate it on the landing listing,
    then run the click job (and the procedure job when its landing area is
    given). A folder that is not ready is not processed: no rows return.
    """
    if not is_ready(files, batch):
        return _empty(spark, _audit_schema())
    audit = daily_click_batch(spark, landing_root, out_root, batch)
    if procedure_root is not None:
        procedure_batch_job(spark, read_folders(spark, procedure_root, [batch], PROCEDURE_SCHEMA), out_root, batch)
    return audit


def click_log_audit_job(
    spark: SparkSession, raw: DataFrame, out_root: str, batch: str, fmt: str = "json"
) -> DataFrame:
    """The event-log job: the log keeping the ``context`` struct, written for
    the batch, read back, with six count-audit rows (zeros for no input)."""
    log = click_event_log(raw, keep_context=True).withColumn(BATCH_COLUMN, F.lit(batch))
    write_batch(log, out_root, CONTEXT_LOG_TABLE, fmt, batch)
    back = read_back(spark, out_root, CONTEXT_LOG_TABLE, log.schema, [batch], fmt=fmt)
    audit = reconcile(log, back).select(F.lit(batch).alias("batch"), "table_name", "side", "metric", "value")
    write_batch(audit.coalesce(1), out_root, CONTEXT_AUDIT_TABLE, fmt, batch, plain=True)
    stored = read_back(spark, out_root, CONTEXT_AUDIT_TABLE, _audit_schema(), [batch], fmt=fmt)
    return stored.select(*AUDIT_COLUMNS)


def procedure_batch_job(
    spark: SparkSession, raw: DataFrame, out_root: str, batch: str, fmt: str = "json"
) -> DataFrame:
    """The second-feed job: the folder's procedure log, stored under the
    batch. No input rows: nothing is written and no rows return."""
    log = procedure_log(raw, batch=batch)
    if raw.isEmpty():
        return _empty(spark, log.schema)
    write_batch(log, out_root, PROCEDURE_TABLE, fmt, batch)
    return read_back(spark, out_root, PROCEDURE_TABLE, log.schema, [batch], fmt=fmt)


def landing_gate(files: DataFrame, batch: str) -> DataFrame:
    """Exactly one row for ``batch``: data-file count, KB and ``ready``, also
    when the folder is absent from the listing."""
    one = files.where(F.col("batch") == F.lit(batch)).agg(*inventory_columns())
    return one.select(F.lit(batch).alias("batch"), "file_count", "total_kb", (F.col("file_count") > 0).alias("ready"))


def is_ready(files: DataFrame, batch: str) -> bool:
    """The gate's decision for one folder."""
    return bool(landing_gate(files, batch).first()["ready"])


def readiness(spark: SparkSession, files: DataFrame, first: str, last: str) -> DataFrame:
    """Every expected daily folder from ``first`` to ``last`` with its
    inventory and ready flag."""
    return batch_readiness(landing_inventory(files), batch_calendar(spark, first, last))


def click_batch_backfill(
    spark: SparkSession, files: DataFrame, landing_root: str, out_root: str, first: str, last: str
) -> DataFrame:
    """Run the daily click job for every ready folder from ``first`` to
    ``last`` in one pass. Not-ready folders are skipped; each processed
    folder's outputs replace only its own partitions."""
    ready = [r["batch"] for r in readiness(spark, files, first, last).where("ready").select("batch").collect()]
    raw = read_folders(spark, landing_root, ready, CLICK_SCHEMA)
    return run_click_batches(spark, raw, out_root)


def daily_cursor_runs(
    spark: SparkSession,
    files: DataFrame,
    landing_root: str,
    out_root: str,
    state_dir: str,
    start: str,
    runs: int,
) -> DataFrame:
    """Scheduled day-by-day runs driven by a stored folder cursor.

    Each run looks only at the cursor's folder. A ready folder is processed
    by the daily job and, only after that succeeds, the cursor moves one day
    on; otherwise the cursor stays and the next run retries the folder. A
    restarted schedule resumes from the stored cursor.
    """
    cursor_path = f"{state_dir.rstrip('/')}/cursor"
    cursor = (current_state(spark, cursor_path) or start).strip()
    last = str(int(cursor) + runs * DAY_MILLIS)
    flags = {r["batch"]: bool(r["ready"]) for r in readiness(spark, files, cursor, last).collect()}
    rows = []
    for run in range(1, runs + 1):
        batch = cursor
        ready = flags.get(batch, False)
        if ready:
            daily_click_batch(spark, landing_root, out_root, batch)
            cursor = next_batch(batch)
            record_state(spark, cursor_path, cursor)
        rows.append((run, batch, ready, cursor))
    schema = "run int, batch string, ready boolean, cursor_after string"
    return spark.createDataFrame(rows, schema)


def audit_check(spark: SparkSession, audit_rows: DataFrame, batch: str, state_dir: str | None = None) -> DataFrame:
    """After a daily run: the batch's stored audit side by side, with the
    next folder to process. The cursor (in ``state_dir``) is recorded only
    once the report has been produced, and stays when there is no audit."""
    labelled = label_audit_rows(audit_rows.where(F.col("batch") == F.lit(batch)))
    report = audit_report(labelled).withColumn("next_batch", F.lit(next_batch(batch)))
    if state_dir is None:
        return report
    rows = report.collect()
    if rows:
        record_state(spark, f"{state_dir.rstrip('/')}/cursor", next_batch(batch))
    return spark.createDataFrame(rows, report.schema)


def _new_output(out_root: str, table: str) -> str:
    """A new folder for one whole-table write: earlier outputs are never
    overwritten, each run writes beside them."""
    return f"{out_root.rstrip('/')}/{table}/run-{uuid.uuid4().hex[:12]}"


def log_reconcile(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """The event log with context over all input, written, read back with
    its known schema, and audited in six rows."""
    log = click_event_log(raw, keep_context=True)
    path = _new_output(out_root, CONTEXT_LOG_TABLE)
    log.write.options(**COMPRESSED).json(path)
    back = spark.read.options(**JSON_OPTIONS).schema(log.schema).json(path)
    return reconcile(log, back)


def batch_reconcile(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Raw input against the stored event log, and the continuous session
    table against its stored copy: ten audit rows."""
    log = click_event_log(raw)
    write_batch(raw.select(*CLICK_LOG_SOURCE), out_root, LOG_TABLE, build=click_event_log)
    # Sessions are written and then counted; keep them rather than
    # sessionizing the input twice, and store the ten rows before releasing.
    sessions = session_table(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        path = _new_output(out_root, SESSION_TABLE)
        sessions.write.options(**COMPRESSED).json(path)
        log_back = read_back(spark, out_root, LOG_TABLE, log.schema)
        ses_back = spark.read.options(**JSON_OPTIONS).schema(sessions.schema).json(path)
        audit_path = _new_output(out_root, AUDIT_TABLE)
        audit = reconcile_batch(raw, log_back, sessions, ses_back)
        audit.coalesce(1).write.options(**JSON_OPTIONS).json(audit_path)
    finally:
        sessions.unpersist()
    return spark.read.schema(audit.schema).options(**JSON_OPTIONS).json(audit_path)


def batch_write_readback(spark: SparkSession, raw: DataFrame, out_root: str, fmt: str = "json") -> DataFrame:
    """Store the event log partitioned by folder, read it back with its known
    schema, and count rows and distinct message ids per folder."""
    log = click_event_log(raw)
    write_batch(raw.select(*CLICK_LOG_SOURCE), out_root, LOG_TABLE, fmt=fmt, build=click_event_log)
    back = read_back(spark, out_root, LOG_TABLE, log.schema, fmt=fmt)
    return back.groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("row_count"), distinct_key_count("messageId").alias("distinct_message_ids")
    )


__all__ = [
    "audit_check",
    "batch_reconcile",
    "batch_write_readback",
    "click_batch_backfill",
    "click_log_audit_job",
    "daily_click_batch",
    "daily_cursor_runs",
    "landing_gate",
    "log_reconcile",
    "procedure_batch_job",
    "read_folders",
    "readiness",
    "run_click_batches",
    "run_daily",
]
