"""The continuous session table, maintained one landing folder at a time.

Sessions are computed per (visitor, time bucket) and chained across a
visitor's buckets by a small per-bucket summary (see
``clickflow.operators.sessions``). That split makes the table incremental:

* a run appends the new folder's events to an event state partitioned by
  bucket day, so later runs can read back just the buckets they touch;
* only the buckets that received events are re-sorted (old and new events
  of those buckets together), giving new bucket summaries and the events
  that can open a session there, stored as a new version of those buckets;
* for every visitor seen in the folder, the per-bucket summaries are chained
  again (one row per bucket, cheap even for a crawler) and the visitor's
  session rows are rebuilt from the stored opening candidates and stored
  under the run;
* every other visitor keeps the rows of the run that last rebuilt it, so a
  run writes only what changed and the table is read as the newest rows per
  visitor.

So a late row, even one with a clock years off, re-sorts one bucket rather
than the visitor's whole history, yet the table equals a full recomputation:
sessions may be renumbered or split exactly as they would be. Every piece of
state a run writes is keyed by its run number, and the run is recorded as
current only after all of it is written, so a stopped run is simply redone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.operators import sessions as op
from clickflow.plans.sessions import EVENT_AT, TIEBREAK, VISITOR, session_events, session_table_from_events
from clickflow.schemas import BATCH_COLUMN
from clickflow.sources.storage import split_by_folder
from clickflow.sources.workspace import current_state, record_state

_DAY = "__sess_day"
_RUN = "__sess_run"
_KEYS = op.bucket_key_names(1)
_K, _KN, _B = _KEYS


def _paths(state_dir: str) -> dict[str, str]:
    s = state_dir.rstrip("/")
    return {n: f"{s}/{n}" for n in ("events", "summary", "candidates", "sessions", "visitors", "folders", "current")}


def _overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _state_of(spark: SparkSession, p: dict[str, str]) -> tuple[int, str, int] | None:
    """(last recorded run, its folder, first run still read)."""
    cur = current_state(spark, p["current"])
    if not cur:
        return None
    parts = cur.split()
    return int(parts[0]), parts[1], int(parts[2]) if len(parts) > 2 else 1


def _runs(df: DataFrame, floor: int, run: int) -> DataFrame:
    """Rows written by runs ``floor``..``run``: older ones were compacted
    away, later ones belong to a run that was never recorded."""
    return df.where((F.col(_RUN) >= floor) & (F.col(_RUN) <= run))


def current_sessions(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The session table as of the last complete run, or None before the
    first run.

    Each run stores the full session rows of the visitors it rebuilt; a
    visitor's rows are those of the newest recorded run that rebuilt it.
    Rows of a run that never got recorded are ignored.
    """
    p = _paths(state_dir)
    state = _state_of(spark, p)
    if state is None:
        return None
    return _newest_sessions(spark, p, state[0], state[2]).drop(_K, _KN, _RUN)


def _newest_sessions(spark: SparkSession, p: dict[str, str], run: int, floor: int) -> DataFrame:
    stored = _runs(spark.read.parquet(p["sessions"]), floor, run)
    rebuilt = _runs(spark.read.parquet(p["visitors"]), floor, run)
    newest = rebuilt.groupBy(_K, _KN).agg(F.max(_RUN).alias(_RUN))
    return stored.join(newest, on=[_K, _KN, _RUN], how="left_semi")


def processed_folders(spark: SparkSession, state_dir: str) -> str | None:
    """The last folder the stored state includes."""
    state = _state_of(spark, _paths(state_dir))
    return state[1] if state else None


_MARK = "__sess_mark"


def folder_marks(raw: DataFrame) -> dict[str, str]:
    """For each folder of ``raw`` a text that changes when its rows do."""
    content = F.sum(F.xxhash64(VISITOR, "timestamp", TIEBREAK).cast("decimal(20,0)"))
    rows = raw.groupBy(BATCH_COLUMN).agg(F.concat_ws(" ", F.count(F.lit(1)), content).alias(_MARK))
    return {r[BATCH_COLUMN]: r[_MARK] for r in rows.collect()}


def _stored_marks(spark: SparkSession, state_dir: str) -> dict[str, str]:
    """The marks of the folders in the state, as they were when last added."""
    p = _paths(state_dir)
    state = _state_of(spark, p)
    if state is None:
        return {}
    rows = _runs(spark.read.parquet(p["folders"]), 1, state[0])
    return {r[BATCH_COLUMN]: r[_MARK] for r in rows.groupBy(BATCH_COLUMN).agg(F.max_by(_MARK, _RUN).alias(_MARK)).collect()}


def _latest(df: DataFrame) -> DataFrame:
    """Rows of the newest run that wrote each (visitor, bucket)."""
    newest = F.max(_RUN).over(Window.partitionBy(*_KEYS))
    return df.withColumn("__sess_newest", newest).where(F.col(_RUN) == F.col("__sess_newest")).drop("__sess_newest")


def add_folder(
    spark: SparkSession,
    folder_rows: DataFrame,
    folder: str,
    state_dir: str,
    gap_seconds: int = op.DEFAULT_GAP_SECONDS,
    bucket_seconds: int = op.DEFAULT_BUCKET_SECONDS,
    mark: str | None = None,
) -> None:
    """Fold one landing folder's raw click rows into the stored state. A folder
    may come in any order, and again when rows were added to it. ``mark`` is its
    text from ``folder_marks`` if that is known."""
    p = _paths(state_dir)
    state = _state_of(spark, p)
    run = state[0] + 1 if state else 1
    floor = state[2] if state else 1
    per_day = 86_400 // bucket_seconds if 86_400 % bucket_seconds == 0 else 1
    day = F.when(op.in_null_bucket(), F.lit(-1)).otherwise(F.floor(F.col(_B) / F.lit(per_day)))

    # 1. The folder's events join the event state (rerunning a folder
    #    replaces its own files only).
    new = op.bucket_events(session_events(folder_rows), [VISITOR], EVENT_AT, TIEBREAK, bucket_seconds)
    new = new.withColumn(_DAY, day).withColumn(BATCH_COLUMN, F.lit(folder))
    _overwrite(new, p["events"], _DAY, BATCH_COLUMN)

    stored = spark.read.parquet(p["events"])
    touched = stored.where(F.col(BATCH_COLUMN) == F.lit(folder)).select(*_KEYS, _DAY).distinct()
    days = sorted(r[0] for r in touched.select(_DAY).distinct().collect())
    if not days:
        return

    # 2. Re-sort only the touched buckets, old and new events together.
    events = spark.read.parquet(p["events"]).where(F.col(_DAY).isin(*days)).drop(BATCH_COLUMN)
    in_touched = events.join(touched, on=[*_KEYS, _DAY], how="left_semi")
    x = op.within_buckets(in_touched, 1, EVENT_AT, TIEBREAK, gap_seconds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = op.bucket_summary(x, 1, EVENT_AT).withColumn(_RUN, F.lit(run))
        candidates = op.opening_candidates(x).drop(_DAY).withColumn(_RUN, F.lit(run))
        _overwrite(summary, p["summary"], _RUN)
        _overwrite(candidates, p["candidates"], _RUN)
    finally:
        x.unpersist()

    # 3. Chain the touched visitors' buckets and rebuild their sessions.
    visitors = touched.select(_K, _KN).distinct()
    # Versions written by an unrecorded later run (a stop) are not state.
    summaries = _runs(spark.read.parquet(p["summary"]), floor, run)
    latest = _latest(summaries.join(visitors, on=[_K, _KN], how="left_semi"))
    chained = op.chain_buckets(latest.drop(_RUN), 1, gap_seconds)
    all_cands = _runs(spark.read.parquet(p["candidates"]), floor, run)
    cands = all_cands.join(latest.select(*_KEYS, _RUN), on=[*_KEYS, _RUN], how="left_semi")
    marked = op.assemble(cands, chained, [VISITOR], [VISITOR, EVENT_AT, TIEBREAK])
    rebuilt = op.session_starts(marked, VISITOR, EVENT_AT)

    # 4. Store the rebuilt visitors' sessions under this run; every other
    #    visitor keeps the rows of the run that last rebuilt it.
    keyed = rebuilt.select(
        "*",
        F.coalesce(F.col("anonymousid"), F.lit("")).alias(_K),
        F.col("anonymousid").isNull().alias(_KN),
        F.lit(run).alias(_RUN),
    )
    _overwrite(keyed, p["sessions"], _RUN)
    _overwrite(visitors.withColumn(_RUN, F.lit(run)), p["visitors"], _RUN)
    mark = mark or folder_marks(folder_rows.withColumn(BATCH_COLUMN, F.lit(folder)))[folder]
    _overwrite(spark.createDataFrame([(folder, mark, run)], f"{BATCH_COLUMN} string, {_MARK} string, {_RUN} int"), p["folders"], _RUN)
    record_state(spark, p["current"], f"{run} {folder} {floor}")


def compact(spark: SparkSession, state_dir: str) -> None:
    """Copy the newest version of every piece of state into one new run and
    read only from it on, so a long history of runs no longer has to be
    scanned. Earlier files stay where they are (a retention job may remove
    runs below the recorded floor)."""
    p = _paths(state_dir)
    state = _state_of(spark, p)
    if state is None:
        return
    last, folder, floor = state
    run = last + 1
    summaries = _latest(_runs(spark.read.parquet(p["summary"]), floor, last))
    cands = _runs(spark.read.parquet(p["candidates"]), floor, last).join(
        summaries.select(*_KEYS, _RUN), on=[*_KEYS, _RUN], how="left_semi"
    )
    sessions = _newest_sessions(spark, p, last, floor)
    visitors = sessions.select(_K, _KN).distinct()
    _overwrite(summaries.withColumn(_RUN, F.lit(run)), p["summary"], _RUN)
    _overwrite(cands.withColumn(_RUN, F.lit(run)), p["candidates"], _RUN)
    _overwrite(sessions.withColumn(_RUN, F.lit(run)), p["sessions"], _RUN)
    _overwrite(visitors.withColumn(_RUN, F.lit(run)), p["visitors"], _RUN)
    record_state(spark, p["current"], f"{run} {folder} {run}")


def incremental_sessions(
    spark: SparkSession,
    raw: DataFrame,
    state_dir: str,
    gap_seconds: int = op.DEFAULT_GAP_SECONDS,
    bucket_seconds: int = op.DEFAULT_BUCKET_SECONDS,
    compact_every: int | None = None,
) -> DataFrame:
    """Process the folders of ``raw`` that are new or have changed, in increasing
    order, one run each, and return the final session table. So a folder that
    was filled late is added when it comes, as are rows that were added to a
    processed one. With ``compact_every``, the state is compacted
    after that many folders."""
    marks, done = folder_marks(raw), _stored_marks(spark, state_dir)
    changed = [f for f in sorted(marks, key=lambda b: (len(b), b)) if done.get(f) != marks[f]]
    needed = raw.select(VISITOR, "timestamp", TIEBREAK, BATCH_COLUMN)
    for added, (folder, rows) in enumerate(split_by_folder(needed, changed).items(), 1):
        add_folder(spark, rows, folder, state_dir, gap_seconds, bucket_seconds, marks[folder])
        if compact_every and added % compact_every == 0:
            compact(spark, state_dir)
    result = current_sessions(spark, state_dir)
    if result is None:
        return session_table_from_events(session_events(raw.limit(0)))
    return result
