"""A click log that holds each event once, however often it was delivered."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.time import parse_instant, utc_wall_time
from clickflow.plans.migration import row_digest
from clickflow.schemas import BATCH_COLUMN, CLICK_SCHEMA
from clickflow.sources.ledger import Ledger
from clickflow.sources.storage import split_by_folder

EVENTS = "events"
#: The day that events without a valid time are filed under.
NO_DAY = "none"


def _event_day() -> Column:
    return F.coalesce(F.date_format(utc_wall_time(parse_instant("timestamp")), "yyyy-MM-dd"), F.lit(NO_DAY))


def add_folder(spark: SparkSession, clicks: DataFrame, batch: str, root: str, days: Sequence[str] | None = None) -> None:
    """Store the events of one landing folder that the log under ``root`` doesn't
    hold yet, with all their columns, by the UTC day they happened on.

    Rows are deliveries of one event if they are equal in every column but the
    folder. Such rows have the same day, so only the folder's own days are read
    to find them, and of these only a digest. Unreadable lines are left out.
    ``days`` are the folder's days if the caller knows them; else its times are
    read once more to find them.
    """
    ledger = Ledger(spark, root)
    if batch in ledger.runs:
        return
    if days is None:
        days = [r[0] for r in clicks.select(_event_day()).distinct().collect()]
    rows = clicks.select(*CLICK_SCHEMA.names).dropna("all")
    rows = rows.withColumns({"digest": row_digest(rows), "event_day": _event_day()})
    known = ledger.read(EVENTS, _schema()).where(F.col("event_day").isin(list(days))).select("event_day", "digest")
    new = rows.join(known, ["event_day", "digest"], "left_anti").dropDuplicates(["event_day", "digest"])
    run = uuid.uuid4().hex[:12]
    new.withColumn("first_batch", F.lit(batch)).hint("rebalance", "event_day").write.partitionBy("event_day").parquet(ledger.path(EVENTS, run))
    ledger.record(batch, run)


def _schema() -> str:
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in CLICK_SCHEMA.fields]
    return ", ".join([*columns, "digest string", "first_batch string", "event_day string"])


def deduplicated_event_log(spark: SparkSession, clicks: DataFrame, root: str) -> DataFrame:
    """Take in every folder that isn't in the log yet, in the order of their names,
    and return the log: each event's ids, type and name, its instant and UTC day, and
    the first folder that delivered it."""
    folder, done = F.col(BATCH_COLUMN), list(Ledger(spark, root).runs)
    waiting = clicks.where(folder.isNull() | ~folder.isin(done)) if done else clicks
    days: dict[str, list[str]] = {}
    for batch, day in waiting.select(folder, _event_day()).distinct().collect():
        days.setdefault(batch, []).append(day)
    for batch, rows in split_by_folder(clicks, sorted(days)).items():
        add_folder(spark, rows, batch, root, days[batch])
    log = Ledger(spark, root).read(EVENTS, _schema())
    day = F.when(F.col("event_day") != NO_DAY, F.col("event_day")).cast("date")
    return log.select("messageId", "anonymousId", "type", "event", parse_instant("timestamp").alias("event_at"), day.alias("event_day"), "first_batch")
