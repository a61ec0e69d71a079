"""A daily service report over both feeds, kept current folder by folder.

Each folder is read once. Its rows may belong to earlier days, and then these
days are restated. A visitor is new on the first day it was seen; a late row can
move that day, which takes the visitor from a later day's count. So the report
keeps which days each visitor was seen on, and works out from a folder's new
days which totals change, and by how much.

A folder's changes form one run with tables of their own, which counts once the
ledger has it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.time import local_time, parse_instant
from clickflow.schemas import BATCH_COLUMN
from clickflow.sources.ledger import Ledger

COUNTS = ("events", "visitors", "new_visitors", "searches", "promotion_views", "promotion_clicks")
COUNTED_EVENTS = {"searches": "Products Searched", "promotion_views": "Promotion Viewed", "promotion_clicks": "Promotion Clicked"}

REPORT_SCHEMA = "day date, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", last_batch string"
VISITS, REPORT = "visits", "report"
VISIT_SCHEMA = "visitor string, days array<date>, first date"


def _report(ledger: Ledger) -> DataFrame:
    """Each day as the newest run that changed it left it."""
    newest = ledger.read(REPORT, f"{REPORT_SCHEMA}, run int").groupBy("day").agg(F.max_by(F.struct(*COUNTS, "last_batch"), "run").alias("row"))
    return newest.select("day", "row.*")


def _day() -> F.Column:
    return F.to_date(local_time(parse_instant("timestamp")))


def _new_days(clicks: DataFrame, visits: DataFrame) -> DataFrame:
    """For each ``visitor`` of the folder the ``days`` it wasn't known to be seen
    on, and the ``first`` day it was known before."""
    seen = clicks.select(F.col("anonymousId").alias("visitor"), _day().alias("day")).where("visitor is not null and day is not null")
    seen = seen.groupBy("visitor").agg(F.collect_set("day").alias("days"))
    known = visits.join(seen.select("visitor"), "visitor", "left_semi").groupBy("visitor").agg(F.flatten(F.collect_list("days")).alias("known"))
    both = seen.join(known, "visitor", "left").withColumn("known", F.coalesce("known", F.array().cast("array<date>")))
    return both.select("visitor", F.array_except("days", "known").alias("days"), F.array_min("known").alias("first")).where(F.size("days") > 0)


def _visitor_changes(new_days: DataFrame) -> DataFrame:
    """What new days change in ``visitors`` and ``new_visitors``, by ``day``."""
    earliest = F.array_min("days")
    change = lambda day, visitors, new: F.struct(day.alias("day"), F.lit(visitors).alias("visitors"), F.lit(new).alias("new_visitors"))
    moved = F.array(change(earliest, 0, 1), change(F.col("first"), 0, -1))
    changes = F.concat(F.transform("days", lambda d: change(d, 1, 0)), F.when(F.col("first").isNull() | (earliest < F.col("first")), moved).otherwise(F.array()))
    return new_days.select(F.inline(changes)).where("day is not null")


def refresh_folder(spark: SparkSession, clicks: DataFrame, procedures: DataFrame, batch: str, root: str) -> None:
    """Add one landing folder's rows to the report under ``root``. A folder that
    was counted before changes nothing."""
    ledger = Ledger(spark, root)
    if batch in ledger.runs:
        return
    run = uuid.uuid4().hex[:12]
    _new_days(clicks, ledger.read(VISITS, VISIT_SCHEMA)).write.parquet(ledger.path(VISITS, run))
    visitors = _visitor_changes(spark.read.schema(VISIT_SCHEMA).parquet(ledger.path(VISITS, run)))

    events = clicks.select(_day().alias("day"), F.lit(1).alias("events"))
    others = procedures.select(_day().alias("day"), *[(F.col("event") == e).cast("int").alias(c) for c, e in COUNTED_EVENTS.items()])
    rows = events.unionByName(others, allowMissingColumns=True).where("day is not null").withColumn("last_batch", F.lit(batch))
    stored = _report(ledger)
    changes = rows.unionByName(visitors, allowMissingColumns=True).groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS], F.max("last_batch").alias("last_batch"))
    changed = changes.where(F.col("last_batch").isNotNull() | (F.col("new_visitors") != 0)).select("day")
    both = stored.unionByName(changes, allowMissingColumns=True).join(changed, "day", "left_semi").groupBy("day")
    report = both.agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("last_batch").alias("last_batch"))
    report.withColumn("run", F.lit(len(ledger.runs))).coalesce(1).write.parquet(ledger.path(REPORT, run))  # a row a day
    ledger.record(batch, run)


def daily_report_refresh(spark: SparkSession, clicks: DataFrame, procedures: DataFrame, root: str) -> DataFrame:
    """Add every folder of both feeds that isn't in the report yet, in the order of
    their names, and return the report: per Korean day the click ``events``, their
    distinct ``visitors``, ``new_visitors`` first seen that day, ``searches``,
    ``promotion_views`` and ``promotion_clicks``, and the last folder with a row of it."""
    folders = clicks.select(BATCH_COLUMN).union(procedures.select(BATCH_COLUMN)).distinct().collect()
    for batch in sorted(r[0] for r in folders):
        own = F.col(BATCH_COLUMN) == batch
        refresh_folder(spark, clicks.where(own), procedures.where(own), batch, root)
    return _report(Ledger(spark, root))
