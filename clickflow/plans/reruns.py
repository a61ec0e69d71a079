"""Which landing folders a backfill has to run, or run again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.time import DAY_MILLIS
from clickflow.operators.audit import audit_report, label_audit_rows
from clickflow.operators.landing import is_data_file
from clickflow.plans.jobs import readiness
from clickflow.sources.feeds import read_check_files
from clickflow.sources.workspace import new_run, publish_run

#: The daily run takes place so long after the end of the folder's day.
RUN_DELAY_MILLIS = 90 * 60 * 1000
PLAN_TABLE = "rerun_plan"


def folder_rerun_plan(spark: SparkSession, files: DataFrame, checks_root: str, out_root: str, first: str, last: str) -> DataFrame:
    """One row for each daily folder from ``first`` to ``last`` with what to do.

    ``files`` lists the landing area, and ``checks_root`` holds the stored audits
    of the runs so far. A folder without data files has to ``wait``. One that was
    never audited is to ``run``. One that got files after its daily run, or whose
    audit found differing counts, is to ``rerun``. The plan is stored below
    ``out_root``, where ``published_run`` finds the newest.
    """
    folders = readiness(spark, files, first, last).select("batch", "ready", "file_count")
    run_at = F.timestamp_millis(F.col("batch").try_cast("bigint") + DAY_MILLIS + RUN_DELAY_MILLIS)
    late = files.where(is_data_file() & (F.col("modified_at") > run_at)).groupBy("batch")
    late = late.agg(F.count("*").alias("late_files"), F.bround(F.sum("length").cast("double") / F.lit(1024.0), 2).alias("late_kb"))
    report = audit_report(label_audit_rows(read_check_files(spark, checks_root)))
    audits = report.groupBy("batch").agg(F.count_if(~F.col("matches")).alias("mismatches"), F.lit(True).alias("audited"))
    plan = folders.join(late, "batch", "left").join(audits, "batch", "left")
    plan = plan.fillna({"late_files": 0, "late_kb": 0.0, "mismatches": 0, "audited": False})
    action = (
        F.when(~F.col("ready"), "wait")
        .when(~F.col("audited"), "run")
        .when((F.col("late_files") > 0) | (F.col("mismatches") > 0), "rerun")
        .otherwise("none")
    )
    plan = plan.select("batch", "ready", "file_count", "late_files", "late_kb", "audited", "mismatches", action.alias("action"))
    run = new_run(out_root)
    plan.coalesce(1).write.parquet(f"{run}/{PLAN_TABLE}")  # a row a day
    publish_run(spark, run)
    return spark.read.schema(plan.schema).parquet(f"{run}/{PLAN_TABLE}")
