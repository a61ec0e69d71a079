"""Physical plans: projections stay local, extremes scan once, sessions
shuffle the events once, and results do not depend on input partitioning."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from clickflow.operators.audit import audit_report, reconcile
from clickflow.operators.extremes import extreme_readings
from clickflow.plans.logs import procedure_log
from clickflow.plans.sessions import session_table
from clickflow.sources.feeds import read_table


def _plan(df) -> str:
    """The final adaptive plan after the query ran."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_procedure_log_is_one_projection(spark, tables):
    plan = _plan(procedure_log(read_table(spark, tables, "procedure_events")))
    assert "Exchange" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_extremes_scan_the_table_once(spark, tables):
    plan = _plan(extreme_readings(read_table(spark, tables, "weather_readings")))
    assert len(re.findall(r"FileScan parquet", plan)) == 1


def test_sessions_shuffle_events_once(spark, tables):
    plan = _plan(session_table(read_table(spark, tables, "click_events")))
    pattern = r"Exchange hashpartitioning\(__sess_key0#\d+, __sess_key_null0#\d+, __sess_bucket"
    lines = plan.splitlines()
    shuffles = [ln for ln in lines if re.search(pattern, ln) and "ReusedExchange" not in ln]
    reused = [ln for ln in lines if re.search(pattern, ln) and "ReusedExchange" in ln]
    assert len(shuffles) == 1 and len(reused) == 1
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "FileScan parquet [anonymousId" in plan and "properties" not in plan.split("FileScan parquet")[1][:200]


def test_sessions_do_not_depend_on_partitioning(spark, tables):
    raw = read_table(spark, tables, "click_events")
    a = session_table(raw)
    for n in (1, 7, 33):
        b = session_table(raw.repartition(n))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_duplicated_load_is_reported(spark):
    src = spark.createDataFrame([("a",), ("b",)], "messageId string")
    loaded = src.unionByName(src.limit(1))
    report = {r["metric"]: r for r in audit_report(reconcile(src, loaded).withColumn("batch", F.lit("1"))).collect()}
    assert not report["row_count"]["matches"] and report["row_count"]["difference"] == -1
    assert report["distinct_key_count"]["matches"]
