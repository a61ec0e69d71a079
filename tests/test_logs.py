"""Flattening raw feeds into the event log and the procedure log."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow.functions.nested import unpack_array
from clickflow.plans.logs import CLICK_LOG_COLUMNS, click_event_log, procedure_log
from clickflow.schemas import BATCH_COLUMN
from clickflow.sources.feeds import read_table
from tests.builders import click_rows


def test_unpack_array_pads_with_null(spark):
    df = spark.createDataFrame([(None,), ([],), (["7"],), (["7", "x", "y"],)], "a array<string>")
    rows = df.select(*unpack_array("a", ["id", "name"])).collect()
    assert [tuple(r) for r in rows] == [(None, None), (None, None), ("7", None), ("7", "x")]


def test_event_log_variants(spark):
    raw = click_rows(
        spark,
        [
            {
                "anonymousId": "v",
                "messageId": "m",
                "timestamp": "2024-01-06T15:00:00Z",
                "context": {"userAgent": "ua", "page": {"url": "u"}},
                "properties": {
                    "action": {"name": "act", "hospital": ["101", "clinic 101"]},
                    "button": {"name": "btn", "hospital": ["7"]},
                    "properties": {"routeName": "Home", "to": "Detail"},
                },
            }
        ],
        batch="1704499200000",
    )
    plain = click_event_log(raw)
    assert plain.columns == [*CLICK_LOG_COLUMNS, BATCH_COLUMN]
    with_ctx = click_event_log(raw, keep_context=True)
    assert len(with_ctx.columns) == 28 and with_ctx.columns[5] == "context" and BATCH_COLUMN not in with_ctx.columns
    r = plain.first()
    assert r["properties_action_hospital_id"] == "101" and r["properties_action_hospital_name"] == "clinic 101"
    assert r["properties_button_hospital_num"] == "7" and r["properties_button_hospital_name"] is None
    assert r["properties_properties_routename"] == "Home" and r["context_page_url"] == "u"
    assert r["yw"] == "2024-2" and str(r["ywd"]) == "2024-01-07" and r["ymd"] == "2024-01-06"
    assert r[BATCH_COLUMN] == "1704499200000"


def test_logs_keep_every_row(spark, odd_tables):
    clicks = read_table(spark, odd_tables, "click_events")
    procs = read_table(spark, odd_tables, "procedure_events")
    assert click_event_log(clicks).count() == clicks.count()
    plog = procedure_log(procs)
    assert plog.count() == procs.count() and len(plog.columns) == 30
    assert dict(plog.dtypes)["ywd"] == "timestamp_ntz" and dict(plog.dtypes)["timestamp"] == "timestamp_ntz"


def test_procedure_log_reads_field_with_space(spark, tables):
    procs = read_table(spark, tables, "procedure_events")
    direct = procs.where(F.col("integrations").getField("Actions Amplitude").getField("session_id").isNotNull()).count()
    assert procedure_log(procs).where(F.col("integrations_session_id").isNotNull()).count() == direct > 0


def test_logs_are_one_projection(spark, tables):
    clicks = read_table(spark, tables, "click_events")
    plan = click_event_log(clicks)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan
