"""Readers, batch writes and the daily jobs, through real files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickflow.plans import jobs
from clickflow.plans.logs import click_event_log, procedure_log
from clickflow.schemas import BATCH_COLUMN, PROCEDURE_SCHEMA
from clickflow.sources.feeds import read_click_events, read_table
from clickflow.sources.storage import read_back, write_batch
from tests.builders import click_rows

BATCH = "1734393600000"


def _land(raw, root, batch):
    """Write one folder's raw rows as JSON lines under <root>/<batch>/."""
    raw.where(F.col(BATCH_COLUMN) == batch).drop(BATCH_COLUMN).write.json(f"{root}/{batch}")


def test_broken_and_blank_lines(spark, workdir):
    os.makedirs(f"{workdir}/land/{BATCH}")
    # Made-up collector lines: two good ones, one cut off, one blank.
    with open(f"{workdir}/land/{BATCH}/part-0.json", "w") as f:
        f.write('{"anonymousId": "a", "messageId": "m1", "timestamp": "2024-12-17T00:00:00Z"}\n')
        f.write('{"anonymousId": "b", "messageId": "m2", "context": {"ip": "1.2.3.4"}}\n')
        f.write('{"anonymousId": "c", "messageId": \n')
        f.write("\n")
    rows = read_click_events(spark, f"{workdir}/land", BATCH).collect()
    assert len(rows) == 3 and {r[BATCH_COLUMN] for r in rows} == {BATCH}
    broken = [r for r in rows if r["messageId"] is None]
    assert len(broken) == 1 and all(v is None for k, v in broken[0].asDict().items() if k != BATCH_COLUMN)


def test_batch_rewrite_replaces_only_that_batch(spark, workdir):
    df = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "c")], f"{BATCH_COLUMN} string, v string")
    write_batch(df.where("partition_0 = '1'"), workdir, "t")
    write_batch(df.where("partition_0 = '2'"), workdir, "t")
    write_batch(spark.createDataFrame([("2", "z")], f"{BATCH_COLUMN} string, v string"), workdir, "t")
    back = sorted(tuple(r) for r in read_back(spark, workdir, "t", df.schema).collect())
    assert back == [("a", "1"), ("z", "2")]


def test_daily_job_audits_equal_sides(spark, tables, workdir):
    raw = read_table(spark, tables, "click_events")
    _land(raw, f"{workdir}/land", BATCH)
    audit = jobs.daily_click_batch(spark, f"{workdir}/land", f"{workdir}/out", BATCH).collect()
    assert len(audit) == 10
    got = {(r["table_name"], r["side"], r["metric"]): r["value"] for r in audit}
    n = raw.where(F.col(BATCH_COLUMN) == BATCH).count()
    assert got[("log", "source", "row_count")] == got[("log", "loaded", "row_count")] == n
    assert got[("log_session", "source", "row_count")] == got[("log_session", "loaded", "row_count")] > 0
    assert got[("log", "source", "distinct_key_count")] == got[("log", "loaded", "distinct_key_count")]
    again = jobs.daily_click_batch(spark, f"{workdir}/land", f"{workdir}/out", BATCH).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, audit))
    assert jobs.daily_click_batch(spark, f"{workdir}/land", f"{workdir}/out", "1704067200000").count() == 0


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_written_log_reads_back_exactly(spark, tables, workdir, fmt):
    raw = read_table(spark, tables, "click_events")
    log = click_event_log(raw)
    write_batch(log, workdir, "log", fmt=fmt)
    back = read_back(spark, workdir, "log", log.schema, fmt=fmt).select(*log.columns)
    assert dict(back.dtypes)[BATCH_COLUMN] == "string"
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0


def test_procedure_job_returns_folder_log(spark, tables, workdir):
    raw = read_table(spark, tables, "procedure_events")
    _land(raw, f"{workdir}/land", BATCH)
    folder = jobs.read_folders(spark, f"{workdir}/land", [BATCH], PROCEDURE_SCHEMA)
    got = jobs.procedure_batch_job(spark, folder, f"{workdir}/out", BATCH)
    expected = procedure_log(raw.where(F.col(BATCH_COLUMN) == BATCH))
    got = got.select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    absent = jobs.read_folders(spark, f"{workdir}/land", ["1704067200000"], PROCEDURE_SCHEMA)
    assert jobs.procedure_batch_job(spark, absent, f"{workdir}/out", "1704067200000").count() == 0


def test_cursor_waits_on_a_missing_folder(spark, tables, workdir):
    raw = read_table(spark, tables, "click_events")
    first, second, third = "1734307200000", "1734393600000", "1734480000000"
    for b in (first, third):
        _land(raw, f"{workdir}/land", b)
    files = spark.createDataFrame(
        [(first, f"x/{first}/a.json", 10), (third, f"x/{third}/a.json", 10)], "batch string, path string, length bigint"
    )
    runs = jobs.daily_cursor_runs(spark, files, f"{workdir}/land", f"{workdir}/out", f"{workdir}/state", first, 3).collect()
    assert [(r["batch"], r["ready"], r["cursor_after"]) for r in runs] == [
        (first, True, second), (second, False, second), (second, False, second)
    ]
    resumed = jobs.daily_cursor_runs(spark, files, f"{workdir}/land", f"{workdir}/out", f"{workdir}/state", first, 1).first()
    assert resumed["batch"] == second


def test_daily_run_is_gated(spark, tables, workdir):
    raw = read_table(spark, tables, "click_events")
    _land(raw, f"{workdir}/land", BATCH)
    files = spark.createDataFrame([(BATCH, f"x/{BATCH}/_SUCCESS", 0)], "batch string, path string, length bigint")
    assert jobs.run_daily(spark, files, f"{workdir}/land", f"{workdir}/out", BATCH).count() == 0
    files = spark.createDataFrame([(BATCH, f"x/{BATCH}/a.json", 10)], "batch string, path string, length bigint")
    assert jobs.run_daily(spark, files, f"{workdir}/land", f"{workdir}/out", BATCH).count() == 10


def test_stored_audit_reads_only_json_files(spark, tables, workdir):
    from clickflow.sources.feeds import read_audit

    raw = read_table(spark, tables, "click_events")
    _land(raw, f"{workdir}/land", BATCH)
    jobs.daily_click_batch(spark, f"{workdir}/land", f"{workdir}/out", BATCH)
    stale = f"{workdir}/out/audit/partition_0={BATCH}/part-stale.json.bak"
    with open(stale, "w") as f:
        f.write('{"batch": "%s", "table_name": "log", "side": "source", "metric": "row_count", "value": 1}\n' % BATCH)
    stored = read_audit(spark, f"{workdir}/out/audit")
    assert stored.count() == 10 and stored.where("value = 1").count() == 0


def test_yearly_csv_round_trip(spark, tables, workdir):
    from clickflow.sources.feeds import read_yearly_csv

    weather = read_table(spark, tables, "weather_readings")
    weather.write.option("header", True).csv(f"{workdir}/weather/2024")
    back = read_yearly_csv(spark, f"{workdir}/weather", 2024).select(*weather.columns)
    assert back.exceptAll(weather).count() == 0 and weather.exceptAll(back).count() == 0
    inferred = read_yearly_csv(spark, f"{workdir}/weather", 2024, schema=None)
    assert inferred.count() == weather.count()


def test_event_log_audit_job(spark, tables, workdir):
    from clickflow.schemas import CLICK_SCHEMA

    raw = read_table(spark, tables, "click_events")
    _land(raw, f"{workdir}/land", BATCH)
    folder = jobs.read_folders(spark, f"{workdir}/land", [BATCH], CLICK_SCHEMA)
    rows = jobs.click_log_audit_job(spark, folder, f"{workdir}/out", BATCH).collect()
    got = {(r["side"], r["metric"]): r["value"] for r in rows}
    n = raw.where(F.col(BATCH_COLUMN) == BATCH).count()
    assert len(rows) == 6 and got[("source", "row_count")] == got[("loaded", "row_count")] == n
    assert got[("source", "distinct_key_count")] == got[("loaded", "distinct_key_count")]
    empty = jobs.read_folders(spark, f"{workdir}/land", ["1704067200000"], CLICK_SCHEMA)
    zeros = jobs.click_log_audit_job(spark, empty, f"{workdir}/out", "1704067200000").collect()
    assert len(zeros) == 6 and all(r["value"] == 0 for r in zeros)


def test_backfill_equals_daily_runs(spark, tables, workdir):
    raw = read_table(spark, tables, "click_events")
    first, second, third = "1734307200000", "1734393600000", "1734480000000"
    for b in (first, second, third):
        _land(raw, f"{workdir}/land", b)
    files = spark.createDataFrame(
        [(first, f"x/{first}/a.json", 10), (third, f"x/{third}/a.json", 10), (second, f"x/{second}/_SUCCESS", 0)],
        "batch string, path string, length bigint",
    )
    got = jobs.click_batch_backfill(spark, files, f"{workdir}/land", f"{workdir}/bf", first, third).collect()
    expected = []
    for b in (first, third):
        expected += jobs.daily_click_batch(spark, f"{workdir}/land", f"{workdir}/daily", b).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_audit_check_advances_cursor_only_with_a_report(spark, workdir):
    from clickflow.sources.workspace import current_state

    lines = [("c/part-0.json", i, "1734393600000", m, 5) for i, m in enumerate(
        ["DL_pk_count", "distinct_DL_pk_count", "DL_total_row_count", "DW_pk_count", "distinct_DW_pk_count", "DW_total_row_count"])]
    rows = spark.createDataFrame(lines, "file string, line int, batch string, metric string, value bigint")
    report = jobs.audit_check(spark, rows, "1734393600000", f"{workdir}/state").collect()
    assert len(report) == 3 and all(r["next_batch"] == "1734480000000" and r["matches"] for r in report)
    assert current_state(spark, f"{workdir}/state/cursor") == "1734480000000"
    assert jobs.audit_check(spark, rows, "1734480000000", f"{workdir}/state").count() == 0
    assert current_state(spark, f"{workdir}/state/cursor") == "1734480000000"


def test_whole_table_reconciliations(spark, tables, workdir):
    from clickflow.operators.audit import key_counts

    raw = read_table(spark, tables, "click_events")
    k = key_counts(raw, "messageId").first()
    six = {(r["side"], r["metric"]): r["value"] for r in jobs.log_reconcile(spark, raw, f"{workdir}/a").collect()}
    ten = {(r["table_name"], r["side"], r["metric"]): r["value"] for r in jobs.batch_reconcile(spark, raw, f"{workdir}/b").collect()}
    for side in ("source", "loaded"):
        assert six[(side, "row_count")] == six[(side, "key_count")] == k["row_count"]
        assert six[(side, "distinct_key_count")] == k["distinct_key_count"]
        assert ten[("log", side, "distinct_key_count")] == k["distinct_key_count"]
    assert ten[("log_session", "source", "row_count")] == ten[("log_session", "loaded", "row_count")] > 0
    assert len(ten) == 10


def test_weather_job_lines(spark, tables):
    from clickflow import catalog

    job = {r["measure"]: r for r in catalog.weather_extremes_job(spark, tables).collect()}
    lines = {r["measure"]: r["line"] for r in catalog.extreme_descriptions(spark, tables).collect()}
    n = read_table(spark, tables, "weather_readings").count()
    assert set(job) == set(lines) and all(job[m]["line"] == lines[m] and job[m]["reading_count"] == n for m in job)


def test_compressed_landing_files_are_read(spark, workdir):
    import gzip

    os.makedirs(f"{workdir}/land/{BATCH}")
    # Made-up collector lines, one plain file and one gzip file.
    with open(f"{workdir}/land/{BATCH}/part-0.json", "w") as f:
        f.write('{"messageId": "m1"}\n')
    with gzip.open(f"{workdir}/land/{BATCH}/part-1.json.gz", "wt") as f:
        f.write('{"messageId": "m2"}\n{"messageId": "m3"}\n')
    rows = read_click_events(spark, f"{workdir}/land", BATCH).collect()
    assert sorted(r["messageId"] for r in rows) == ["m1", "m2", "m3"]


def test_an_emptied_folder_replaces_its_earlier_output(spark, workdir):
    raw = click_rows(spark, [{"messageId": "m1"}, {"messageId": "m2"}], BATCH)
    values = lambda rows: [r["value"] for r in rows.collect()]
    assert values(jobs.click_log_audit_job(spark, raw, workdir, BATCH)) == [2] * 6
    assert values(jobs.click_log_audit_job(spark, raw.limit(0), workdir, BATCH)) == [0] * 6


def test_folders_get_few_files(spark, workdir):
    """However many tasks hold rows of a folder, its rows are brought together."""
    df = spark.range(0, 4000, 1, 40).selectExpr("id", f"cast(id % 5 as string) as {BATCH_COLUMN}")
    write_batch(df, workdir, "t")
    files = [len([f for f in os.listdir(f"{workdir}/t/{BATCH_COLUMN}={b}") if f.endswith(".json")]) for b in range(5)]
    assert max(files) <= 2
    assert read_back(spark, workdir, "t", df.schema, ["1", "3", "absent"]).count() == 1600
    assert read_back(spark, workdir, "t", df.schema, ["absent"]).count() == 0
