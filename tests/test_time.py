"""Timestamp parsing and calendar keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.functions.time import (
    batch_calendar,
    day_key,
    local_time,
    monday_week_label,
    monday_week_start,
    month_key,
    parse_instant,
    sunday_week_label,
    sunday_week_start,
)
from clickflow.plans.logs import click_event_log
from tests.builders import click_rows

# raw text, Korean wall time, Sunday week start, Sunday label, Monday week start, Monday label, UTC day
CALENDAR = [
    ("2024-01-06T14:59:59Z", "2024-01-06 23:59:59", "2023-12-31", "2024-1", "2024-01-01", "2024-1", "2024-01-06"),
    ("2024-01-06T15:00:00Z", "2024-01-07 00:00:00", "2024-01-07", "2024-2", "2024-01-01", "2024-1", "2024-01-06"),
    ("2024-02-01T00:00:00+09:00", "2024-02-01 00:00:00", "2024-01-28", "2024-5", "2024-01-29", "2024-5", "2024-01-31"),
    ("2021-12-30T03:00:00Z", "2021-12-30 12:00:00", "2021-12-26", "2021-52", "2021-12-27", "2021-52", "2021-12-30"),
    ("2021-12-31T03:00:00Z", "2021-12-31 12:00:00", "2021-12-26", "2022-52", "2021-12-27", "2021-52", "2021-12-31"),
    ("2024-12-30T03:00:00Z", "2024-12-30 12:00:00", "2024-12-29", "2024-1", "2024-12-30", "2024-1", "2024-12-30"),
]


def _keys(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    i = parse_instant("t")
    k = local_time(i)
    return df.select(
        "t",
        F.date_format(k, "yyyy-MM-dd HH:mm:ss").alias("kst"),
        sunday_week_start(k).cast("string").alias("sw"),
        sunday_week_label(k).alias("sl"),
        F.date_format(monday_week_start(k), "yyyy-MM-dd").alias("mw"),
        monday_week_label(k).alias("ml"),
        day_key(i).alias("ymd"),
    ).collect()


def test_calendar_keys(spark):
    got = {r[0]: tuple(r[1:]) for r in _keys(spark, [c[0] for c in CALENDAR])}
    for row in CALENDAR:
        assert got[row[0]] == row[1:], row[0]


def test_calendar_keys_do_not_depend_on_session_zone(spark):
    before = _keys(spark, [c[0] for c in CALENDAR])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = _keys(spark, [c[0] for c in CALENDAR])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-12-16T02:32:39.123Z", dt.datetime(2024, 12, 16, 2, 32, 39, 123000)),
        ("2024-12-16 02:32:39", dt.datetime(2024, 12, 16, 2, 32, 39)),
        ("2024-12-16T02:32:39.123456Z", dt.datetime(2024, 12, 16, 2, 32, 39, 123456)),
        ("2024-12-16T11:32:39.5+09:00", dt.datetime(2024, 12, 16, 2, 32, 39, 500000)),
        ("2024-12-16T02:32:39-01:30", dt.datetime(2024, 12, 16, 4, 2, 39)),
        ("  2024-12-16T02:32:39Z ", dt.datetime(2024, 12, 16, 2, 32, 39)),
        ("2024-12-16T02:32:39.1234567Z", None),
        ("2024-13-45T99:00:00Z", None),
        ("2024-02-30T00:00:00Z", None),
        ("2024-12-16", None),
        ("2024-12-16T02:32", None),
        ("1734428824562", None),
        ("NaN", None),
        ("undefined", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_instant(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_instant("t").alias("i")).first()
    assert row["i"] == expected


def test_unparseable_time_keeps_row_with_null_keys(spark):
    raw = click_rows(spark, [{"messageId": "m1", "timestamp": "garbage"}, {"messageId": "m2"}])
    log = click_event_log(raw).collect()
    assert len(log) == 2
    for r in log:
        assert (r["timestamp"], r["yw"], r["ywd"], r["ym"], r["ymd"]) == (None,) * 5


def test_month_key_is_utc(spark):
    df = spark.createDataFrame([("2024-01-31T20:00:00Z",)], "t string")
    r = df.select(month_key(parse_instant("t")).alias("m"), F.to_date(local_time(parse_instant("t"))).alias("d")).first()
    assert r["m"] == "2024-01" and r["d"] == dt.date(2024, 2, 1)


def test_batch_calendar(spark):
    rows = batch_calendar(spark, "1734307200000", "1734480000000").collect()
    assert [r["batch"] for r in rows] == ["1734307200000", "1734393600000", "1734480000000"]
    assert rows[0]["batch_start"] == dt.datetime(2024, 12, 16)


def test_reports_do_not_depend_on_session_zone(spark, tables):
    from clickflow import catalog

    def run(name):
        df = getattr(catalog, name)(spark, tables)
        cols = [
            F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name)
            for f in df.schema.fields
        ]
        return sorted(map(str, df.select(*cols).collect()))

    names = ["daily_event_counts", "kst_hourly_activity", "weekly_active_visitors", "session_table"]
    before = {n: run(n) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = {n: run(n) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_local_time_is_always_nine_hours_ahead(spark):
    """Also where Korean clocks once differed, which wrong client clocks reach."""
    texts = ["1988-07-01T00:00:00Z", "1958-01-01T00:00:00Z", "0001-01-01T00:00:00Z", "2024-12-31T15:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(local_time(parse_instant("t")).cast("string")).collect()]
    assert got == ["1988-07-01 09:00:00", "1958-01-01 09:00:00", "0001-01-01 09:00:00", "2025-01-01 00:00:00"]
