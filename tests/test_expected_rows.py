"""Reports on small made-up feeds, with their expected rows written out."""

from __future__ import annotations

import datetime as dt
import re

from clickflow.plans import click_reports as cr
from clickflow.plans.logs import click_event_log
from clickflow.plans.weather import duplicate_readings
from tests.builders import click_rows


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def feed(spark):
    at = lambda day, hour: f"2024-12-{day}T{hour:02d}:00:00Z"
    return click_rows(
        spark,
        [
            {"anonymousId": "a", "userId": "1", "messageId": "m1", "event": "Click", "timestamp": at(16, 1), "partition_0": "1"},
            {"anonymousId": "a", "userId": "1", "messageId": "m1", "event": "Click", "timestamp": at(16, 1), "partition_0": "2"},
            {"anonymousId": "b", "messageId": "m2", "event": "Click", "timestamp": at(16, 2), "partition_0": "1"},
            {"anonymousId": "b", "userId": "1", "messageId": "m2", "event": "click", "timestamp": at(16, 20), "partition_0": "1"},
            {"messageId": "m3", "timestamp": at(17, 3), "partition_0": "1"},
            {"anonymousId": "a", "userId": "1", "timestamp": "NaN", "partition_0": "1"},
            {"anonymousId": "a", "userId": "2", "partition_0": "1"},
            {"partition_0": "1"},
            {"partition_0": "1"},
        ],
    )


def test_daily_event_counts(spark):
    assert rows(cr.daily_event_counts(click_event_log(feed(spark)))) == [
        ("2024-12-16", "Click", 3, 2), ("2024-12-16", "click", 1, 1), ("2024-12-17", None, 1, 0), (None, None, 4, 1),
    ]


def test_logged_in_share(spark):
    assert rows(cr.logged_in_share(click_event_log(feed(spark)))) == [("2024-12-16", 4, 3, 0.75), ("2024-12-17", 1, 0, 0.0)]


def test_duplicate_message_ids(spark):
    assert rows(cr.duplicate_message_ids(feed(spark))) == [("m1", 2, 2, True), ("m2", 2, 1, False)]


def test_visitor_user_links(spark):
    time = lambda hour: dt.datetime(2024, 12, 16, hour)
    assert rows(cr.visitor_user_links(feed(spark))) == [("a", "1", 3, time(1), time(1)), ("a", "2", 1, None, None), ("b", "1", 1, time(20), time(20))]


def test_only_keys_are_shuffled_to_find_repeats(spark):
    """Below the count of each id there is a projection to the id alone."""
    plan = cr.duplicate_message_ids(feed(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[messageId#\d+\], [^\n]*count\(1\)[^\n]*\n[^\n]*Project \[messageId#\d+\]", plan), plan


def test_duplicate_readings(spark):
    day = dt.date(2024, 1, 1)
    readings = [("s1", day, 1.0), ("s1", day, 1.0), ("s2", day, 1.0), ("s2", day, None), ("s2", day, 1.0), ("s3", day, 2.0)]
    df = spark.createDataFrame(readings, "STATION string, DATE date, TEMP double")
    assert rows(duplicate_readings(df)) == [("s1", day, 2, True), ("s2", day, 3, False)]
