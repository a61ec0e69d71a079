"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow import catalog
from clickflow.operators.extremes import MEASURES, is_valid, long_readings
from clickflow.plans.logs import click_event_log
from clickflow.plans.sessions import session_summary
from clickflow.sources.feeds import read_table


def test_daily_visitors_within_five_percent(spark, tables):
    got = {r["day"]: r["visitors"] for r in catalog.approx_daily_visitors(spark, tables).collect()}
    log = click_event_log(read_table(spark, tables, "click_events")).where(F.col("timestamp").isNotNull())
    exact = {
        r["day"]: r["n"]
        for r in log.groupBy(F.to_date("timestamp").alias("day")).agg(F.countDistinct("anonymousId").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, day


def test_distinct_ids_within_two_percent(spark, tables):
    got = {r["partition_0"]: r for r in catalog.approx_distinct_message_ids(spark, tables).collect()}
    raw = read_table(spark, tables, "click_events")
    exact = raw.groupBy("partition_0").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("messageId").alias("n"))
    for r in exact.collect():
        assert got[r["partition_0"]]["rows"] == r["rows"]
        assert abs(got[r["partition_0"]]["distinct_ids"] - r["n"]) <= 0.02 * r["n"]


def _rank_ok(values, q, p):
    """Whether q is a value of the column whose rank is within 1% of p * n."""
    values = sorted(values)
    n = len(values)
    if q not in values:
        return False
    lo = values.index(q)
    hi = n - 1 - values[::-1].index(q)
    target = p * n
    return lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_reading_quantiles_by_rank(spark, tables):
    weather = read_table(spark, tables, "weather_readings")
    long = long_readings(weather, MEASURES, []).where(is_valid("value"))
    values = {}
    for r in long.collect():
        values.setdefault(r["measure"], []).append(r["value"])
    for r in catalog.approx_reading_quantiles(spark, tables).collect():
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values[r["measure"]], r[col], p), (r["measure"], col)


def test_session_length_quantiles_by_rank(spark, tables):
    s = session_summary(read_table(spark, tables, "click_events")).collect()
    cols = {
        "event_count": [float(r["event_count"]) for r in s],
        "duration_seconds": [r["duration_seconds"] for r in s if r["duration_seconds"] is not None],
    }
    for r in catalog.approx_session_length_quantiles(spark, tables).collect():
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(cols[r["metric"]], r[col], p), (r["metric"], col)
