"""Every report over one small made-up set of tables, with all its rows written out."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from clickflow import catalog
from clickflow.schemas import WEATHER_SCHEMA
from tests.builders import click_rows, procedure_rows

MONDAY, TUESDAY, WEDNESDAY = "1734307200000", "1734393600000", "1734480000000"  # folders of 16 to 18 December 2024

CLICKS = [
    {"anonymousId": "a", "userId": "1", "messageId": "m1", "type": "page", "timestamp": "2024-12-16T01:00:00Z", "properties": {"path": "/h/1", "page": "H1"}},
    {"anonymousId": "a", "userId": "1", "messageId": "m1", "type": "page", "timestamp": "2024-12-16T01:00:00Z", "properties": {"path": "/h/1", "page": "H1"}, "partition_0": TUESDAY},
    # exactly 30 minutes later: the same session
    {"anonymousId": "a", "userId": "1", "messageId": "m2", "event": "Click", "timestamp": "2024-12-16T01:30:00Z", "properties": {"button": {"hospital": [" 7 ", "Clinic"]}}},
    # the next day in Korea; the action counts, not the button
    {"anonymousId": "a", "messageId": "m3", "timestamp": "2024-12-16T15:00:00Z", "properties": {"action": {"hospital": ["8"]}, "button": {"hospital": ["9"]}}, "partition_0": TUESDAY},
    # one week with two labels, of which the last of these rows' weeks has one, too
    {"anonymousId": "b", "userId": "2", "messageId": "m4", "type": "page", "timestamp": "2024-12-30T10:00:00Z"},
    {"anonymousId": "b", "userId": "2", "messageId": "m3", "timestamp": "2025-01-01T00:00:00+09:00", "properties": {"properties": {"routeName": "home", "to": "map"}}, "partition_0": TUESDAY},
    {"messageId": "m6", "timestamp": "2024-01-02 12:00:00", "properties": {"action": {"hospital": []}, "properties": {}}},
    {"anonymousId": "c ", "timestamp": "NaN", "properties": {"button": {"hospital": ["7", "b", "c", "d"]}}},
    {"anonymousId": "c ", "messageId": "m7", "properties": {"action": {"name": "call"}}, "partition_0": TUESDAY},
    {},  # a broken line
]

PROMOTION = {"category": "Promotion", "userId": "1", "messageId": "m1"}
PROCEDURES = [
    PROMOTION | {"event": "Promotion Viewed", "timestamp": "2024-12-16T01:00:00Z", "context": {"page": {"path": "/start"}}, "properties": {"promotion_id": "x"}, "integrations": {"Actions Amplitude": {"session_id": "100"}}},
    PROMOTION | {"event": "Promotion Clicked", "timestamp": "2024-12-16T02:00:00Z", "properties": {"promotion_id": "x"}, "integrations": {"Actions Amplitude": {"session_id": "100"}}},
    {"category": "Promotion", "userId": "2", "messageId": "m2", "event": "Promotion Clicked", "timestamp": "", "properties": {"promotion_id": "y"}, "integrations": {"Actions Amplitude": {"session_id": "200"}}, "partition_0": TUESDAY},
    {"category": "Promotion", "event": "promotion viewed", "properties": {"promotion_id": "x"}, "partition_0": TUESDAY},
    {"category": "Search", "userId": "2", "messageId": "m3", "event": "Products Searched", "timestamp": "2024-12-16T16:00:00Z", "integrations": {"Actions Amplitude": {"session_id": "100"}}, "partition_0": TUESDAY},
    {"partition_0": TUESDAY},
]

READINGS = [
    {"STATION": "s1", "DATE": date(2024, 1, 1), "NAME": "B", "TEMP": 10.0, "MAX": 99.99},
    {"STATION": "s1", "DATE": date(2024, 1, 2), "NAME": "A", "TEMP": 20.0},
    {"STATION": "s1", "DATE": date(2024, 1, 2), "NAME": "A", "TEMP": 20.0},
    {"STATION": "s2", "DATE": date(2023, 12, 31), "TEMP": 9999.9},
]
FILES = [(MONDAY, "s3://x/a.json", 1024), (WEDNESDAY, "s3://x/b.json", 2048), (TUESDAY, "s3://x/_SUCCESS", 9)]
AUDITS = [(MONDAY, 0, "DL_total_row_count", 6), (MONDAY, 1, "DW_total_row_count", 6), (MONDAY, 2, "DL_pk_count", 3), (TUESDAY, 0, "DL_total_row_count", 4), (TUESDAY, 1, "DW_total_row_count", 3)]


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    files = spark.createDataFrame([(*f, datetime(2024, 12, 20)) for f in FILES], "batch string, path string, length bigint, modified_at timestamp")
    audits = spark.createDataFrame([(f"s3://x/{batch}/part-0.json", line, batch, m, v) for batch, line, m, v in AUDITS], "file string, line int, batch string, metric string, value bigint")
    tables = {
        "click_events": click_rows(spark, CLICKS, MONDAY),
        "procedure_events": procedure_rows(spark, PROCEDURES, MONDAY),
        "weather_readings": spark.createDataFrame([tuple(r.get(c) for c in WEATHER_SCHEMA.names) for r in READINGS], WEATHER_SCHEMA),
        "landing_files": files,
        "audit_rows": audits,
    }
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return root


at = lambda month, day, hour, minute=0, year=2024: datetime(year, month, day, hour, minute)
WEEK = date(2024, 12, 15)

EXPECTED = {
    "weekly_top_hospitals": [(WEEK, 1, "7", 1), (WEEK, 2, "8", 1)],
    "approx_top_hospitals": [("7", 2), ("8", 1)],
    "hospital_click_ranking": [(1, "7", "Clinic", 2, 2), (2, "8", None, 1, 1)],
    "page_path_counts": [("/h/1", "H1", 2, 1), (None, None, 1, 1)],
    "route_transitions": [("home", "map", 1, 1), (None, None, 1, 0)],
    "weekly_active_visitors": [(WEEK, "2024-51", 1, 1, 4), (date(2024, 12, 29), "2024-1,2025-1", 1, 1, 2), (date(2023, 12, 31), "2024-1", 0, 0, 1), (None, None, 1, 0, 3)],
    "kst_hourly_activity": [(2, 10, 3, 1), (3, 0, 1, 1), (2, 19, 1, 1), (4, 0, 1, 1), (3, 21, 1, 0)],
    "week_label_clashes": [("click", date(2024, 12, 29), "2024-1", 1), ("click", date(2024, 12, 29), "2025-1", 1), ("click", date(2023, 12, 31), "2024-1", 1)],
    "utc_kst_day_mismatch": [(MONDAY, 6, 4, 0), (TUESDAY, 4, 3, 2)],
    "late_arrivals": [(MONDAY, 6, 4, 1, 1, 349), (TUESDAY, 4, 3, 2, 1, 1)],
    "bad_timestamps": [("click", MONDAY, 6, 1, 1), ("click", TUESDAY, 4, 1, 0), ("procedure", MONDAY, 2, 0, 0), ("procedure", TUESDAY, 4, 2, 1)],
    "broken_lines": [("click", MONDAY, 6, 1), ("click", TUESDAY, 4, 0), ("procedure", MONDAY, 2, 0), ("procedure", TUESDAY, 4, 1)],
    "folder_row_counts": [("click", MONDAY, 6, 2, 4, 0), ("click", TUESDAY, 4, 0, 3, 1), ("procedure", MONDAY, 2, 0, 1, 1), ("procedure", TUESDAY, 4, 2, 2, 0)],
    "hospital_array_shapes": [("action", "1", 1), ("action", "0", 1), ("action", "null", 1), ("button", "2", 1), ("button", "1", 1), ("button", "3+", 1)],
    "top_visitors": [(1, "a", 4, 0.4), (2, "b", 2, 0.2), (3, "c ", 2, 0.2)],
    "visitor_session_counts": [("a", 2, 4, at(12, 16, 1), at(12, 16, 15)), ("b", 2, 2, at(12, 30, 10), at(12, 31, 15)), ("c ", 2, 2, None, None)],
    "daily_session_counts": [(date(2024, 1, 2), 1, 0), (date(2024, 12, 16), 1, 1), (date(2024, 12, 17), 1, 1), (date(2024, 12, 30), 1, 1), (date(2025, 1, 1), 1, 1), (None, 3, 1)],
    "cross_folder_sessions": [("a-1", 2, MONDAY, TUESDAY)],
    "promotion_performance": [("x", 1, 1, 1, 1.0), ("y", 0, 1, 1, None)],
    "procedure_daily_counts": [
        ("2024-12-16", "Promotion", "Promotion Viewed", 1, 1), ("2024-12-16", "Promotion", "Promotion Clicked", 1, 1), (None, "Promotion", "Promotion Clicked", 1, 1),
        (None, "Promotion", "promotion viewed", 1, 0), ("2024-12-16", "Search", "Products Searched", 1, 1), (None, None, None, 1, 0),
    ],
    "integration_session_counts": [("100", 3, 2, at(12, 16, 10), at(12, 17, 1)), ("200", 1, 1, None, None)],
    "audit_mismatches": [(MONDAY, "log", "key_count", 3, None, None), (TUESDAY, "log", "row_count", 4, 3, 1)],
    "audit_history": [(MONDAY, 2, 1, False, 1), (TUESDAY, 1, 1, False, 2)],
    "audit_recheck": [(MONDAY, "log", "row_count", 6, 6, True), (MONDAY, "log", "key_count", 3, 6, False), (TUESDAY, "log", "row_count", 4, 4, True)],
    "integration_session_paths": [("100", "/start", 0, 1, 1, 1, at(12, 16, 10), at(12, 17, 1)), ("200", None, 0, 0, 0, 1, None, None)],
    "yearly_reading_count": [(2024, 3)],
    "station_measure_summary": [("s1", "TEMP", "A", 3, 50 / 3, 10.0, 20.0)],
    "sentinel_profile": [("TEMP", 4, 0, 0, 0, 1, 3), ("MAX", 4, 3, 1, 0, 0, 0), *[(m, 4, 4, 0, 0, 0, 0) for m in ("DEWP", "WDSP", "MXSPD", "GUST", "MIN", "PRCP")]],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_rows(spark, small_tables, name):
    got = getattr(catalog, name)(spark, small_tables).collect()
    assert sorted(map(tuple, got), key=str) == sorted(EXPECTED[name], key=str)


def test_landing_against_loaded_rows(spark, small_tables):
    got = {r.batch: tuple(r)[1:] for r in catalog.landing_vs_loaded(spark, small_tables).collect()}
    some = {MONDAY: (True, 1, 1.0, 6, True), TUESDAY: (False, 0, 0.0, 4, False), WEDNESDAY: (True, 1, 2.0, 0, False)}
    assert len(got) == 28 and {b: r for b, r in got.items() if r != (False, 0, 0.0, 0, True)} == some


def test_nulls_of_each_column(spark, small_tables):
    got = {r.column_name: r.null_count for r in catalog.click_null_profile(spark, small_tables).collect() if r.rows == 10}
    some = {"anonymousId": 2, "messageId": 2, "userId": 5, "event": 9, "timestamp": 3, "ym": 3, "ywd": 3, "properties": 2, "properties_path": 8, "partition_0": 0}
    assert len(got) == 28 and {c: got[c] for c in some} == some
    assert (got["properties_action_hospital_id"], got["properties_button_hospital_num"], got["properties_button_hospital_name"]) == (9, 7, 8)
