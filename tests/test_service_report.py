"""The service report on small made-up feeds with expected rows."""

from __future__ import annotations

import os
from datetime import date

import pytest

from clickflow.plans.service_report import daily_report_refresh, refresh_folder
from clickflow.sources import ledger
from clickflow.sources.ledger import Ledger
from tests.builders import click_rows, procedure_rows

COLUMNS = ["day", "events", "visitors", "new_visitors", "searches", "promotion_views", "promotion_clicks", "last_batch"]


def _feeds(spark):
    click = lambda visitor, day, batch: {"anonymousId": visitor, "timestamp": day and f"2024-12-{day}T00:00:00.000Z", "partition_0": batch}
    other = lambda event, day, batch: {"event": event, "timestamp": f"2024-12-{day}T20:00:00Z", "partition_0": batch}
    clicks = [click("a", 16, "1"), click("a", 16, "1"), click("b", 17, "1"), click(None, 16, "1"), click("x", None, "1")]
    clicks += [click("a", 17, "2"), click("c", 17, "2"), click("c", 19, "2")]
    clicks += [click("b", 15, "3"), click("c", 18, "3"), click("c", 18, "3")]  # late: b was new on the 17th
    others = [other("Products Searched", 15, "1"), other("Promotion Viewed", 16, "2"), other("products searched", 16, "2"), other("Promotion Clicked", 19, "4")]
    return click_rows(spark, clicks), procedure_rows(spark, others)


EXPECTED = [
    (date(2024, 12, 15), 1, 1, 1, 0, 0, 0, "3"),
    (date(2024, 12, 16), 3, 1, 1, 1, 0, 0, "1"),
    (date(2024, 12, 17), 3, 3, 1, 0, 1, 0, "2"),
    (date(2024, 12, 18), 2, 1, 0, 0, 0, 0, "3"),
    (date(2024, 12, 19), 1, 1, 0, 0, 0, 0, "2"),
    (date(2024, 12, 20), 0, 0, 0, 0, 0, 1, "4"),
]


def test_late_rows_restate_later_days(spark, workdir):
    clicks, others = _feeds(spark)
    got = daily_report_refresh(spark, clicks, others, workdir)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == EXPECTED


def test_a_folder_changes_only_its_days(spark, workdir):
    clicks, others = _feeds(spark)
    for batch in ("1", "2", "3"):
        refresh_folder(spark, clicks.where(f"partition_0 = '{batch}'"), others.where(f"partition_0 = '{batch}'"), batch, workdir)
    runs = {batch: spark.read.parquet(f"{workdir}/report/taken={run}") for batch, run in Ledger(spark, workdir).runs.items()}
    days = {batch: sorted(r.day.day for r in rows.collect()) for batch, rows in runs.items()}
    # folder 3 has no row of the 17th, but takes new visitor b from it
    assert days == {"1": [16, 17], "2": [17, 19], "3": [15, 17, 18]}


def test_goes_on_after_a_stop(spark, workdir, monkeypatch):
    clicks, others = _feeds(spark)
    recorded = []

    def stop_at_second(spark_, root, text):
        if len(recorded) == 1:
            raise RuntimeError("stopped")
        recorded.append(text)
        original(spark_, root, text)

    original = ledger.record_state
    monkeypatch.setattr(ledger, "record_state", stop_at_second)
    with pytest.raises(RuntimeError):
        daily_report_refresh(spark, clicks, others, workdir)
    monkeypatch.undo()
    runs = lambda: sum("=" in name for name in os.listdir(f"{workdir}/report"))
    assert runs() == 2  # the second folder's tables are complete but weren't recorded
    assert sorted(map(tuple, daily_report_refresh(spark, clicks, others, workdir).collect())) == EXPECTED
    assert sorted(map(tuple, daily_report_refresh(spark, clicks, others, workdir).collect())) == EXPECTED
    assert runs() == 5
