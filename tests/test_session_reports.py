"""Reports on sessions, users and deliveries over small made-up feeds, with expected rows."""

from __future__ import annotations

from datetime import date, datetime
from clickflow.plans import event_store
from clickflow.plans.companions import hospital_companions
from clickflow.plans.erasure import erase_users
from clickflow.plans.event_store import add_folder, deduplicated_event_log
from clickflow.sources.workspace import published_run
from tests.builders import click_rows, procedure_rows


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def click(visitor, time, day=16, **more):
    return {"anonymousId": visitor, "timestamp": time and f"2024-12-{day}T{time}Z", **more}


def test_companions(spark):
    viewed = {"1": "abc", "2": "ab", "3": "a", "4": "d", "5": "ca"}
    events = [{"userId": u, "type": "page", "hospitalId": f" {h}"} for u, hospitals in viewed.items() for h in hospitals] * 2
    events += [{"userId": None, "type": "page", "hospitalId": "d"}, {"userId": "1", "type": "track", "hospitalId": "d"}, {"userId": "4", "type": "page", "hospitalId": " "}]
    expected = [("a", 1, "b", 2, 0.5), ("a", 2, "c", 2, 0.5), ("b", 1, "a", 2, 0.5), ("b", 2, "c", 1, 1 / 3), ("c", 1, "a", 2, 0.5), ("c", 2, "b", 1, 1 / 3)]
    assert rows(hospital_companions(click_rows(spark, events))) == expected
    assert rows(hospital_companions(click_rows(spark, events), most=1)) == [r for r in expected if r[1] == 1]


def test_each_event_is_kept_once(spark, workdir):
    one = {"messageId": "m", "timestamp": "2024-12-16T10:00:00Z", "properties": {"button": {"hospital": ["7", None]}}}
    other = one | {"properties": {"button": {"hospital": ["7", ""]}}}
    events = [one | {"partition_0": "2"}, one | {"partition_0": "2"}, one | {"partition_0": "1"}, other | {"partition_0": "2"}, {"messageId": "x", "partition_0": "3"}, {"partition_0": "1"}]
    table = click_rows(spark, events)
    add_folder(spark, table.where("partition_0 = '1'"), "1", workdir)  # then the job is stopped
    time = datetime(2024, 12, 16, 10)
    expected = [("m", None, None, None, time, time.date(), "1"), ("m", None, None, None, time, time.date(), "2"), ("x", None, None, None, None, None, "3")]
    assert rows(deduplicated_event_log(spark, table, workdir)) == expected
    assert rows(deduplicated_event_log(spark, table.unionByName(click_rows(spark, [one | {"partition_0": "4"}])), workdir)) == expected


def test_the_days_of_all_waiting_folders_are_found_together(spark, workdir, monkeypatch):
    times = [("1", "2024-12-16T10:00:00Z"), ("2", "2024-12-16T23:59:59-01:00"), ("2", "2024-12-16T10:00:00Z"), ("2", "2024-12-16T11:00:00Z"), ("3", None), ("3", "soon")]
    table = click_rows(spark, [{"messageId": "m", "timestamp": time, "partition_0": folder} for folder, time in times])
    add_folder(spark, table.where("partition_0 = '1'"), "1", workdir)
    found = {}
    monkeypatch.setattr(event_store, "add_folder", lambda spark, clicks, batch, root, days: found.update({batch: sorted(days)}))
    deduplicated_event_log(spark, table, workdir)
    assert found == {"2": ["2024-12-16", "2024-12-17"], "3": [event_store.NO_DAY]}


def test_requested_users_are_erased(spark, workdir):
    """Ids are made up. User 1 is to be erased and shares device d with user 2."""
    events = [("1", "d", "1"), (None, "d", "2"), ("2", "d", "1"), (None, "e", "1"), (None, None, "1"), ("1", None, "2"), ("2", "e", "2")]
    clicks = click_rows(spark, [{"userId": u, "anonymousId": a, "partition_0": f, "messageId": str(i)} for i, (u, a, f) in enumerate(events)])
    others = procedure_rows(spark, [{"userId": "1", "traits": {"customerId": "c"}}, {"traits": {"customerId": "c"}}, {"traits": {"customerId": "d"}}], "1")
    requests = spark.createDataFrame([("1",), ("1",), (None,), ("99",)], "userId string")
    got = erase_users(spark, clicks, others, requests, workdir)
    assert rows(got.select("feed", "partition_0", "rows", "erased_by_user", "erased_by_link", "kept")) == [("click", "1", 4, 1, 0, 3), ("click", "2", 3, 1, 1, 1), ("procedure", "1", 3, 1, 1, 1)]
    kept = spark.read.parquet(f"{published_run(spark, workdir)}/click")
    assert sorted(r.messageId for r in kept.collect()) == ["2", "3", "4", "6"] and set(kept.columns) == set(clicks.columns)
