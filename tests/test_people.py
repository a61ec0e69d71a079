"""Identity groups, retention, the hospital funnel and search credit on small
made-up feeds with expected rows written out."""

from __future__ import annotations

from clickflow.plans.attribution import search_click_attribution
from clickflow.plans.logs import click_event_log
from clickflow.plans.sessions import hospital_session_funnel
from clickflow.plans.visitors import visitor_identity_groups, weekly_visitor_retention
from tests.builders import click_rows, procedure_rows


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


def test_identity_groups(spark):
    seen = [("v3", "1"), ("v2", "1"), ("v2", "2"), ("v1", "2"), ("v4", None), ("v4", None), ("1", "3"), ("3", "v4"), (None, "9"), ("", "8"), ("v2", "1")]
    got = visitor_identity_groups(click_rows(spark, [{"anonymousId": v, "userId": u} for v, u in seen]))
    assert got.columns == ["anonymousId", "person_id", "visitors", "users"]
    assert rows(got) == [
        ("", "", 1, 1), ("1", "1", 1, 1), ("3", "3", 1, 1),
        ("v1", "v1", 3, 2), ("v2", "v1", 3, 2), ("v3", "v1", 3, 2), ("v4", "v4", 1, 0),
    ]


def test_weekly_retention(spark):
    # Sundays in Korean time: 2024-12-15, -22 and -29.
    seen = [("a", "2024-12-16"), ("a", "2024-12-17"), ("a", "2024-12-30"), ("b", "2024-12-16"), ("b", "2024-12-23"), ("c", "2024-12-23"), (None, "2024-12-16"), ("d", "bad")]
    log = click_event_log(click_rows(spark, [{"anonymousId": v, "timestamp": f"{d}T00:00:00Z"} for v, d in seen]))
    got = [(str(w), n, v, s) for w, n, v, s in rows(weekly_visitor_retention(log))]
    assert got == [("2024-12-15", 0, 2, 1.0), ("2024-12-15", 1, 1, 0.5), ("2024-12-15", 2, 1, 0.5), ("2024-12-22", 0, 1, 1.0)]


def event(visitor, minute, view=None, click=None, user=None):
    time = None if minute is None else f"2024-12-16T{10 + minute // 60}:{minute % 60:02d}:00Z"
    hospital = {"properties": {"button": {"name": "call", "hospital": [click, "name"]}}} if click else {}
    return {"anonymousId": visitor, "userId": user, "messageId": f"{minute}", "timestamp": time, "type": "page" if view else "track", "hospitalId": view, **hospital}


def test_hospital_funnel(spark):
    events = [
        event("a", 0, view=" 7"), event("a", 1, view="7"), event("a", 2, click="7\t"), event("a", 3, click="8"),
        event("a", 50, view="7"), event("b", 0, click="7"), event("b", 5, view="7"), event("c", 0, view="8"), event("c", 0, click="8"),
        event(None, 0, view="9"), event("d", None, view="9"), event("e", 0, view=" "),
    ]
    got = rows(hospital_session_funnel(click_rows(spark, events)))
    assert got == [("7", 3, 1, 1 / 3), ("8", 1, 1, 1.0)]


def test_search_credit(spark):
    search = lambda user, minute, keyword: {
        "userId": user, "timestamp": f"2024-12-16T{10 + minute // 60}:{minute % 60:02d}:00Z", "context": {"page": {"search": {"keyword": keyword}}}
    }
    searches = [
        search("1", 0, "Nose "), search("1", 10, "eyes"), search("1", 10, "chin"), search("1", 10, "chin"), search("2", 0, "nose"),
        search("2", 300, "late"), search(None, 0, "nose"), search("3", 0, " "), search("3", 0, None),
    ]
    clicks = [
        event("a", 0, click="7", user="1"), event("a", 9, click="7", user="1"), event("b", 10, click="7", user="1"), event("a", 200, click="7", user="1"),
        event("c", 299, click="7", user="2"), event("d", 5, click="7"), event("e", 5, click="7", user="3"), event("a", 20, view="7", user="1"),
    ]
    got = search_click_attribution(click_rows(spark, clicks), procedure_rows(spark, searches))
    assert got.columns == ["keyword", "searches", "credited_clicks", "credited_users"]
    assert rows(got) == [("chin", 2, 2, 1), ("eyes", 1, 0, 0), ("late", 1, 0, 0), ("nose", 2, 3, 2)]
