"""Gap-based sessions: boundary cases and agreement with a single-window
version of the same rule."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickflow.operators.sessions import bucket_events, bucket_key_names
from clickflow.plans import sessions as ss
from clickflow.sources.feeds import read_table
from tests.builders import click_rows


def _events(spark, spec):
    recs = []
    for i, (visitor, t) in enumerate(spec):
        recs.append({"anonymousId": visitor, "messageId": f"m{i:03d}", "timestamp": t})
    return click_rows(spark, recs)


CASES = [
    ("a", ["10:00:00", "10:30:00"], ["10:00:00"]),
    ("b", ["10:00:00", "10:30:01"], ["10:00:00", "10:30:01"]),
    ("c", ["10:00:00", "10:30:00.900"], ["10:00:00"]),
    ("d", ["10:00:00", "10:20:00", "10:40:00", "11:00:00"], ["10:00:00"]),
    ("e", ["10:00:00", "10:00:00", "12:00:00"], ["10:00:00", "12:00:00"]),
    ("f", [None, "10:00:00"], [None, "10:00:00"]),
    (None, ["10:00:00", "10:10:00"], ["10:00:00"]),
]


def _t(s):
    return None if s is None else f"2024-01-01T{s}Z"


def _dt(s):
    return None if s is None else dt.datetime.fromisoformat(f"2024-01-01T{s}")


@pytest.mark.parametrize("bucket", [60, 3600, 10**9])
def test_boundary_cases(spark, bucket):
    spec = [(v, _t(t)) for v, ts, _ in CASES for t in ts]
    table = ss.session_table(_events(spark, spec), bucket_seconds=bucket).collect()
    for visitor, _, starts in CASES:
        got = sorted(
            ((r["session_id"], r["session_start_at"]) for r in table if r["anonymousid"] == visitor),
            key=lambda x: (x[1] is not None, x[1] or dt.datetime.min),
        )
        assert [s for _, s in got] == [_dt(s) for s in starts], visitor
        if visitor is None:
            assert all(i is None for i, _ in got)
        else:
            assert sorted(i for i, _ in got) == sorted(f"{visitor}-{n}" for n in range(1, len(starts) + 1))
    nxt = {r["session_id"]: r["next_session_start_at"] for r in table if r["anonymousid"] == "b"}
    assert nxt == {"b-1": _dt("10:30:01"), "b-2": None}


def _single_window(raw):
    """The rule in one window per visitor: the plain way to state it."""
    ev = ss.session_events(raw)
    w = Window.partitionBy("anonymousId").orderBy(F.col("event_at").asc_nulls_first(), F.col("messageId").asc_nulls_first())
    s = F.unix_seconds("event_at")
    ev = ev.withColumn("gap", s - F.lag(s).over(w)).withColumn("rn", F.row_number().over(w))
    ev = ev.withColumn("opens", (F.col("rn") == 1) | F.col("gap").isNull() | (F.col("gap") > 1800))
    ev = ev.withColumn("seq", F.sum(F.col("opens").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return ev.select(
        "anonymousId", "event_at", "messageId", (F.col("gap") / 60.0).alias("gap_minutes"), "opens", "seq"
    )


@pytest.mark.parametrize("bucket", [300, 3600, 86400])
def test_matches_single_window_on_odd_rows(spark, odd_tables, bucket):
    raw = read_table(spark, odd_tables, "click_events")
    marked = ss.marked_events(raw, bucket_seconds=bucket).select(
        "anonymousId", "event_at", "messageId", "gap_minutes", F.col("opens_session").alias("opens"),
        F.col("session_seq").alias("seq"),
    )
    expected = _single_window(raw)
    assert marked.exceptAll(expected).count() == 0
    assert expected.exceptAll(marked).count() == 0


def test_session_table_matches_single_window(spark, odd_tables):
    raw = read_table(spark, odd_tables, "click_events")
    ev = _single_window(raw).where("opens")
    w = Window.partitionBy("anonymousId").orderBy(F.col("event_at").asc_nulls_first(), F.col("messageId").asc_nulls_first())
    expected = ev.select(
        F.concat("anonymousId", F.lit("-"), F.col("seq").cast("string")).alias("session_id"),
        F.col("anonymousId").alias("anonymousid"),
        F.col("event_at").alias("session_start_at"),
        F.lead("event_at").over(w).alias("next_session_start_at"),
    )
    got = ss.session_table(raw)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_summary_counts_every_event_of_known_visitors(spark, odd_tables):
    raw = read_table(spark, odd_tables, "click_events")
    total = ss.session_summary(raw).agg(F.sum("event_count")).first()[0]
    assert total == raw.where(F.col("anonymousId").isNotNull()).count()


def test_heavy_visitor_is_spread_over_buckets(spark):
    """A visitor owning most rows lands in many window partitions."""
    spec = [("bot", f"2024-01-01T{h:02d}:{m:02d}:00Z") for h in range(24) for m in range(0, 60, 10)]
    marked = ss.marked_events(_events(spark, spec), bucket_seconds=3600)
    assert marked.where("opens_session").count() == 1
    assert marked.agg(F.max("session_seq")).first()[0] == 1
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_event_session_ids_match_single_window(spark, odd_tables):
    raw = read_table(spark, odd_tables, "click_events")
    got = ss.session_event_log(raw).select("messageId", "anonymousId", "event_at", "session_id", "opens_session")
    e = _single_window(raw)
    expected = e.select(
        "messageId", "anonymousId", "event_at",
        F.concat("anonymousId", F.lit("-"), F.col("seq").cast("string")).alias("session_id"),
        F.col("opens").alias("opens_session"),
    )
    assert got.count() == raw.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


# Made-up visitors and times on a coarse grid, so ties, exact 30-minute
# gaps and bucket edges are common.
_grid_times = st.one_of(st.none(), st.integers(min_value=0, max_value=48).map(lambda k: k * 900 + (k % 3)))
_grid_events = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), _grid_times, st.sampled_from(["m1", "m2", None])),
    min_size=1,
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=_grid_events, bucket=st.sampled_from([600, 3600]))
def test_random_events_match_single_window(spark, events, bucket):
    import datetime as dt

    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    recs = [
        {"anonymousId": v, "messageId": m,
         "timestamp": None if t is None else (base + dt.timedelta(seconds=t)).strftime("%Y-%m-%dT%H:%M:%SZ")}
        for v, t, m in events
    ]
    raw = click_rows(spark, recs)
    got = ss.marked_events(raw, bucket_seconds=bucket).select(
        "anonymousId", "event_at", "messageId", "gap_minutes",
        F.col("opens_session").alias("opens"), F.col("session_seq").alias("seq"),
    )
    expected = _single_window(raw)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    table = ss.session_table(raw, bucket_seconds=bucket)
    assert table.count() == expected.where("opens").count()


# Made-up events in made-up folders, to check numbering restarts per folder.
_scoped_events = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=30).map(lambda k: k * 900 + (k % 3))),
        st.sampled_from(["m1", "m2", None]),
        st.sampled_from(["1704067200000", "1704153600000"]),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=_scoped_events)
def test_sessions_per_folder_match_single_window(spark, events):
    import datetime as dt

    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    recs = [
        {"anonymousId": v, "messageId": m, "partition_0": f,
         "timestamp": None if t is None else (base + dt.timedelta(seconds=t)).strftime("%Y-%m-%dT%H:%M:%SZ")}
        for v, t, m, f in events
    ]
    raw = click_rows(spark, recs)
    ev = ss.session_events(raw, ["partition_0"])
    order = [F.col("event_at").asc_nulls_first(), F.col("messageId").asc_nulls_first()]
    w = Window.partitionBy("anonymousId", "partition_0").orderBy(*order)
    s = F.unix_seconds("event_at")
    e = ev.withColumn("g", s - F.lag(s).over(w)).withColumn("rn", F.row_number().over(w))
    starts = e.where("rn = 1 or g is null or g > 1800")
    expected = starts.select(
        F.concat("anonymousId", F.lit("-"), F.row_number().over(w).cast("string")).alias("session_id"),
        F.col("anonymousId").alias("anonymousid"),
        F.col("event_at").alias("session_start_at"),
        F.lead("event_at").over(w).alias("next_session_start_at"),
        "partition_0",
    )
    got = ss.sessions_by_folder(raw)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_many_events_in_one_hour_take_linear_work(spark):
    """No window frame reaches from a row to the partition's end, which Spark
    would scan again for every row."""
    raw = click_rows(spark, [{"anonymousId": "a", "messageId": "m", "timestamp": "2024-01-01T00:00:00Z"}])
    plan = ss.session_table(raw)._jdf.queryExecution().toString()
    assert "unboundedpreceding" in plan.lower() and "unboundedfollowing" not in plan.lower()


def test_events_without_time_are_spread(spark):
    """Broken lines and one visitor's events without a time fall into many
    buckets, and the visitor's sessions are still numbered by event id."""
    ids = [f"ajs-next-{i:04x}{i}" for i in range(0, 65536, 101)] + ["", "a", "ajs-next-", "ajs-next-é", "zz", None]
    rows = [{"anonymousId": "crawler", "messageId": m, "partition_0": "1"} for m in ids]
    rows += [{"partition_0": str(f)} for f in range(100) for _ in range(5)]
    raw = click_rows(spark, rows)
    events = bucket_events(ss.session_events(raw), [ss.VISITOR], ss.EVENT_AT, ss.TIEBREAK)
    sizes = [r["count"] for r in events.groupBy(*bucket_key_names(1)).count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) <= 0.05 * len(rows)
    marked = ss.marked_events(raw).where("anonymousId is not null").orderBy("session_seq").collect()
    assert [r["messageId"] for r in marked] == sorted(ids, key=lambda m: (m is not None, (m or "").encode()))
    assert [r["session_seq"] for r in marked] == list(range(1, len(ids) + 1))
