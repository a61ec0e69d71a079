"""Incremental runs over landing folders that fill up over time."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.plans.logs import click_event_log
from clickflow.plans.sessions import session_table
from clickflow.schemas import BATCH_COLUMN
from clickflow.sources.feeds import read_table
from clickflow.streaming import counts, ingest
from clickflow.streaming.sessions import incremental_sessions
from tests.builders import click_rows

FOLDERS = ["1734307200000", "1734393600000", "1734480000000"]


def _land(raw, root, batch, part):
    """Deliver one folder's rows as new JSON files directly under <root>/<batch>/."""
    tmp = f"{root}-staging/{batch}-{part}"
    raw.where(F.col(BATCH_COLUMN) == batch).drop(BATCH_COLUMN).write.json(tmp)
    os.makedirs(f"{root}/{batch}", exist_ok=True)
    for name in os.listdir(tmp):
        if name.endswith(".json"):
            os.rename(f"{tmp}/{name}", f"{root}/{batch}/{part}-{name}")


def _late(raw):
    return F.col("timestamp").startswith("2024-12-16") & (F.col(BATCH_COLUMN) != FOLDERS[0])


def test_ingest_runs_add_each_file_once(spark, tables, workdir):
    raw = read_table(spark, tables, "click_events").where(F.col(BATCH_COLUMN).isin(*FOLDERS))
    land, out, ck = f"{workdir}/land", f"{workdir}/log", f"{workdir}/ck"
    on_time, late = raw.where(~_late(raw) | _late(raw).isNull()), raw.where(_late(raw))
    _land(on_time, land, FOLDERS[0], "a")
    ingest.ingest_new_files(spark, land, out, ck)
    first = ingest.ingested_log(spark, out).count()
    ingest.ingest_new_files(spark, land, out, ck)
    assert ingest.ingested_log(spark, out).count() == first
    for b in FOLDERS[1:]:
        _land(on_time, land, b, "a")
    for b in FOLDERS:
        _land(late, land, b, "late")
    ingest.ingest_new_files(spark, land, out, ck)
    got = ingest.ingested_log(spark, out)
    expected = click_event_log(raw)
    got = got.select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_streaming_counters_match_batch(spark, tables, workdir):
    raw = read_table(spark, tables, "click_events").where(F.col(BATCH_COLUMN).isin(*FOLDERS))
    land, state = f"{workdir}/land", f"{workdir}/state"
    _land(raw, land, FOLDERS[0], "a")
    counts.folder_counts_run(spark, land, state)
    counts.session_window_run(spark, land, f"{workdir}/sw")
    for b in FOLDERS[1:]:
        _land(raw, land, b, "a")
    counts.folder_counts_run(spark, land, state)
    counts.session_window_run(spark, land, f"{workdir}/sw")
    got = counts.folder_counts_result(spark, state)
    expected = raw.groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("messageId").isNull()).alias("null_ids"),
        F.countDistinct("messageId").alias("distinct_ids"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    from clickflow.functions.time import parse_instant

    from pyspark.sql import Window

    ev = raw.select("anonymousId", parse_instant("timestamp").alias("t")).where("anonymousId is not null and t is not null")
    us = F.unix_micros("t")
    gap = us - F.lag(us).over(Window.partitionBy("anonymousId").orderBy("t"))
    by_rule = (
        ev.withColumn("gap", gap)
        .groupBy("anonymousId")
        .agg(F.count_if(F.col("gap").isNull() | (F.col("gap") >= 1_800_000_000)).alias("session_count"))
    )
    sw = counts.session_window_result(spark, f"{workdir}/sw")
    assert sorted(map(tuple, sw.collect())) == sorted(map(tuple, by_rule.collect()))


def test_incremental_sessions_equal_full_recompute(spark, tables, workdir):
    raw = read_table(spark, tables, "click_events").where(F.col(BATCH_COLUMN).isin(*FOLDERS))
    got = incremental_sessions(spark, raw, f"{workdir}/state")
    expected = session_table(raw)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    again = incremental_sessions(spark, raw, f"{workdir}/state")
    assert again.count() == expected.count()


def test_incremental_sessions_survive_a_failed_run(spark, tables, workdir, monkeypatch):
    import clickflow.streaming.sessions as inc

    raw = read_table(spark, tables, "click_events").where(F.col(BATCH_COLUMN).isin(*FOLDERS))
    real = inc.record_state
    calls = {"n": 0}

    def failing(spark_, folder, text):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped before the second run was recorded")
        real(spark_, folder, text)

    monkeypatch.setattr(inc, "record_state", failing)
    try:
        incremental_sessions(spark, raw, f"{workdir}/state")
    except RuntimeError:
        pass
    monkeypatch.setattr(inc, "record_state", real)
    assert inc.processed_folders(spark, f"{workdir}/state") == FOLDERS[0]
    got = incremental_sessions(spark, raw, f"{workdir}/state")
    expected = session_table(raw)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_ingest_resumes_after_a_stop(spark, tables, workdir):
    """A query stopped after its first micro-batch leaves a checkpoint from
    which the next run finishes the rest, each row landing once."""
    import time

    raw = read_table(spark, tables, "click_events").where(F.col(BATCH_COLUMN).isin(*FOLDERS))
    land, out, ck = f"{workdir}/land", f"{workdir}/log", f"{workdir}/ck"
    for i, b in enumerate(FOLDERS):
        _land(raw, land, b, f"p{i}")
    schema, transform = ingest.FEEDS["click"]
    stream = transform(ingest.landing_stream(spark, land, schema, max_files_per_trigger=1))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", ck)
        .partitionBy(BATCH_COLUMN)
        .trigger(processingTime="2 seconds")
        .start(out)
    )
    deadline = time.time() + 120
    while (query.lastProgress is None or query.lastProgress["numInputRows"] == 0) and time.time() < deadline:
        time.sleep(0.5)
    query.stop()
    partial = ingest.ingested_log(spark, out).count()
    assert 0 < partial <= raw.count()
    ingest.ingest_new_files(spark, land, out, ck)
    got = ingest.ingested_log(spark, out)
    expected = click_event_log(raw)
    got = got.select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_incremental_sessions_after_compaction(spark, tables, workdir):
    import clickflow.streaming.sessions as inc

    raw = read_table(spark, tables, "click_events").where(F.col(BATCH_COLUMN).isin(*FOLDERS))
    state = f"{workdir}/state"
    incremental_sessions(spark, raw.where(F.col(BATCH_COLUMN).isin(*FOLDERS[:2])), state)
    inc.compact(spark, state)
    assert inc.processed_folders(spark, state) == FOLDERS[1]
    got = incremental_sessions(spark, raw, state)
    expected = session_table(raw)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    every = incremental_sessions(spark, raw, f"{workdir}/state2", compact_every=1)
    assert every.exceptAll(expected).count() == 0 and expected.exceptAll(every).count() == 0


# Made-up events: few visitors, grid times (ties, exact 30-minute gaps, bucket
# edges) and folders assigned at random, so rows often land in a later or an
# earlier folder than their time.
_folder_events = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=40).map(lambda k: k * 900 + (k % 3))),
        st.sampled_from(["m1", "m2", None]),
        st.sampled_from(FOLDERS),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=_folder_events)
def test_incremental_sessions_random_arrivals(spark, events, tmp_path_factory):
    import datetime as dt

    from tests.builders import click_rows

    base = dt.datetime(2024, 12, 16, tzinfo=dt.timezone.utc)
    recs = [
        {
            "anonymousId": v,
            "messageId": m,
            "timestamp": None if t is None else (base + dt.timedelta(seconds=t)).strftime("%Y-%m-%dT%H:%M:%SZ"),
            BATCH_COLUMN: f,
        }
        for v, t, m, f in events
    ]
    raw = click_rows(spark, recs)
    state = str(tmp_path_factory.mktemp("inc"))
    got = incremental_sessions(spark, raw, state, bucket_seconds=1800)
    expected = session_table(raw)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_files_with_old_dates_are_ingested(spark, workdir):
    """A moved or copied file may keep a modification time of long ago."""
    raw = click_rows(spark, [{"messageId": m, "partition_0": b} for m, b in (("m1", FOLDERS[1]), ("m2", FOLDERS[0]))])
    land, out, ck = f"{workdir}/land", f"{workdir}/log", f"{workdir}/ck"
    _land(raw, land, FOLDERS[1], "a")
    ingest.ingest_new_files(spark, land, out, ck)
    _land(raw, land, FOLDERS[0], "old")
    for name in os.listdir(f"{land}/{FOLDERS[0]}"):
        os.utime(f"{land}/{FOLDERS[0]}/{name}", (1_000_000_000, 1_000_000_000))
    ingest.ingest_new_files(spark, land, out, ck)
    assert sorted(r["messageId"] for r in ingest.ingested_log(spark, out).collect()) == ["m1", "m2"]


def test_incremental_sessions_take_late_folders_and_late_rows(spark, workdir):
    day = lambda d, h, visitor: {"anonymousId": visitor, "messageId": f"{visitor}{d}{h}", "timestamp": f"2024-12-{d}T{h}:00:00Z"}
    rows = [{**day(16 + i, h, v), "partition_0": f} for i, f in enumerate(FOLDERS) for h in (10, 12) for v in "ab"]
    all_rows = click_rows(spark, [*rows, {**day(17, 11, "a"), "partition_0": FOLDERS[1]}])
    without_second = click_rows(spark, [r for r in rows if r["partition_0"] != FOLDERS[1]])
    state = f"{workdir}/state"
    for raw in (without_second, click_rows(spark, rows), all_rows):
        got, expected = incremental_sessions(spark, raw, state), session_table(raw)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
