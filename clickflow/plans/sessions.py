"""Session tables and session reports over raw click events.

Visitor is ``anonymousId``, time the parsed instant of the collector's
``timestamp`` text, and the tie-break ``messageId``. All of these go through
``mark_sessions``, so every report shares one notion of a session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.text import strip_blanks
from clickflow.functions.time import local_time, parse_instant
from clickflow.operators.sessions import (
    DEFAULT_BUCKET_SECONDS,
    DEFAULT_GAP_SECONDS,
    DEALT,
    mark_sessions,
    session_id,
    session_rollup,
    session_starts,
)
from clickflow.plans.click_reports import clicked_hospital
from clickflow.schemas import BATCH_COLUMN

VISITOR = "anonymousId"
TIEBREAK = "messageId"
EVENT_AT = "event_at"


def session_events(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Project raw clicks to what sessions need (visitor, instant, tie-break)
    before any shuffle, so the wide payload never moves. Broken lines are
    spread by their landing folder."""
    return raw.select(
        F.col(VISITOR),
        parse_instant("timestamp").alias(EVENT_AT),
        F.col(TIEBREAK),
        *[F.col(c) for c in extra],
        F.pmod(F.xxhash64(BATCH_COLUMN), F.lit(256)).cast("int").alias(DEALT),
    )


def marked_events(
    raw: DataFrame,
    scope: Sequence[str] = (),
    extra: Sequence[str] = (),
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    ties: Sequence[str] = (TIEBREAK,),
) -> DataFrame:
    """Every click event with its gap, opening flag and session ordinal."""
    ev = session_events(raw, [*scope, *[c for c in extra if c not in scope]])
    return mark_sessions(ev, [VISITOR, *scope], EVENT_AT, list(ties), gap_seconds, bucket_seconds)


def _known_visitors(raw: DataFrame) -> DataFrame:
    """Rows of non-null visitors. Sessions are per visitor, so dropping the
    null visitor first changes no other visitor's sessions, and filtering
    before sessionizing keeps the plan's branches identical."""
    return raw.where(F.col(VISITOR).isNotNull())


def session_table(
    raw: DataFrame,
    scope: Sequence[str] = (),
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per session opening: ``session_id`` ('<visitor>-<n>'),
    ``anonymousid``, ``session_start_at`` and ``next_session_start_at``.

    By default sessions run continuously over all input; ``scope`` columns
    (such as the landing folder) restart numbering within each value and are
    appended to the output.
    """
    # Events at one time are alike here, so their long ids needn't be shuffled.
    # Those of events without a time are, since they spread these over buckets.
    events = session_events(raw, scope).withColumn(TIEBREAK, F.when(F.col(EVENT_AT).isNull(), F.col(TIEBREAK)))
    marked = mark_sessions(events, [VISITOR, *scope], EVENT_AT, TIEBREAK, gap_seconds, bucket_seconds)
    return session_starts(marked, VISITOR, EVENT_AT, scope)


def inactivity_gaps(raw: DataFrame) -> DataFrame:
    """Minutes since the same visitor's previous event, for every event."""
    return marked_events(raw).select(TIEBREAK, VISITOR, EVENT_AT, "gap_minutes")


def sessions_by_folder(raw: DataFrame) -> DataFrame:
    """The session table computed within each landing folder separately, as a
    daily job sees it: numbering restarts per folder."""
    return session_table(raw, scope=(BATCH_COLUMN,))


def session_summary(raw: DataFrame) -> DataFrame:
    """Per session of a known visitor: start, last event time, event count
    and duration in seconds."""
    return session_rollup(marked_events(_known_visitors(raw)), VISITOR, EVENT_AT)


def visitor_session_counts(raw: DataFrame) -> DataFrame:
    """Per non-null visitor: sessions, events, first and last event time."""
    return (
        marked_events(_known_visitors(raw))
        .groupBy(VISITOR)
        .agg(
            F.sum(F.col("opens_session").cast("long")).alias("sessions"),
            F.count(F.lit(1)).alias("events"),
            F.min(EVENT_AT).alias("first_event_at"),
            F.max(EVENT_AT).alias("last_event_at"),
        )
    )


def daily_session_counts(raw: DataFrame) -> DataFrame:
    """Sessions started and distinct visitors per Korean calendar day."""
    return (
        session_table(raw)
        .groupBy(F.to_date(local_time("session_start_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("anonymousid").alias("visitors"))
    )


def cross_folder_sessions(raw: DataFrame) -> DataFrame:
    """Sessions whose events arrived in more than one landing folder; a
    per-folder job splits each of them."""
    folder_num = F.col(BATCH_COLUMN).try_cast("decimal(38,0)")
    marked = marked_events(_known_visitors(raw), extra=(BATCH_COLUMN,))
    per_session = marked.groupBy(VISITOR, "session_seq").agg(
        F.countDistinct(BATCH_COLUMN).alias("folder_count"),
        F.min_by(BATCH_COLUMN, folder_num).alias("first_folder"),
        F.max_by(BATCH_COLUMN, folder_num).alias("last_folder"),
    )
    return per_session.where(F.col("folder_count") > 1).select(
        F.concat(F.col(VISITOR), F.lit("-"), F.col("session_seq").cast("string")).alias("session_id"),
        "folder_count",
        "first_folder",
        "last_folder",
    )


def hospital_session_funnel(raw: DataFrame) -> DataFrame:
    """Per hospital: the sessions that viewed its page, those of them that went
    on to click an action or button for it, and their share.

    A session counts once for a hospital, and only if the click came at or after
    its first view there. Events without a valid time divide sessions but are
    neither views nor clicks.
    """
    viewed = F.when(F.col("type") == "page", strip_blanks("hospitalId"))
    events = marked_events(_known_visitors(raw).withColumns({"viewed": viewed, "clicked": clicked_hospital(0)}), extra=("viewed", "clicked"))
    steps = F.array(F.struct(F.col("viewed").alias("id"), F.lit(True).alias("view")), F.struct(F.col("clicked").alias("id"), F.lit(False).alias("view")))
    steps = events.where(F.col(EVENT_AT).isNotNull()).select(VISITOR, "session_seq", EVENT_AT, F.explode(steps).alias("step")).where("step.id != ''")
    per_session = steps.groupBy(VISITOR, "session_seq", F.col("step.id").alias("hospital_id")).agg(
        F.min(F.when(F.col("step.view"), F.col(EVENT_AT))).alias("first_view"), F.max(F.when(~F.col("step.view"), F.col(EVENT_AT))).alias("last_click")
    )
    counts = per_session.where("first_view is not null").groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("view_sessions"), F.count_if(F.col("last_click") >= F.col("first_view")).alias("click_sessions")
    )
    return counts.withColumn("conversion", F.col("click_sessions") / F.col("view_sessions"))


def session_length_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of events per session and
    of session duration (rank error about 1/accuracy of the count)."""
    s = session_summary(raw)
    probs = [0.5, 0.9, 0.99]
    ev = F.percentile_approx(F.col("event_count").cast("double"), probs, accuracy)
    du = F.percentile_approx(F.col("duration_seconds"), probs, accuracy)
    q = s.agg(ev.alias("e"), du.alias("d"))
    return q.select(
        F.explode(
            F.array(
                F.struct(F.lit("event_count").alias("metric"), F.col("e").alias("p")),
                F.struct(F.lit("duration_seconds").alias("metric"), F.col("d").alias("p")),
            )
        ).alias("r")
    ).select(
        F.col("r.metric").alias("metric"),
        F.get(F.col("r.p"), 0).alias("p50"),
        F.get(F.col("r.p"), 1).alias("p90"),
        F.get(F.col("r.p"), 2).alias("p99"),
    )


def session_table_from_events(
    ev: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """The session table over already projected events
    (``anonymousId``, ``event_at``, ``messageId``)."""
    marked = mark_sessions(ev, [VISITOR], EVENT_AT, TIEBREAK, gap_seconds, bucket_seconds)
    return session_starts(marked, VISITOR, EVENT_AT)


def session_event_log(raw: DataFrame) -> DataFrame:
    """Every click event with the id of the session it belongs to (the
    latest opening at or before it) and whether it opens that session, so
    per-session funnels and dwell times can join on ``session_id``.

    Copies of one event delivered to two folders tie on time and id; the
    earlier folder's copy is taken as the first, so the result is the same
    on every run."""
    marked = marked_events(raw, extra=(BATCH_COLUMN,), ties=(TIEBREAK, BATCH_COLUMN))
    return marked.select(
        TIEBREAK,
        VISITOR,
        EVENT_AT,
        BATCH_COLUMN,
        session_id(VISITOR, "session_seq").alias("session_id"),
        F.col("opens_session"),
    )
