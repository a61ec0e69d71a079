"""Gap-based visitor sessions.

An event opens a session when it is its visitor's first, when its time or
the previous event's time is null, or when the two times, cut to whole
epoch seconds, lie more than ``gap_seconds`` apart. Events are ordered per
visitor by time then by a tie-break column, nulls first.

Skew: one visitor (a crawler, or the shared null visitor) may own a large
share of all events, so a window partitioned by visitor alone would put
that share in a single task. ``mark_sessions`` therefore partitions by
(visitor, time bucket): the heavy visitor is spread over as many tasks as it
has buckets. A compact per-bucket summary (one row per visitor and bucket)
carries what crosses a bucket edge: the previous bucket's last time, the
number of sessions opened before, and the next opening after. The big
events side is shuffled once; the summary is small and is the only other
thing that moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_GAP_SECONDS = 1800
DEFAULT_BUCKET_SECONDS = 3600

# Events whose time is null have buckets of their own, from NULL_BUCKET up to
# NULL_BUCKETS_END; these sort before every real bucket.
NULL_BUCKET = -(2**62)
NULL_BUCKETS_END = NULL_BUCKET + 2**20

# Most event ids start with this text; the two characters behind it spread
# null-time events over buckets in the order of their ids.
ID_PREFIX = "ajs-next-"

# Optional column of the input, 0 to 255, that says how to spread broken lines.
DEALT = "__sess_dealt"

# Helper column names (dropped from the result).
_K = "__sess_key"
_KN = "__sess_key_null"
_B = "__sess_bucket"
_S = "__sess_secs"
_RN = "__sess_rn"
_PREV = "__sess_prev_secs"
_OPEN = "__sess_open_local"
_CNT = "__sess_local_count"
_NEXT = "__sess_next_local"


def _key_columns(keys: Sequence[str]) -> tuple[list[Column], list[str]]:
    """Null-safe key columns: each key becomes (value, is-null) so plain
    equality joins and hash partitioning treat null as one group."""
    cols: list[Column] = []
    names: list[str] = []
    for i, k in enumerate(keys):
        cols.append(F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"{_K}{i}"))
        cols.append(F.col(k).isNull().alias(f"{_KN}{i}"))
        names += [f"{_K}{i}", f"{_KN}{i}"]
    return cols, names


def in_null_bucket(bucket: Column | None = None) -> Column:
    return (F.col(_B) if bucket is None else bucket) < F.lit(NULL_BUCKETS_END)


def _null_time_bucket(visitor: str, tiebreak: str, dealt: Column) -> Column:
    """The bucket of an event without a time. It never falls as the tie-break
    rises, so these events keep their order across buckets. Broken lines, which
    have no visitor and no id either, have no order to keep; they are all alike
    and would meet in one bucket, so ``dealt`` spreads them."""
    tie = F.col(tiebreak).cast("string")
    first, second = (F.ascii(F.substring(tie, len(ID_PREFIX) + k, 1)) for k in (1, 2))
    place = F.when(first >= 127, F.lit(127 * 128 + 127)).otherwise(first * 128 + F.least(second, F.lit(127)))
    by_tie = (
        F.when(tie < ID_PREFIX, F.lit(1)).when(tie.startswith(ID_PREFIX), place + 2).otherwise(F.lit(128 * 128 + 2))
    )
    without_id = F.when(F.col(visitor).isNull(), dealt).otherwise(F.lit(0))
    return F.lit(NULL_BUCKET) + F.when(tie.isNull(), without_id).otherwise(by_tie + 256)


def bucket_events(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add the null-safe key columns, whole epoch seconds and the time bucket.
    The first key is the visitor.

    Text keys are carried only as their null-safe form and restored by
    ``assemble``, so every branch of the plan reads the same columns.
    """
    key_cols, _ = _key_columns(keys)
    text_keys = {k for k in keys if isinstance(df.schema[k].dataType, T.StringType)}
    t = F.col(time_col)
    secs = F.unix_seconds(t)
    dealt = F.col(DEALT) if DEALT in df.columns else F.lit(0)
    return df.select(
        *[F.col(f"`{c}`") for c in df.columns if c not in text_keys and c != DEALT],
        *key_cols,
        secs.alias(_S),
        # Never null, so the optimizer infers no null filter on the join key
        # for one branch only, and both branches share one shuffle.
        F.coalesce(F.floor(secs / F.lit(bucket_seconds)), _null_time_bucket(keys[0], tiebreak, dealt), F.lit(NULL_BUCKET)).alias(_B),
    )


def bucket_key_names(n_keys: int) -> list[str]:
    """Names of the null-safe key columns and the bucket column."""
    return [c for i in range(n_keys) for c in (f"{_K}{i}", f"{_KN}{i}")] + [_B]


def within_buckets(
    x: DataFrame,
    n_keys: int,
    time_col: str,
    tiebreak: str | Sequence[str],
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Per (key, bucket) window: row number, previous seconds, openings that
    are decided inside the bucket, their running count, and the next such
    opening's time. Only one shuffle, on (key, bucket)."""
    part = bucket_key_names(n_keys)
    t = F.col(time_col)
    ties = [tiebreak] if isinstance(tiebreak, str) else list(tiebreak)
    # Columns carried along break any remaining ties: the order is then the
    # same on every run, and every branch needs them, so one shuffle serves all.
    rest = [
        f.name
        for f in x.schema.fields
        if not f.name.startswith("__sess_")
        and f.name not in (time_col, *ties)
        and not isinstance(f.dataType, T.MapType)
    ]
    order = [t.asc_nulls_first(), *[F.col(f"`{c}`").asc_nulls_first() for c in [*ties, *rest]]]
    w = Window.partitionBy(*part).orderBy(*order)
    null_bucket = in_null_bucket()
    x = x.withColumn(_RN, F.row_number().over(w)).withColumn(_PREV, F.lag(_S).over(w))
    # Openings decided inside the bucket: every null-time event, and any later
    # event more than the gap after its predecessor. The bucket's first event
    # is settled with the summary.
    x = x.withColumn(
        _OPEN,
        null_bucket | ((F.col(_RN) > 1) & ((F.col(_S) - F.col(_PREV)) > F.lit(gap_seconds))),
    )
    # The next opening is the last one met coming from the bucket's end: a
    # frame that only grows, so the work stays in proportion to the events.
    later = Window.partitionBy(*part).orderBy(F.desc(_RN)).rowsBetween(Window.unboundedPreceding, -1)
    return x.withColumn(
        _CNT, F.sum(F.col(_OPEN).cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn(_NEXT, F.last(F.when(F.col(_OPEN), t), ignorenulls=True).over(later))


def bucket_summary(x: DataFrame, n_keys: int, time_col: str) -> DataFrame:
    """One row per (key, bucket): first and last seconds, first time, rows,
    inside openings and the first inside opening's time."""
    t = F.col(time_col)
    return x.groupBy(*bucket_key_names(n_keys)).agg(
        F.min(_S).alias("__sess_first_s"),
        F.max(_S).alias("__sess_last_s"),
        F.min(t).alias("__sess_first_t"),
        F.count(F.lit(1)).alias("__sess_n_rows"),
        F.sum(F.col(_OPEN).cast("long")).alias("__sess_n_local"),
        F.min(F.when(F.col(_OPEN), t)).alias("__sess_first_local_open_t"),
    )


def chain_buckets(summary: DataFrame, n_keys: int, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Carry state across buckets of one key, in bucket order: whether each
    bucket's first event opens, the previous bucket's last seconds, the
    sessions opened before the bucket, and the next opening after it.

    The input has one row per (key, bucket), so this window is small next to
    the events even for the heaviest key.
    """
    kn = bucket_key_names(n_keys)[:-1]
    null_bucket = in_null_bucket()
    ws = Window.partitionBy(*kn).orderBy(_B)
    prev_b = F.lag(_B).over(ws)
    summary = summary.withColumn("__sess_prev_b", prev_b).withColumn(
        "__sess_prev_last_s", F.lag("__sess_last_s").over(ws)
    )
    first_opens = (
        F.when(null_bucket, F.lit(False))
        .when(F.col("__sess_prev_b").isNull() | in_null_bucket(F.col("__sess_prev_b")), F.lit(True))
        .otherwise((F.col("__sess_first_s") - F.col("__sess_prev_last_s")) > F.lit(gap_seconds))
    )
    summary = summary.withColumn("__sess_first_opens", first_opens)
    opened = F.col("__sess_n_local") + F.col("__sess_first_opens").cast("long")
    own_open = F.when(F.col("__sess_first_opens"), F.col("__sess_first_t")).otherwise(F.col("__sess_first_local_open_t"))
    back = Window.partitionBy(*kn).orderBy(F.desc(_B))
    next_open = F.last(own_open, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.withColumn("__sess_next_b", F.coalesce(F.lag(_B).over(back), F.lit(0)))
    return summary.select(
        *kn,
        _B,
        "__sess_n_rows",
        "__sess_first_opens",
        "__sess_prev_last_s",
        F.coalesce(
            F.sum(opened).over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__sess_offset"),
        # After an event without a time the next one opens, time or not.
        F.when(~(null_bucket & in_null_bucket(F.col("__sess_next_b"))), next_open).alias("__sess_next_bucket_open_t"),
    )


def assemble(x: DataFrame, chained: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Join events (or just their opening candidates) with the chained
    bucket state and finish each event's gap, opening flag, ordinal and next
    opening. ``columns`` are the caller's columns to keep; text keys are
    restored from their null-safe form."""
    part = bucket_key_names(len(keys))
    y = x.join(chained, on=part, how="inner")
    null_bucket = in_null_bucket()
    first_row = F.col(_RN) == 1
    opens = F.col(_OPEN) | (first_row & F.col("__sess_first_opens"))
    prev_secs = F.when(first_row, F.col("__sess_prev_last_s")).otherwise(F.col(_PREV))
    next_open = F.when(
        null_bucket,
        F.when(F.col(_RN) == F.col("__sess_n_rows"), F.col("__sess_next_bucket_open_t")),
    ).otherwise(F.coalesce(F.col(_NEXT), F.col("__sess_next_bucket_open_t")))
    restored = {
        k: F.when(F.col(f"{_KN}{i}"), F.lit(None).cast("string")).otherwise(F.col(f"{_K}{i}")).alias(k)
        for i, k in enumerate(keys)
        if k not in x.columns
    }
    return y.select(
        *[restored.get(c, F.col(f"`{c}`")) for c in columns],
        ((F.col(_S) - prev_secs) / F.lit(60.0)).alias("gap_minutes"),
        opens.alias("opens_session"),
        (F.col("__sess_offset") + F.col(_CNT) + F.col("__sess_first_opens").cast("long")).alias("session_seq"),
        F.when(opens, next_open).alias("next_session_start_at"),
    )


def opening_candidates(x: DataFrame) -> DataFrame:
    """The only events that can open a session: inside openings and each
    bucket's first event. Enough, with the chained bucket state, to rebuild
    the session table without the other events."""
    return x.where(F.col(_OPEN) | (F.col(_RN) == 1))


def mark_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak: str | Sequence[str],
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Annotate every event with its session.

    Events are ordered by time, then by the ``tiebreak`` column(s), then by
    the other carried columns, all ascending with nulls first. Adds:
      * ``gap_minutes``: minutes between this event's and the previous event's
        whole epoch seconds; null for the first event or a null time.
      * ``opens_session``: whether the event opens a session.
      * ``session_seq``: ordinal (from 1) of the session the event belongs to,
        the latest opening at or before it.
      * ``next_session_start_at``: for an opening event, the time of the
        visitor's next opening (null for the last); null on other events.
    """
    n = len(keys)
    first_tie = tiebreak if isinstance(tiebreak, str) else tiebreak[0]
    events = bucket_events(df, keys, time_col, first_tie, bucket_seconds)
    x = within_buckets(events, n, time_col, tiebreak, gap_seconds)
    chained = chain_buckets(bucket_summary(x, n, time_col), n, gap_seconds)
    return assemble(x, chained, keys, [c for c in df.columns if c != DEALT])


def session_id(visitor: Column | str, seq: Column | str) -> Column:
    """'<visitor>-<n>'; null when the visitor is null."""
    v = F.col(visitor) if isinstance(visitor, str) else visitor
    s = F.col(seq) if isinstance(seq, str) else seq
    return F.concat(v, F.lit("-"), s.cast("string"))


def session_starts(marked: DataFrame, visitor: str, time_col: str, scope: Sequence[str] = ()) -> DataFrame:
    """One row per session opening: the session table."""
    return marked.where(F.col("opens_session")).select(
        session_id(visitor, "session_seq").alias("session_id"),
        F.col(visitor).alias("anonymousid"),
        F.col(time_col).alias("session_start_at"),
        F.col("next_session_start_at"),
        *[F.col(c) for c in scope],
    )


def session_rollup(marked: DataFrame, visitor: str, time_col: str, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per session of a non-null visitor: start, last event, count, duration.

    Sessions of a null time hold exactly one event, so the earliest time of
    a session is its opening's time.
    """
    start = F.min(time_col)
    last = F.max(time_col)
    agg = (
        marked.where(F.col(visitor).isNotNull())
        .groupBy(visitor, "session_seq")
        .agg(
            start.alias("session_start_at"),
            last.alias("last_event_at"),
            F.count(F.lit(1)).alias("event_count"),
            *extra,
        )
    )
    done = {visitor, "session_seq", "session_start_at", "last_event_at", "event_count"}
    return agg.select(
        session_id(visitor, "session_seq").alias("session_id"),
        F.col(visitor).alias("anonymousid"),
        "session_start_at",
        "last_event_at",
        "event_count",
        (
            (F.unix_micros("last_event_at") - F.unix_micros("session_start_at")) / F.lit(1_000_000.0)
        ).alias("duration_seconds"),
        *[c for c in agg.columns if c not in done],
    )
