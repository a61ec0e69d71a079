"""Reports over the click feed.

Each function takes raw click events (the fixed click schema plus
``partition_0``) or the event log built from them and returns one
aggregated table. Aggregations are plain ``groupBy``s, so Spark combines
map-side before any shuffle and a hot key (the crawler visitor, a popular
hospital) is reduced to one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import normalize_nfc, strip_blanks
from clickflow.functions.time import (
    batch_start,
    local_time,
    parse_instant,
    sunday_week_start,
    utc_wall_time,
)
from clickflow.operators.audit import key_counts
from clickflow.operators.repeats import repeated_rows
from clickflow.plans.logs import CLICK_LOG_COLUMNS, click_event_log
from clickflow.schemas import BATCH_COLUMN


def event_times(raw: DataFrame) -> DataFrame:
    """Raw timestamp text next to its parsed instant, one row per event."""
    return raw.select("messageId", BATCH_COLUMN, "timestamp", parse_instant("timestamp").alias("event_at"))


def daily_event_counts(log: DataFrame) -> DataFrame:
    """Events and distinct visitors per UTC day and event name."""
    return log.groupBy("ymd", "event").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("anonymousId").alias("visitors")
    )


def weekly_active_visitors(log: DataFrame) -> DataFrame:
    """Distinct visitors, logged-in users and events per Sunday-start week,
    with every week label the week was given."""
    return log.groupBy("ywd").agg(
        F.when(F.count("yw") > 0, F.array_join(F.array_sort(F.collect_set("yw")), ",")).alias("yw_labels"),
        F.countDistinct("anonymousId").alias("visitors"),
        F.countDistinct("userId").alias("users"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_daily_visitors(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per Korean calendar day."""
    return (
        log.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.approx_count_distinct("anonymousId", rsd).alias("visitors"))
    )


def clicked_hospital(slot: int) -> Column:
    """Of a raw click event the hospital's id (slot 0) or name (slot 1), without
    surrounding blanks: from the action struct when present, otherwise from the
    button struct; null for other events."""
    action, button = F.col("properties.action"), F.col("properties.button")
    hospital = F.when(action.isNotNull(), action.getField("hospital")).otherwise(button.getField("hospital"))
    return strip_blanks(F.get(hospital, slot))


def hospital_clicks(raw: DataFrame, extra: Sequence[Column | str] = ()) -> DataFrame:
    """One row per click on a hospital with its id and name, the visitor and the
    ``extra`` columns. Clicks without an id are dropped."""
    clicks = raw.select(
        clicked_hospital(0).alias("hospital_id"), clicked_hospital(1).alias("hospital_name"), "anonymousId", *extra
    )
    return clicks.where(F.col("hospital_id").isNotNull() & (F.col("hospital_id") != ""))


def _ranked(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """Top ``n`` rows in ``order`` with their rank (1..n). The limit runs
    first, so the ranking window only ever sees ``n`` rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def hospital_click_ranking(raw: DataFrame, n: int = 20) -> DataFrame:
    """The hospitals with the most clicks, with distinct visitors and their
    most frequent name (NFC-normalized, ties to the smallest text)."""
    clicks = hospital_clicks(raw)
    totals = clicks.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("anonymousId").alias("visitors")
    )
    top = _ranked(totals, n, [F.col("clicks").desc(), F.col("hospital_id").asc()])
    # Names are counted per raw text first (hospital ids are a bounded set),
    # so the Python normalizer only sees distinct (id, name) pairs.
    raw_names = (
        clicks.where(F.col("hospital_name").isNotNull())
        .groupBy("hospital_id", "hospital_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = (
        raw_names.withColumn("hospital_name", normalize_nfc("hospital_name"))
        .groupBy("hospital_id", "hospital_name")
        .agg(F.sum("n").alias("n"))
        .groupBy("hospital_id")
        .agg(F.min_by("hospital_name", F.struct(-F.col("n"), F.col("hospital_name"))).alias("hospital_name"))
    )
    ranked = top.join(names, "hospital_id", "left").select("rank", "hospital_id", "hospital_name", "clicks", "visitors")
    return ranked.orderBy("rank")


def weekly_top_hospitals(raw: DataFrame, n: int = 10) -> DataFrame:
    """Per Sunday-start week, the ``n`` most-clicked hospitals."""
    per_week = (
        hospital_clicks(raw, [sunday_week_start(local_time(parse_instant("timestamp"))).alias("ywd")])
        .where(F.col("ywd").isNotNull())
        .groupBy("ywd", "hospital_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    w = Window.partitionBy("ywd").orderBy(F.col("clicks").desc(), F.col("hospital_id").asc())
    return (
        per_week.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("ywd", "rank", "hospital_id", "clicks")
    )


def heavy_hitter_hospitals(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Hospitals holding at least ``share`` of all hospital clicks.

    Counts are exact: the per-hospital aggregation combines map-side, so the
    shuffle carries one partial row per hospital per task, and the total is
    a scalar subquery over the same aggregate.
    """
    per = hospital_clicks(raw).groupBy("hospital_id").agg(F.count(F.lit(1)).alias("clicks"))
    total = per.agg(F.sum("clicks")).scalar()
    return per.where(F.col("clicks") >= F.lit(share) * total)


def page_path_counts(raw: DataFrame) -> DataFrame:
    """Page views and distinct visitors per page path and page name."""
    return (
        raw.where(F.col("type") == "page")
        .groupBy(F.col("properties.path").alias("path"), F.col("properties.page").alias("page"))
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("anonymousId").alias("visitors"))
    )


def route_transitions(raw: DataFrame) -> DataFrame:
    """Counts of in-app navigation from one route to another."""
    return (
        raw.where(F.col("properties.properties").isNotNull())
        .groupBy(
            F.col("properties.properties.routeName").alias("route_from"),
            F.col("properties.properties.to").alias("route_to"),
        )
        .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("anonymousId").alias("visitors"))
    )


def logged_in_share(log: DataFrame) -> DataFrame:
    """Per UTC day, the share of events sent by logged-in users."""
    return (
        log.where(F.col("ymd").isNotNull())
        .groupBy("ymd")
        .agg(F.count(F.lit(1)).alias("events"), F.count("userId").alias("logged_in"))
        .withColumn("share", F.col("logged_in") / F.col("events"))
    )


def visitor_user_links(raw: DataFrame) -> DataFrame:
    """Which logged-in user ids each visitor id was seen with, and when."""
    t = parse_instant("timestamp")
    return (
        raw.where(F.col("anonymousId").isNotNull() & F.col("userId").isNotNull())
        .groupBy("anonymousId", "userId")
        .agg(F.count(F.lit(1)).alias("events"), F.min(t).alias("first_seen"), F.max(t).alias("last_seen"))
    )


def kst_hourly_activity(log: DataFrame) -> DataFrame:
    """Events and distinct visitors by Korean weekday (1 = Sunday) and hour."""
    return (
        log.where(F.col("timestamp").isNotNull())
        .groupBy(
            F.dayofweek(F.to_date("timestamp")).cast("int").alias("weekday"),
            F.hour("timestamp").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("anonymousId").alias("visitors"))
    )


def top_visitors(raw: DataFrame, n: int = 20) -> DataFrame:
    """The visitors with the most events and their share of all rows."""
    per = raw.where(F.col("anonymousId").isNotNull()).groupBy("anonymousId").agg(F.count(F.lit(1)).alias("events"))
    total = raw.agg(F.count(F.lit(1))).scalar()
    top = _ranked(per, n, [F.col("events").desc(), F.col("anonymousId").asc()])
    return top.select("rank", "anonymousId", "events", (F.col("events") / total).alias("share")).orderBy("rank")


def click_key_counts(raw: DataFrame) -> DataFrame:
    """Rows, key count and distinct keys of the raw click feed."""
    return key_counts(raw, "messageId")


def utc_kst_day_mismatch(log: DataFrame) -> DataFrame:
    """Per folder, events whose UTC day key differs from their Korean day."""
    parsed = F.col("timestamp").isNotNull()
    return log.groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(parsed).alias("parsed"),
        F.count_if(parsed & (F.col("ymd") != F.date_format("timestamp", "yyyy-MM-dd"))).alias("mismatched"),
    )


def duplicate_message_ids(raw: DataFrame) -> DataFrame:
    """Message ids delivered more than once, where they landed, and whether
    all copies agree on every column but the folder.

    Repeated ids are found from the id column alone; only their rows, about one
    in a hundred, are then read in full and compared.
    """
    payload = F.struct(*[F.col(c) for c in raw.columns if c != BATCH_COLUMN])
    agg = repeated_rows(raw, ["messageId"]).groupBy("messageId").agg(
        F.count(F.lit(1)).alias("copies"),
        F.size(F.collect_set(BATCH_COLUMN)).cast("bigint").alias("folders"),
        F.min(payload).alias("lo"),
        F.max(payload).alias("hi"),
    )
    return agg.select(
        "messageId", "copies", "folders", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per folder, events of an earlier (late) or later (early) UTC day than
    the folder's, and the worst lag in days."""
    folder_day = F.to_date(utc_wall_time(batch_start(BATCH_COLUMN)))
    event_day = F.to_date(utc_wall_time(parse_instant("timestamp")))
    x = raw.select(BATCH_COLUMN, folder_day.alias("fd"), event_day.alias("ed"))
    late = F.col("ed") < F.col("fd")
    return x.groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ed").alias("parsed"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("ed") > F.col("fd")).alias("early"),
        F.max(F.when(late, F.datediff("fd", "ed"))).cast("int").alias("max_lag_days"),
    )


def feed_timestamp_quality(raw: DataFrame, feed: str) -> DataFrame:
    """Per folder: rows, missing timestamp text, and text that does not parse."""
    t = F.col("timestamp")
    return raw.groupBy(F.lit(feed).alias("feed"), F.col(BATCH_COLUMN)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull()).alias("null_text"),
        F.count_if(t.isNotNull() & parse_instant(t).isNull()).alias("unparseable"),
    )


def broken_line_counts(raw: DataFrame, feed: str) -> DataFrame:
    """Per folder: rows, and rows where every field but the folder is null
    (lines the JSON reader could not parse)."""
    cols = [c for c in raw.columns if c != BATCH_COLUMN]
    broken = F.lit(True)
    for c in cols:
        broken = broken & F.col(c).isNull()
    return raw.groupBy(F.lit(feed).alias("feed"), F.col(BATCH_COLUMN)).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(broken).alias("broken")
    )


def folder_id_counts(raw: DataFrame, feed: str) -> DataFrame:
    """Per folder: rows, null ids, distinct ids and ids repeated in the folder.

    Two plain aggregations (per id, then per folder) instead of distinct
    aggregates, so each combines map-side.
    """
    per_id = raw.groupBy(BATCH_COLUMN, "messageId").agg(F.count(F.lit(1)).alias("n"))
    has_id = F.col("messageId").isNotNull()
    return per_id.groupBy(F.lit(feed).alias("feed"), F.col(BATCH_COLUMN)).agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(~has_id, F.col("n"))), F.lit(0)).alias("null_ids"),
        F.count_if(has_id).alias("distinct_ids"),
        F.count_if(has_id & (F.col("n") > 1)).alias("repeated_ids"),
    )


def null_profile(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count of every column in one pass, as (column_name, rows, null_count)."""
    columns = columns or log.columns
    one = log.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(columns)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count")) for i, c in enumerate(columns)]
    )
    return one.select(F.col("__rows").alias("rows"), F.explode(pairs).alias("p")).select(
        "p.column_name", "rows", "p.null_count"
    )


def click_null_profile(raw: DataFrame) -> DataFrame:
    """Null count of every event-log column."""
    log = click_event_log(raw)
    return null_profile(log, [*CLICK_LOG_COLUMNS, BATCH_COLUMN])


def hospital_array_shapes(raw: DataFrame) -> DataFrame:
    """How often the positional hospital arrays are null, empty, short,
    complete or too long ('3+')."""
    parts = []
    for field in ("action", "button"):
        s = F.col(f"properties.{field}")
        arr = s.getField("hospital")
        n = F.size(arr)
        shape = F.when(arr.isNull(), F.lit("null")).when(n > 2, F.lit("3+")).otherwise(n.cast("string"))
        parts.append(raw.where(s.isNotNull()).select(F.lit(field).alias("field"), shape.alias("shape")))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("field", "shape").agg(F.count(F.lit(1)).alias("rows"))


def folder_click_rows(raw: DataFrame) -> DataFrame:
    """Click rows per landing folder."""
    return raw.groupBy(F.col(BATCH_COLUMN).alias("batch")).agg(F.count(F.lit(1)).alias("click_rows"))
