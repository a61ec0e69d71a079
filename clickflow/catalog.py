"""Named queries over a folder of stored tables.

Each function takes a session and the folder holding the Parquet tables
(``click_events``, ``procedure_events``, ``weather_readings``,
``landing_files``, ``audit_rows``) and returns a DataFrame. Jobs that write
keep their outputs in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.operators import audit as audit_ops
from clickflow.operators import extremes as ex
from clickflow.operators.landing import landing_inventory as _inventory
from clickflow.plans import attribution, companions, erasure, event_store
from clickflow.plans import click_reports as cr
from clickflow.plans import jobs
from clickflow.plans import procedure_reports as pr
from clickflow.plans import service_report, session_reports
from clickflow.plans import sessions as ss
from clickflow.plans import visitors as people
from clickflow.plans import weather as wx
from clickflow.plans.logs import click_event_log, procedure_log as _procedure_log
from clickflow.schemas import BATCH_COLUMN
from clickflow.sources.feeds import read_table
from clickflow.sources.workspace import fresh_dir
from clickflow.streaming import sessions as folder_sessions

# The span of daily folders the scheduled reports cover by default.
FIRST_BATCH = "1734307200000"
LAST_BATCH = "1736640000000"
DEFAULT_BATCH = "1734393600000"


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_events")


def _procedures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "procedure_events")


def _weather(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_readings")


# ---- click feed -----------------------------------------------------------


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct visitors per UTC day and event name."""
    return cr.daily_event_counts(click_event_log(_clicks(spark, root)))


def weekly_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors, logged-in users and events per Sunday-start Korean week, with its labels."""
    return cr.weekly_active_visitors(click_event_log(_clicks(spark, root)))


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors per Korean calendar day (HyperLogLog++)."""
    return cr.approx_daily_visitors(click_event_log(_clicks(spark, root)))


def hospital_click_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most-clicked hospitals with distinct visitors and their most frequent name."""
    return cr.hospital_click_ranking(_clicks(spark, root))


def weekly_top_hospitals(spark: SparkSession, root: str) -> DataFrame:
    """Per Sunday-start week, the ten most-clicked hospitals."""
    return cr.weekly_top_hospitals(_clicks(spark, root))


def approx_top_hospitals(spark: SparkSession, root: str) -> DataFrame:
    """Hospitals holding at least 1% of all hospital clicks."""
    return cr.heavy_hitter_hospitals(_clicks(spark, root))


def page_path_counts(spark: SparkSession, root: str) -> DataFrame:
    """Page views and distinct visitors per page path and page name."""
    return cr.page_path_counts(_clicks(spark, root))


def route_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of in-app navigation from one route to another."""
    return cr.route_transitions(_clicks(spark, root))


def logged_in_share(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, the share of events sent by logged-in users."""
    return cr.logged_in_share(click_event_log(_clicks(spark, root)))


def visitor_user_links(spark: SparkSession, root: str) -> DataFrame:
    """Which logged-in user ids each visitor id was seen with, and when."""
    return cr.visitor_user_links(_clicks(spark, root))


def kst_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct visitors by Korean weekday and hour."""
    return cr.kst_hourly_activity(click_event_log(_clicks(spark, root)))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Every click event's timestamp text next to its parsed instant."""
    return cr.event_times(_clicks(spark, root))


def top_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 visitors with the most events and their share of all rows."""
    return cr.top_visitors(_clicks(spark, root))


def click_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, key count and distinct keys of the raw click feed."""
    return cr.click_key_counts(_clicks(spark, root))


def utc_kst_day_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per folder, events whose UTC day key differs from their Korean day."""
    return cr.utc_kst_day_mismatch(click_event_log(_clicks(spark, root)))


def duplicate_message_ids(spark: SparkSession, root: str) -> DataFrame:
    """Message ids delivered more than once, where they landed, whether the copies agree."""
    return cr.duplicate_message_ids(_clicks(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per folder, events of an earlier or later day than the folder, and the worst lag."""
    return cr.late_arrivals(_clicks(spark, root))


def bad_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and folder, missing and unparseable timestamp text."""
    return cr.feed_timestamp_quality(_clicks(spark, root), "click").unionByName(
        cr.feed_timestamp_quality(_procedures(spark, root), "procedure")
    )


def broken_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and folder, lines that came through as all-null rows."""
    return cr.broken_line_counts(_clicks(spark, root), "click").unionByName(
        cr.broken_line_counts(_procedures(spark, root), "procedure")
    )


def folder_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and folder: rows, null ids, distinct ids and ids repeated in the folder."""
    return cr.folder_id_counts(_clicks(spark, root), "click").unionByName(
        cr.folder_id_counts(_procedures(spark, root), "procedure")
    )


def click_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every event-log column."""
    return cr.click_null_profile(_clicks(spark, root))


def hospital_array_shapes(spark: SparkSession, root: str) -> DataFrame:
    """How often the positional hospital arrays are null, empty, short, complete or too long."""
    return cr.hospital_array_shapes(_clicks(spark, root))


def approx_distinct_message_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per folder: exact rows and a HyperLogLog++ estimate of distinct ids."""
    return _clicks(spark, root).groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("messageId", 0.005).alias("distinct_ids")
    )


def week_label_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Week labels that name two different weeks, and weeks with two labels,
    in the click log (Sunday weeks) and the procedure log (Monday weeks)."""
    click = click_event_log(_clicks(spark, root)).select(
        F.lit("click").alias("log"), F.col("ywd").cast("date").alias("week_start"), "yw"
    )
    proc = _procedure_log(_procedures(spark, root)).select(
        F.lit("procedure").alias("log"), F.to_date("ywd").alias("week_start"), "yw"
    )
    per = (
        click.unionByName(proc)
        .where(F.col("week_start").isNotNull())
        .groupBy("log", "week_start", "yw")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    labels = F.size(F.collect_set("yw").over(Window.partitionBy("log", "week_start")))
    weeks = F.size(F.collect_set("week_start").over(Window.partitionBy("log", "yw")))
    flagged = per.withColumn("labels", labels).withColumn("weeks", weeks)
    return flagged.where((F.col("labels") > 1) | (F.col("weeks") > 1)).select("log", "week_start", "yw", "rows")


# ---- sessions -------------------------------------------------------------


def session_table(spark: SparkSession, root: str) -> DataFrame:
    """The continuous session table over all folders."""
    return ss.session_table(_clicks(spark, root))


def inactivity_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Minutes since the same visitor's previous event, for every click event."""
    return ss.inactivity_gaps(_clicks(spark, root))


def sessions_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """The session table computed within each landing folder, as the daily job does."""
    return ss.sessions_by_folder(_clicks(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: last event time, event count and duration."""
    return ss.session_summary(_clicks(spark, root))


def visitor_session_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor: sessions, events, first and last event time."""
    return ss.visitor_session_counts(_clicks(spark, root))


def daily_session_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions started and distinct visitors per Korean calendar day."""
    return ss.daily_session_counts(_clicks(spark, root))


def cross_folder_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose events landed in more than one folder."""
    return ss.cross_folder_sessions(_clicks(spark, root))


def session_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Every click event with its session id and whether it opens the session."""
    return ss.session_event_log(_clicks(spark, root))


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of events per session and session duration."""
    return ss.session_length_quantiles(_clicks(spark, root))


# ---- procedure feed -------------------------------------------------------


def procedure_log(spark: SparkSession, root: str) -> DataFrame:
    """The flattened 30-column procedure log."""
    return _procedure_log(_procedures(spark, root))


def search_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Searches and users per normalized search keyword."""
    return pr.search_keyword_counts(_procedures(spark, root))


def promotion_performance(spark: SparkSession, root: str) -> DataFrame:
    """Views, clicks, users and click-through rate per promotion."""
    return pr.promotion_performance(_procedures(spark, root))


def promotion_position_counts(spark: SparkSession, root: str) -> DataFrame:
    """Promotion views and clicks per cleaned slot position."""
    return pr.promotion_position_counts(_procedures(spark, root))


def procedure_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Procedure events and distinct users per UTC day, category and event."""
    return pr.procedure_daily_counts(_procedure_log(_procedures(spark, root)))


def integration_session_counts(spark: SparkSession, root: str) -> DataFrame:
    """Activity per analytics-integration session id."""
    return pr.integration_session_counts(_procedure_log(_procedures(spark, root)))


def integration_session_paths(spark: SparkSession, root: str) -> DataFrame:
    """Entry path, page views, searches and promotion activity per integration session."""
    return pr.integration_session_paths(_procedure_log(_procedures(spark, root)))


def procedure_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, key count and distinct keys of the raw procedure feed."""
    return pr.procedure_key_counts(_procedures(spark, root))


# ---- landing area and audits ---------------------------------------------


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Data-file count and total KB per listed landing folder."""
    return _inventory(read_table(spark, root, "landing_files"))


def batch_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Every expected daily folder of the default span, ready or not."""
    return jobs.readiness(spark, read_table(spark, root, "landing_files"), FIRST_BATCH, LAST_BATCH)


def landing_vs_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Landing readiness next to the click rows actually read, per folder."""
    ready = batch_readiness(spark, root)
    rows = cr.folder_click_rows(_clicks(spark, root))
    j = ready.join(rows, "batch", "left")
    n = F.coalesce(F.col("click_rows"), F.lit(0)).cast("bigint")
    return j.select(
        "batch",
        "ready",
        "file_count",
        "total_kb",
        n.alias("click_rows"),
        (F.col("ready") == (n > 0)).alias("consistent"),
    )


def landing_gate_job(spark: SparkSession, root: str) -> DataFrame:
    """The go/no-go row of one landing folder before its daily run."""
    return jobs.landing_gate(read_table(spark, root, "landing_files"), DEFAULT_BATCH)


def audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored source and loaded audit counts side by side per batch and metric."""
    return audit_ops.audit_report(audit_ops.label_audit_rows(read_table(spark, root, "audit_rows")))


def audit_history(spark: SparkSession, root: str) -> DataFrame:
    """Audit outcome per batch over time, with a running count of failures."""
    return audit_ops.audit_history(audit_report(spark, root))


def audit_recheck(spark: SparkSession, root: str) -> DataFrame:
    """Stored source-side audit counts of each batch next to the same counts
    recomputed from the click feed of that folder, to find checks that did
    not describe their input when they were written."""
    stored = (
        audit_ops.label_audit_rows(read_table(spark, root, "audit_rows"))
        .where(F.col("side") == audit_ops.SOURCE)
        .groupBy("batch", "table_name", "metric")
        .agg(F.max("value").alias("stored"))
    )
    clicks = _clicks(spark, root)
    by = [BATCH_COLUMN]
    log_counts = audit_ops.metric_rows(audit_ops.key_counts(clicks, "messageId", by=by), "log", audit_ops.SOURCE, by)
    per_folder = ss.sessions_by_folder(clicks)
    session_counts = audit_ops.metric_rows(
        audit_ops.key_counts(per_folder, "session_id", False, by), "log_session", audit_ops.SOURCE, by
    )
    recomputed = log_counts.unionByName(session_counts).select(
        F.col(BATCH_COLUMN).alias("batch"), "table_name", "metric", F.col("value").alias("recomputed")
    )
    j = stored.join(recomputed, ["batch", "table_name", "metric"], "left")
    again = F.coalesce(F.col("recomputed"), F.lit(0)).cast("bigint")
    return j.select(
        "batch",
        "table_name",
        "metric",
        "stored",
        again.alias("recomputed"),
        (F.col("stored") == again).alias("matches"),
    )


def audit_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Stored audit metrics whose sides differ or miss one side."""
    return audit_report(spark, root).where(~F.col("matches")).drop("matches")


def audit_check_job(spark: SparkSession, root: str) -> DataFrame:
    """One batch's stored audit side by side, recording the next folder as the cursor."""
    return jobs.audit_check(
        spark, read_table(spark, root, "audit_rows"), DEFAULT_BATCH, fresh_dir(spark, "audit-check")
    )


def log_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Six audit rows: the event log with context against its stored read-back."""
    return jobs.log_reconcile(spark, _clicks(spark, root), fresh_dir(spark, "log-reconcile"))


def batch_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Ten audit rows: raw input and sessions against their stored copies."""
    return jobs.batch_reconcile(spark, _clicks(spark, root), fresh_dir(spark, "batch-reconcile"))


def batch_write_readback(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct ids per folder of the event log after a stored round trip."""
    return jobs.batch_write_readback(spark, _clicks(spark, root), fresh_dir(spark, "write-readback"))


# ---- weather --------------------------------------------------------------


def valid_readings(spark: SparkSession, root: str, measure: str = "MAX") -> DataFrame:
    """The descriptive columns and one measure, valid readings only."""
    return ex.valid_readings(_weather(spark, root), measure)


def largest_reading(spark: SparkSession, root: str, measure: str = "MAX") -> DataFrame:
    """The station-day with the largest valid value of one measure."""
    return ex.largest_reading(_weather(spark, root), measure)


def extreme_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each reported measure's largest valid reading with description and unit."""
    return ex.extreme_readings(_weather(spark, root))


def extreme_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """One readable line per extreme reading."""
    return ex.describe_extremes(ex.extreme_readings(_weather(spark, root)))


def weather_extremes_job(spark: SparkSession, root: str) -> DataFrame:
    """The year's reading count next to each measure's extreme line."""
    return wx.weather_extremes_job(_weather(spark, root))


def yearly_reading_count(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Readings dated in one year."""
    return wx.yearly_reading_count(_weather(spark, root), year)


def sentinel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per measure: rows, nulls, each no-reading sentinel and valid values."""
    return wx.sentinel_profile(_weather(spark, root))


def monthly_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per month and reported measure, the largest valid reading."""
    return wx.monthly_extremes(_weather(spark, root))


def station_measure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station and measure: count, mean, min and max of valid values."""
    return wx.station_measure_summary(_weather(spark, root))


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Station-days reported more than once, and whether the copies agree."""
    return wx.duplicate_readings(_weather(spark, root))


def approx_reading_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of each measure's valid values."""
    return wx.reading_quantiles(_weather(spark, root))


def incremental_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The continuous session table maintained folder by folder."""
    return folder_sessions.incremental_sessions(spark, _clicks(spark, root), fresh_dir(spark, "incremental-sessions"))


# ---- people ---------------------------------------------------------------


def visitor_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Visitor ids of the same person, joined by shared logins across devices."""
    return people.visitor_identity_groups(_clicks(spark, root))


def weekly_visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the visitors first seen in a week, how many come back in each later week."""
    return people.weekly_visitor_retention(click_event_log(_clicks(spark, root)))


def hospital_session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per hospital: sessions that viewed its page, and how many went on to click."""
    return ss.hospital_session_funnel(_clicks(spark, root))


def search_click_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Hospital clicks credited to their user's latest search, per keyword."""
    return attribution.search_click_attribution(_clicks(spark, root), _procedures(spark, root))


def daily_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily service report over both feeds, built folder by folder."""
    return service_report.daily_report_refresh(spark, _clicks(spark, root), _procedures(spark, root), fresh_dir(spark, "service-report"))


def repeat_visit_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per hospital, the days between a visitor's sessions that viewed it."""
    return session_reports.repeat_visit_intervals(_clicks(spark, root))


def page_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """How long visitors stay on each page before their next event."""
    return session_reports.page_dwell_times(_clicks(spark, root))


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per Korean calendar day, the most sessions open at once, and when."""
    return session_reports.peak_concurrent_sessions(_clicks(spark, root))


def user_journey_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of logged-in users over both feeds."""
    return session_reports.user_journey_sessions(_clicks(spark, root), _procedures(spark, root))


def hospital_companions(spark: SparkSession, root: str) -> DataFrame:
    """For every hospital, the ten others that its viewers most typically viewed too."""
    return companions.hospital_companions(_clicks(spark, root))


def deduplicated_event_log(spark: SparkSession, root: str) -> DataFrame:
    """A click log that holds each event once, built folder by folder."""
    return event_store.deduplicated_event_log(spark, _clicks(spark, root), fresh_dir(spark, "event-store"))


def user_erasure_job(spark: SparkSession, root: str) -> DataFrame:
    """Erase the users of all identify calls from both feeds, and account for their rows."""
    clicks, procedures = _clicks(spark, root), _procedures(spark, root)
    return erasure.erase_users(spark, clicks, procedures, procedures.where("type = 'identify'"), fresh_dir(spark, "erasure"))
