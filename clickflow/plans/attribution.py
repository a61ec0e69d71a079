"""Which searches lead to clicks on hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.time import parse_instant
from clickflow.plans.click_reports import hospital_clicks
from clickflow.plans.procedure_reports import normalize_keyword


def latest_keyword(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Give every event (``userId``, ``at``, and ``keyword``, null for clicks) the
    user's latest keyword at or before it, as ``latest``. A user has one keyword
    at a time at most.

    A user's events are cut into time buckets, so that a busy user is many
    tasks. A table with one row for each user and bucket hands the last keyword
    of a bucket on to the later ones.
    """
    events = events.withColumn("bucket", F.floor(F.unix_seconds("at") / bucket_seconds))
    order = Window.partitionBy("userId", "bucket").orderBy("at", F.col("keyword").isNull())  # a search comes before clicks
    events = events.withColumn("latest", F.last("keyword", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.max_by("keyword", F.when(F.col("keyword").isNotNull(), F.col("at"))).alias("keyword")
    ends = events.groupBy("userId", "bucket").agg(last)
    before = Window.partitionBy("userId").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("userId", "bucket", F.last("keyword", ignorenulls=True).over(before).alias("earlier"))
    return events.join(ends, ["userId", "bucket"]).select("userId", "at", "keyword", F.coalesce("latest", "earlier").alias("latest"))


def search_click_attribution(clicks: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per search keyword: searches of logged-in users, the hospital clicks
    credited to it, and the distinct users who made these.

    A click belongs to its user's latest search at or before it, however long
    ago; of searches at the same time to the one with the smallest keyword.
    Keywords are compared without regard to case, surrounding white space and
    Unicode form. Both raw feeds are read; events without a user or a valid time
    take no part.
    """
    searches = procedures.select(
        "userId", parse_instant("timestamp").alias("at"), normalize_keyword("context.page.search.keyword").alias("keyword")
    ).dropna()
    searches = searches.where("keyword != ''").groupBy("userId", "at", "keyword").agg(F.count("*").alias("n"))
    clicks = hospital_clicks(clicks, ("userId", "timestamp")).select("userId", parse_instant("timestamp").alias("at")).dropna()
    one_at_a_time = searches.groupBy("userId", "at").agg(F.min("keyword").alias("keyword"))
    events = one_at_a_time.union(clicks.withColumn("keyword", F.lit(None).cast("string")))
    credited = latest_keyword(events).where("keyword is null and latest is not null").groupBy("latest", "userId").agg(F.count("*").alias("n"))
    credited = credited.groupBy(F.col("latest").alias("keyword")).agg(F.sum("n").alias("credited_clicks"), F.count("*").alias("credited_users"))
    found = searches.groupBy("keyword").agg(F.sum("n").alias("searches")).join(credited, "keyword", "left")
    return found.fillna(0, ["credited_clicks", "credited_users"])
