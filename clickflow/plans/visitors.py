"""Who visitors are and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.components import connected_components


def visitor_identity_groups(raw: DataFrame) -> DataFrame:
    """Visitor ids of the same person: those joined by a chain of shared logins.

    ``person_id`` is the smallest visitor id of the group, ``visitors`` and
    ``users`` are the numbers of its distinct visitor and user ids. A visitor
    that never logged in is a group of its own.
    """
    # Visitors sort before users, so a group is named after a visitor.
    visitor, user = F.concat(F.lit("a"), "anonymousId"), F.concat(F.lit("b"), "userId")
    links = connected_components(raw.select(visitor.alias("visitor"), user.alias("user")))
    sizes = links.groupBy("component").agg(
        F.count_if(F.col("id").startswith("a")).alias("visitors"), F.count_if(F.col("id").startswith("b")).alias("users")
    )
    people = links.where(F.col("id").startswith("a")).join(sizes, "component")
    people = people.select(F.substr("id", F.lit(2)).alias("anonymousId"), F.substr("component", F.lit(2)).alias("person"), "visitors", "users")
    everyone = raw.where(F.col("anonymousId").isNotNull()).select("anonymousId").distinct()
    return everyone.join(people, "anonymousId", "left").select(
        "anonymousId",
        F.coalesce("person", "anonymousId").alias("person_id"),
        F.coalesce("visitors", F.lit(1)).alias("visitors"),
        F.coalesce("users", F.lit(0)).alias("users"),
    )


def weekly_visitor_retention(log: DataFrame) -> DataFrame:
    """Of the visitors first seen in a week, how many are active in each later
    week. Weeks are those of the event log's ``ywd``."""
    weeks = log.where(F.col("anonymousId").isNotNull() & F.col("ywd").isNotNull()).select("anonymousId", "ywd").distinct()
    cohort = F.min("ywd").over(Window.partitionBy("anonymousId"))  # a row for each active week
    active = weeks.select(cohort.alias("cohort_week"), "ywd").groupBy("cohort_week", "ywd").agg(F.count("*").alias("visitors"))
    number = F.expr("datediff(ywd, cohort_week) div 7").cast("int")
    all_visitors = F.max(F.when(F.col("ywd") == F.col("cohort_week"), F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", number.alias("week_number"), "visitors", (F.col("visitors") / all_visitors).alias("share"))
