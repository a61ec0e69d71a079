"""Erase users from both feeds on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.schemas import BATCH_COLUMN
from clickflow.sources.storage import read_back, write_batch
from clickflow.sources.workspace import new_run, publish_run, stored

#: In each feed, the id that also stands in rows sent before login.
LINKED = {"click": "anonymousId", "procedure": "traits.customerId"}


def _due(feed: DataFrame, linked: str, requested: DataFrame) -> tuple[DataFrame, Column, Column]:
    """The feed with marks, and whether a row is due by its user or by its linked id.
    Each id is looked up once, so rows without one don't meet in the join."""
    ids = feed.select(F.col(linked).alias("linked"), "userId").dropna().distinct()
    owned = stored(ids.join(requested, "userId").select("linked").distinct(), "linked-ids").withColumn("by_link", F.lit(True))
    users = requested.withColumn("by_user", F.lit(True))
    # a row has either a user or none, so it takes part in one of the joins
    named = feed.where(F.col("userId").isNotNull()).join(users, "userId", "left").withColumn("by_link", F.lit(None).cast("boolean"))
    nameless = feed.where(F.col("userId").isNull())
    linkable = nameless.where(F.col(linked).isNotNull()).withColumn("linked", F.col(linked)).join(owned, "linked", "left").drop("linked")
    rest = nameless.where(F.col(linked).isNull()).withColumn("by_link", F.lit(None).cast("boolean"))
    nameless = linkable.unionByName(rest).withColumn("by_user", F.lit(None).cast("boolean"))
    return named.unionByName(nameless), F.coalesce("by_user", F.lit(False)), F.coalesce("by_link", F.lit(False))


def erase_users(spark: SparkSession, clicks: DataFrame, procedures: DataFrame, requested: DataFrame, out_root: str) -> DataFrame:
    """Store both feeds by folder without the rows of the ``requested`` users (column
    ``userId``), and account for them: per feed and folder all ``rows``, those
    ``erased_by_user``, those ``erased_by_link``, and those ``kept``.

    Rows without a user are erased if their visitor or customer id also occurs
    with a requested user, in any folder. Rows of somebody else stay, even on a
    shared device. The stored copy is read again, and only a copy without rows due for
    erasure becomes current; ``published_run`` finds it below ``out_root``.
    """
    requested = stored(requested.select("userId").dropna().distinct(), "erasure-requests")
    run, accounts = new_run(out_root), []
    for name, feed in (("click", clicks), ("procedure", procedures)):
        marked, by_user, by_link = _due(feed, LINKED[name], requested)
        counts = marked.groupBy(BATCH_COLUMN).agg(F.count("*").alias("rows"), F.count_if(by_user).alias("erased_by_user"), F.count_if(by_link).alias("erased_by_link"))
        accounts.append(stored(counts.select(F.lit(name).alias("feed"), "*"), "erased-rows"))
        write_batch(marked.where(~by_user & ~by_link).select(feed.columns), run, name, fmt="parquet")

        kept = read_back(spark, run, name, feed.schema, fmt="parquet")
        again, by_user, by_link = _due(kept, LINKED[name], requested)
        left = again.where(by_user | by_link).count() + abs(kept.count() - accounts[-1].agg(F.sum(F.col("rows") - F.col("erased_by_user") - F.col("erased_by_link"))).first()[0])
        if left:
            raise RuntimeError(f"the stored {name} feed differs from what was to be kept by {left} rows")
    publish_run(spark, run)
    rows = accounts[0].unionByName(accounts[1])
    return rows.withColumn("kept", F.col("rows") - F.col("erased_by_user") - F.col("erased_by_link"))
