"""Reports over the procedure feed (pages, searches, promotions)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.text import strip_blanks, strip_leading_zeros
from clickflow.operators.audit import key_counts

PROMOTION_VIEWED = "Promotion Viewed"
PROMOTION_CLICKED = "Promotion Clicked"


@F.pandas_udf(T.StringType())
def normalize_keyword(s: pd.Series) -> pd.Series:
    """NFC form, surrounding white space stripped, lower case."""
    return s.map(lambda v: unicodedata.normalize("NFC", v).strip().lower() if isinstance(v, str) else v)


def search_keyword_counts(raw: DataFrame) -> DataFrame:
    """How often each search keyword was used and by how many users, with
    case, surrounding white space and Unicode form ignored.

    Rows are first reduced to distinct (raw keyword, user) pairs, and the
    Python normalizer runs on these.
    """
    kw = F.col("context.page.search.keyword")
    pairs = (
        raw.where(kw.isNotNull())
        .groupBy(kw.alias("raw_keyword"), F.col("userId"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.withColumn("keyword", normalize_keyword("raw_keyword"))
        .where(F.col("keyword") != "")
        .groupBy("keyword")
        .agg(F.sum("n").alias("searches"), F.countDistinct("userId").alias("users"))
    )


def _promotions(raw: DataFrame) -> DataFrame:
    return raw.where(
        F.col("event").isin(PROMOTION_VIEWED, PROMOTION_CLICKED) & F.col("properties.promotion_id").isNotNull()
    )


def promotion_performance(raw: DataFrame) -> DataFrame:
    """Views, clicks, distinct users and click-through rate per promotion."""
    agg = (
        _promotions(raw)
        .groupBy(F.col("properties.promotion_id").alias("promotion_id"))
        .agg(
            F.count_if(F.col("event") == PROMOTION_VIEWED).alias("views"),
            F.count_if(F.col("event") == PROMOTION_CLICKED).alias("clicks"),
            F.countDistinct("userId").alias("users"),
        )
    )
    return agg.withColumn("ctr", F.when(F.col("views") > 0, F.col("clicks") / F.col("views")))


def promotion_position_counts(raw: DataFrame) -> DataFrame:
    """Promotion views and clicks by slot position; ' 2', '2' and '02' are
    one position."""
    pos = strip_leading_zeros(strip_blanks("properties.position"))
    return (
        _promotions(raw)
        .groupBy(pos.alias("position"))
        .agg(
            F.count_if(F.col("event") == PROMOTION_VIEWED).alias("views"),
            F.count_if(F.col("event") == PROMOTION_CLICKED).alias("clicks"),
        )
    )


def procedure_daily_counts(log: DataFrame) -> DataFrame:
    """Procedure events and distinct users per UTC day, category and event."""
    return log.groupBy("ymd", "category", "event").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("userId").alias("users")
    )


def integration_session_counts(log: DataFrame) -> DataFrame:
    """Activity per analytics-integration session id."""
    return (
        log.where(F.col("integrations_session_id").isNotNull())
        .groupBy("integrations_session_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("userId").alias("users"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )


def procedure_key_counts(raw: DataFrame) -> DataFrame:
    """Rows, key count and distinct keys of the raw procedure feed."""
    return key_counts(raw, "messageId")


def integration_session_paths(log: DataFrame) -> DataFrame:
    """Per analytics-integration session: where it entered (the page path of
    its earliest timed event that has one, ties by message id, then by path), how many page
    views, searches, promotion views and clicks it held, and its first and
    last time (Korean wall time). One aggregation per session id."""
    has_entry = F.col("context_page_path").isNotNull() & F.col("timestamp").isNotNull()
    entry = F.min_by(
        F.when(has_entry, F.col("context_page_path")),
        F.when(has_entry, F.struct("timestamp", "messageId", "context_page_path")),
    )
    return (
        log.where(F.col("integrations_session_id").isNotNull())
        .groupBy("integrations_session_id")
        .agg(
            entry.alias("entry_path"),
            F.count_if(F.col("type") == "page").alias("page_views"),
            F.count_if(F.col("event") == "Products Searched").alias("searches"),
            F.count_if(F.col("event") == PROMOTION_VIEWED).alias("promotion_views"),
            F.count_if(F.col("event") == PROMOTION_CLICKED).alias("promotion_clicks"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )
