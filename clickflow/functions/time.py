"""Event-time parsing and calendar keys.

Every function here returns the same value whatever the session time zone
is: instants go through epoch microseconds, and wall times are
``timestamp_ntz`` values built from them, so a job gives identical keys on
a cluster configured for UTC or for any other zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.nested import as_column

# Collector timestamp text that counts as a valid date-time: a date, 'T' or
# one space, a time with an optional 1-6 digit fraction, and an optional
# zone ('Z' or +HH:mm / -HH:mm). Text without a zone is UTC.
EVENT_TIME_PATTERN = (
    r"^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*$"
)
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"

# Calendar keys are in Korean time, taken as nine hours ahead of UTC at all
# times. The zone's own history differs before 1989, which a wrong client clock
# can reach.
LOCAL_HOURS = 9

# Folder names step by one day of epoch milliseconds.
DAY_MILLIS = 86_400_000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_instant(text: Column | str) -> Column:
    """Parse collector timestamp text into an instant (``timestamp``).

    Text that is not a valid date-time (empty, 'NaN', epoch digits,
    impossible dates, other layouts) gives null, never an error.
    """
    text = as_column(text)
    body = F.regexp_replace(text, EVENT_TIME_PATTERN, "$1T$2$3")
    zoned = F.when(body.rlike(_HAS_ZONE), body).otherwise(F.concat(body, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def utc_wall_time(ts: Column | str) -> Column:
    """The UTC wall time of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_column(ts)), _epoch_ntz())


def local_time(ts: Column | str) -> Column:
    """The wall time of an instant plus LOCAL_HOURS, as ``timestamp_ntz``."""
    return F.timestamp_add("HOUR", F.lit(LOCAL_HOURS), utc_wall_time(ts))


def sunday_week_start(local_ts: Column | str) -> Column:
    """The Sunday on or before the local date, as a ``date``."""
    d = F.to_date(as_column(local_ts))
    return F.date_sub(d, F.dayofweek(d) - 1)


def sunday_week_label(local_ts: Column | str) -> Column:
    """Calendar year and ISO week of the day after the local date, e.g. '2024-1'.

    Shifting by one day makes the ISO (Monday) week number follow Sunday
    weeks. The year is the calendar year, so around New Year one label can
    name two weeks; group by the week start when that matters.
    """
    n = F.date_add(F.to_date(as_column(local_ts)), 1)
    return F.concat(F.year(n).cast("string"), F.lit("-"), F.weekofyear(n).cast("string"))


def monday_week_start(local_ts: Column | str) -> Column:
    """Monday 00:00 of the local date's week, as ``timestamp_ntz``."""
    return F.trunc(F.to_date(as_column(local_ts)), "week").cast("timestamp_ntz")


def monday_week_label(local_ts: Column | str) -> Column:
    """Calendar year and ISO week of the local date, unpadded."""
    d = F.to_date(as_column(local_ts))
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.weekofyear(d).cast("string"))


def month_key(ts: Column | str) -> Column:
    """'yyyy-MM' of the instant in UTC (not shifted to local time)."""
    return F.date_format(utc_wall_time(ts), "yyyy-MM")


def day_key(ts: Column | str) -> Column:
    """'yyyy-MM-dd' of the instant in UTC (not shifted to local time)."""
    return F.date_format(utc_wall_time(ts), "yyyy-MM-dd")


def batch_start(batch: Column | str) -> Column:
    """The instant a folder name (epoch milliseconds as text) stands for."""
    return F.timestamp_millis(as_column(batch).try_cast("bigint"))


def batch_calendar(spark: SparkSession, first: str, last: str) -> DataFrame:
    """Every expected daily folder from ``first`` to ``last`` inclusive.

    Columns: ``batch`` (epoch-millis text) and ``batch_start`` (instant).
    """
    return (
        spark.range(int(first), int(last) + 1, DAY_MILLIS, numPartitions=1)
        .select(
            F.col("id").cast("string").alias("batch"),
            F.timestamp_millis(F.col("id")).alias("batch_start"),
        )
    )


def next_batch(batch: str) -> str:
    """The folder name one day after ``batch``."""
    return str(int(batch) + DAY_MILLIS)
