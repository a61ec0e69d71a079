"""Extreme readings in station measurement tables.

Stations write "no reading" as a sentinel number instead of leaving the
field empty. All sentinels apply to every measure (so a real 99.99 is
dropped too), and null is never a reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# "No reading" sentinels: precipitation, wind, temperature.
SENTINELS = (99.99, 999.9, 9999.9)

# Columns that describe a reading, in tie-break order.
DESCRIPTIVE = ["STATION", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME"]

# All measure columns of a daily summary.
MEASURES = ["TEMP", "DEWP", "WDSP", "MXSPD", "GUST", "MAX", "MIN", "PRCP"]

# The five reported measures with their description and unit, in report order.
REPORTED = {
    "MAX": ("Highest temperature", "°F"),
    "TEMP": ("Highest all-day average temperature", "°F"),
    "GUST": ("Highest wind gust", "mph"),
    "WDSP": ("Highest average wind speed", "mph"),
    "PRCP": ("Highest precipitation", "inches"),
}


def is_valid(value: Column | str, sentinels: Sequence[float] = SENTINELS) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.isNotNull() & ~v.isin(*[F.lit(float(s)) for s in sentinels])


def valid_readings(
    df: DataFrame, measure: str = "MAX", keep: Sequence[str] = DESCRIPTIVE, sentinels: Sequence[float] = SENTINELS
) -> DataFrame:
    """The descriptive columns and one measure as ``value``, valid rows only."""
    v = F.col(measure).cast("double")
    return df.select(*keep, v.alias("value")).where(is_valid("value", sentinels))


def largest_reading(
    df: DataFrame, measure: str = "MAX", keep: Sequence[str] = DESCRIPTIVE, sentinels: Sequence[float] = SENTINELS
) -> DataFrame:
    """At most one row: the valid reading with the largest value, ties to the
    smallest descriptive columns (nulls first). No row when none is valid."""
    return (
        valid_readings(df, measure, keep, sentinels)
        .orderBy(F.col("value").desc(), *[F.col(k).asc_nulls_first() for k in keep])
        .limit(1)
    )


def long_readings(df: DataFrame, measures: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivot measure columns into (keep..., measure, value) in one pass."""
    return df.select(*keep, *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        list(keep), list(measures), "measure", "value"
    )


def extremes_by(
    df: DataFrame,
    group: Sequence[str],
    measures: Sequence[str] = tuple(REPORTED),
    keep: Sequence[str] = DESCRIPTIVE,
    sentinels: Sequence[float] = SENTINELS,
) -> DataFrame:
    """Per group and measure, the valid reading with the largest value.

    One scan: measures are unpivoted, filtered, and reduced with ``min_by``
    over (-value, keep...), which aggregates map-side before the shuffle.
    """
    extra = [g for g in group if g not in keep]
    long = long_readings(df.select(*keep, *extra, *measures), measures, [*keep, *extra])
    long = long.where(is_valid("value", sentinels))
    order = F.struct(
        (-F.col("value")).alias("v"),
        *[F.struct(F.col(k).isNotNull().alias("n"), F.col(k).alias("x")).alias(k) for k in keep],
    )
    best = long.groupBy(*group, "measure").agg(F.min_by(F.struct("value", *keep), order).alias("best"))
    return best.select(*group, "measure", "best.value", *[F.col(f"best.{k}").alias(k) for k in keep])


def extreme_readings(
    df: DataFrame, keep: Sequence[str] = DESCRIPTIVE, sentinels: Sequence[float] = SENTINELS
) -> DataFrame:
    """For each reported measure, its largest valid reading with description
    and unit."""
    best = extremes_by(df, [], tuple(REPORTED), keep, sentinels)
    desc = F.create_map(*[x for m, (d, _) in REPORTED.items() for x in (F.lit(m), F.lit(d))])
    unit = F.create_map(*[x for m, (_, u) in REPORTED.items() for x in (F.lit(m), F.lit(u))])
    return best.select(
        "measure",
        F.try_element_at(desc, F.col("measure")).alias("description"),
        F.try_element_at(unit, F.col("measure")).alias("units"),
        "value",
        *keep,
    )


def _num_text(c: Column) -> Column:
    """A number in plain decimal form, shortest digits, at least one digit
    after the point (120.5, 98.0, 0.00001); 'None' for null."""
    plain = F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), r"0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    plain = F.when(plain.rlike(r"^-?[0-9]+\.[0-9]+$"), plain)
    return F.coalesce(plain, c.cast("string"), F.lit("None"))


def describe_extremes(extremes: DataFrame) -> DataFrame:
    """One readable line per extreme reading:
    '<description>: <value><units> on <date> at <name> (<lat>, <lon>)'.
    A null field is written as None."""
    line = F.concat(
        F.coalesce(F.col("description"), F.lit("None")),
        F.lit(": "),
        _num_text(F.col("value")),
        F.coalesce(F.col("units"), F.lit("None")),
        F.lit(" on "),
        F.coalesce(F.col("DATE").cast("string"), F.lit("None")),
        F.lit(" at "),
        F.coalesce(F.col("NAME"), F.lit("None")),
        F.lit(" ("),
        _num_text(F.col("LATITUDE")),
        F.lit(", "),
        _num_text(F.col("LONGITUDE")),
        F.lit(")"),
    )
    return extremes.select("measure", line.alias("line"))
