"""Weather reports: extremes, sentinel profile, station summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.repeats import repeated_rows
from clickflow.operators.extremes import (
    DESCRIPTIVE,
    MEASURES,
    REPORTED,
    SENTINELS,
    describe_extremes,
    extreme_readings,
    extremes_by,
    is_valid,
    long_readings,
)
from clickflow.schemas import WEATHER_SCHEMA
from clickflow.sources.feeds import read_yearly_csv
from clickflow.sources.workspace import new_run, publish_run

ARCHIVE_TABLE = "weather"
TEXTS = ("STATION", "NAME", "FRSHTT")


def weather_archive_intake(spark: SparkSession, archive_root: str, out_root: str) -> DataFrame:
    """Read the CSV folders of all years, ``<archive_root>/<year>/``, into one typed
    table: sentinels become null, empty texts too, and rows that are equal in all
    columns are one. It is stored by year below ``out_root``, where
    ``published_run`` finds the newest."""
    raw = read_yearly_csv(spark, archive_root, "*", line_breaks=True)
    clean = {m: F.when(is_valid(m), F.col(m)) for m in MEASURES} | {t: F.nullif(t, F.lit("")) for t in TEXTS}
    rows = raw.withColumns(clean).distinct()
    run = new_run(out_root)
    rows.withColumn("year", F.year("DATE")).hint("rebalance", "year").write.partitionBy("year").parquet(f"{run}/{ARCHIVE_TABLE}")
    publish_run(spark, run)
    return spark.read.schema(WEATHER_SCHEMA).parquet(f"{run}/{ARCHIVE_TABLE}").select(WEATHER_SCHEMA.names)


def yearly_reading_count(df: DataFrame, year: int = 2024) -> DataFrame:
    """Readings dated in ``year``, repeats and invalid values included."""
    return df.where(F.year("DATE") == F.lit(year)).agg(
        F.lit(year).cast("int").alias("year"), F.count(F.lit(1)).alias("reading_count")
    )


def weather_extremes_job(df: DataFrame) -> DataFrame:
    """The year's reading count next to the description line of each
    measure's extreme, in one result."""
    count = df.agg(F.count(F.lit(1))).scalar()
    lines = describe_extremes(extreme_readings(df))
    return lines.select("measure", count.alias("reading_count"), "line")


def sentinel_profile(df: DataFrame, measures=MEASURES) -> DataFrame:
    """Per measure: total rows, nulls, each sentinel, and valid values."""
    long = long_readings(df, measures, [])
    v = F.col("value")
    s1, s2, s3 = (F.lit(float(s)) for s in SENTINELS)
    agg = long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(v.isNull()).alias("null_count"),
        F.count_if(v == s1).alias("n_99_99"),
        F.count_if(v == s2).alias("n_999_9"),
        F.count_if(v == s3).alias("n_9999_9"),
    )
    return agg.withColumn(
        "valid_count", F.col("total") - F.col("null_count") - F.col("n_99_99") - F.col("n_999_9") - F.col("n_9999_9")
    )


def monthly_extremes(df: DataFrame) -> DataFrame:
    """Per month and reported measure, the largest valid reading."""
    x = df.withColumn("month", F.date_format("DATE", "yyyy-MM"))
    return extremes_by(x, ["month"], tuple(REPORTED), DESCRIPTIVE, SENTINELS)


def station_measure_summary(df: DataFrame, measures=MEASURES) -> DataFrame:
    """Per station and measure: count, mean, min and max of valid values, and
    the station's smallest name."""
    long = long_readings(df, measures, ["STATION", "NAME"])
    ok = is_valid("value")
    good = F.when(ok, F.col("value"))
    agg = long.groupBy("STATION", "measure").agg(
        F.min("NAME").alias("NAME"),
        F.count_if(ok).alias("valid_count"),
        F.avg(good).alias("mean_value"),
        F.min(good).alias("min_value"),
        F.max(good).alias("max_value"),
    )
    return agg.where(F.col("valid_count") > 0)


def duplicate_readings(df: DataFrame) -> DataFrame:
    """Station-days reported more than once, and whether the copies agree."""
    row = F.struct(*[F.col(c) for c in df.columns])
    agg = repeated_rows(df, ["STATION", "DATE"]).groupBy("STATION", "DATE").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi")
    )
    return agg.select(
        "STATION", "DATE", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
    )


def reading_quantiles(df: DataFrame, measures=MEASURES, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each measure's valid
    values (rank error about 1/accuracy of the count)."""
    long = long_readings(df, measures, []).where(is_valid("value"))
    q = long.groupBy("measure").agg(F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("measure", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"), F.get("q", 2).alias("p99"))
