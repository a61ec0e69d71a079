"""Valid readings and their extremes."""

from __future__ import annotations

import datetime as dt

from clickflow.operators.extremes import describe_extremes, extreme_readings, largest_reading
from clickflow.plans.weather import monthly_extremes


def _readings(spark, values, measure="MAX"):
    rows = [(f"S{i}", dt.date(2024, 1, 1 + i), 1.5, -2.25, 3.0, f"N{i}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, f"STATION string, DATE date, LATITUDE double, LONGITUDE double, ELEVATION double, NAME string, {measure} double"
    )


def test_sentinels_and_nulls_are_not_readings(spark):
    df = _readings(spark, [9999.9, 999.9, 99.99, None, 98.0, 120.5])
    assert [r["value"] for r in largest_reading(df).collect()] == [120.5]
    assert largest_reading(_readings(spark, [9999.9, None, 99.99])).count() == 0


def test_ties_go_to_smallest_descriptive_columns(spark):
    df = _readings(spark, [50.0, 50.0, 10.0])
    assert largest_reading(df).first()["STATION"] == "S0"


def test_extremes_and_lines(spark):
    rows = [("S1", dt.date(2024, 7, 1), 37.5, 127.0, 10.0, "A, KS", 101.5, 80.0, None, 5.0, 0.5),
            ("S2", dt.date(2024, 7, 2), None, 127.25, 11.0, None, 99.0, 82.0, 999.9, 6.0, 99.99)]
    df = spark.createDataFrame(
        rows,
        "STATION string, DATE date, LATITUDE double, LONGITUDE double, ELEVATION double, NAME string, "
        "MAX double, TEMP double, GUST double, WDSP double, PRCP double",
    )
    ex = {r["measure"]: r for r in extreme_readings(df).collect()}
    assert set(ex) == {"MAX", "TEMP", "WDSP", "PRCP"}
    assert ex["TEMP"]["STATION"] == "S2" and ex["TEMP"]["units"] == "°F"
    lines = {r["measure"]: r["line"] for r in describe_extremes(extreme_readings(df)).collect()}
    assert lines["MAX"] == "Highest temperature: 101.5°F on 2024-07-01 at A, KS (37.5, 127.0)"
    assert lines["WDSP"] == "Highest average wind speed: 6.0mph on 2024-07-02 at None (None, 127.25)"
    assert monthly_extremes(df).count() == 4
