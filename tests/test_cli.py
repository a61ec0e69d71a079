"""The command-line entry runs the daily job and the weather report."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from clickflow.__main__ import main
from clickflow.schemas import BATCH_COLUMN
from clickflow.sources.feeds import read_table

BATCH = "1734393600000"


def test_daily_command(spark, tables, workdir, capsys):
    raw = read_table(spark, tables, "click_events")
    raw.where(F.col(BATCH_COLUMN) == BATCH).drop(BATCH_COLUMN).write.json(f"{workdir}/land/{BATCH}")
    assert main(["daily", "--landing", f"{workdir}/land", "--out", f"{workdir}/out", "--batch", BATCH], spark) == 0
    rows = [json.loads(x) for x in capsys.readouterr().out.splitlines()]
    assert len(rows) == 10 and {r["batch"] for r in rows} == {BATCH}


def test_weather_command(spark, tables, workdir, capsys):
    weather = read_table(spark, tables, "weather_readings")
    weather.write.option("header", True).csv(f"{workdir}/weather/2024")
    assert main(["weather", "--csv-root", f"{workdir}/weather", "--year", "2024"], spark) == 0
    lines = capsys.readouterr().out.splitlines()
    assert json.loads(lines[0]) == {"reading_count": weather.count()}
    assert len(lines) == 6


def test_audit_command(spark, workdir, capsys):
    import os

    # Made-up stored check: six labelled counts of one batch, one of them off.
    folder = f"{workdir}/checks/{BATCH}/checkData"
    os.makedirs(folder)
    labels = ["DL_pk_count", "distinct_DL_pk_count", "DL_total_row_count", "DW_pk_count", "distinct_DW_pk_count",
              "DW_total_row_count"]
    values = [10, 9, 10, 10, 9, 8]
    with open(f"{folder}/part-00000.json", "w") as f:
        for label, value in zip(labels, values):
            f.write(json.dumps({"metric": label, "value": value}) + "\n")
    assert main(["audit", "--checks", f"{workdir}/checks", "--batch", BATCH, "--state", f"{workdir}/state"], spark) == 0
    rows = {r["metric"]: r for r in (json.loads(x) for x in capsys.readouterr().out.splitlines())}
    assert rows["row_count"]["difference"] == 2 and not rows["row_count"]["matches"]
    assert rows["key_count"]["matches"] and rows["key_count"]["next_batch"] == "1734480000000"
