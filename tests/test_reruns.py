"""Files read by the landing, archive and rerun jobs, with expected rows. All
contents are made up."""

from __future__ import annotations

import json
import os
from datetime import date, datetime

from clickflow.plans.intake import landing_file_check
from clickflow.plans.reruns import folder_rerun_plan
from clickflow.plans.weather import weather_archive_intake
from clickflow.sources.workspace import published_run

DAY = 86_400_000
FIRST = 1734307200000


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_plan_for_each_folder(spark, workdir):
    folder = lambda i: str(FIRST + i * DAY)
    at = lambda i, h, m, s=0: datetime(2024, 12, 16 + i, h, m, s)
    files = [
        (folder(0), "s3://x/0/a.json", 1024, at(0, 23, 0)),
        (folder(1), "s3://x/1/a.json", 1024, at(2, 1, 30)),  # just in time
        (folder(2), "s3://x/2/a.json", 1024, at(3, 1, 0)),
        (folder(2), "s3://x/2/b.json", 1541, at(3, 1, 30, 1)),
        (folder(2), "s3://x/2/_SUCCESS", 9, at(5, 0, 0)),
        (folder(2), "s3://x/2/.tmp", 9, at(5, 0, 0)),
        (folder(2), "s3://x/2/empty.json", 0, at(5, 0, 0)),
        (folder(3), "s3://x/3/empty.json", 0, at(3, 0, 0)),
        (folder(4), "s3://x/4/a.json", 10, at(4, 0, 0)),
    ]
    checks = {0: (5, 5), 1: (5, 4), 2: (7, 7), 3: (1, 2)}
    for i, (source, loaded) in checks.items():
        lines = [{"metric": "DL_total_row_count", "value": source}, {"metric": "DW_total_row_count", "value": loaded}]
        write(f"{workdir}/checks/{folder(i)}/checkData/part-0.json", "\n".join(map(json.dumps, lines)))
    write(f"{workdir}/checks/{folder(0)}/checkData/part-0.json.bak", '{"metric": "DL_total_row_count", "value": 99}')
    listing = spark.createDataFrame(files, "batch string, path string, length bigint, modified_at timestamp")
    got = folder_rerun_plan(spark, listing, f"{workdir}/checks", f"{workdir}/out", folder(0), folder(5))
    assert sorted(map(tuple, got.collect())) == [
        (folder(0), True, 1, 0, 0.0, True, 0, "none"),
        (folder(1), True, 1, 0, 0.0, True, 1, "rerun"),
        (folder(2), True, 2, 1, 1.5, True, 0, "rerun"),
        (folder(3), False, 0, 0, 0.0, True, 1, "wait"),
        (folder(4), True, 1, 0, 0.0, False, 0, "run"),
        (folder(5), False, 0, 0, 0.0, False, 0, "wait"),
    ]
    assert spark.read.parquet(f"{published_run(spark, f'{workdir}/out')}/rerun_plan").count() == 6


def test_archive_of_all_years(spark, workdir):
    header = "STATION,DATE,LATITUDE,LONGITUDE,ELEVATION,NAME,TEMP,DEWP,WDSP,MXSPD,GUST,MAX,MIN,PRCP,FRSHTT\n"
    odd = '00702699999,2023-01-01,,1.5,999.9," ""A"", B\nC ",1.0,9999.9,999.9,99.99,5.5,,-0.5,99.99,010000\n'
    write(f"{workdir}/in/2023/a.csv", header + odd + odd)
    write(f"{workdir}/in/2023/b.csv", header + odd)
    write(f"{workdir}/in/2024/a.csv", header + '1,2024-02-29,1,2,3,"",1,1,1,1,1,1,1,0.01,""\n1,2024-02-29,1,2,3,,1,1,1,1,1,1,1,0.02,000000\n')
    got = weather_archive_intake(spark, f"{workdir}/in", f"{workdir}/out")
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("00702699999", date(2023, 1, 1), None, 1.5, 999.9, ' "A", B\nC ', 1.0, None, None, None, 5.5, None, -0.5, None, "010000"),
        ("1", date(2024, 2, 29), 1.0, 2.0, 3.0, None, *[1.0] * 7, 0.01, None),
        ("1", date(2024, 2, 29), 1.0, 2.0, 3.0, None, *[1.0] * 7, 0.02, "000000"),
    ]
    assert sorted(d for d in os.listdir(f"{published_run(spark, f'{workdir}/out')}/weather") if "=" in d) == ["year=2023", "year=2024"]


def test_files_without_readable_events_are_counted(spark, workdir):
    good = '{"messageId":"m1"}\n'
    contents = {"1/a.json": good * 3, "1/b c.json": good + "not json\n", "1/_SUCCESS": "x", "2/a.json": "not json\n", "2/b.json": "\n", "2/empty.json": ""}
    for name, text in contents.items():
        write(f"{workdir}/{name}", text)
    got = {r.batch: tuple(r)[1:] for r in landing_file_check(spark, workdir).collect()}
    size = lambda *names: round(sum(len(contents[n]) for n in names) / 1024, 2)
    assert got == {"1": (2, size("1/a.json", "1/b c.json"), 5, 0), "2": (2, size("2/a.json", "2/b.json"), 1, 2)}
