"""Landing inventory, readiness and file listing."""

from __future__ import annotations

import os

from clickflow.functions.time import batch_calendar
from clickflow.operators.landing import batch_readiness, landing_inventory
from clickflow.sources.feeds import list_landing_files


def test_inventory_counts_data_files_only(spark):
    # A made-up listing: one data file, an empty file, markers and a staging file.
    files = spark.createDataFrame(
        [("1", "root/1/part-0.json", 128), ("1", "root/1/part-1.json", 0), ("1", "root/1/_SUCCESS", 0),
         ("1", "root/1/.part-2.json.tmp", 500), ("2", "root/2/_SUCCESS", 0)],
        "batch string, path string, length bigint",
    )
    inv = {r["batch"]: (r["file_count"], r["total_kb"]) for r in landing_inventory(files).collect()}
    assert inv == {"1": (1, 0.12), "2": (0, 0.0)}


def test_readiness_flags_empty_and_absent(spark):
    first, second, third = "1704067200000", "1704153600000", "1704240000000"
    files = spark.createDataFrame(
        [(first, f"r/{first}/a.json", 10), (second, f"r/{second}/_SUCCESS", 0)], "batch string, path string, length bigint"
    )
    ready = {r["batch"]: r["ready"] for r in batch_readiness(landing_inventory(files), batch_calendar(spark, first, third)).collect()}
    assert ready == {first: True, second: False, third: False}


def test_listing_real_folder(spark, workdir):
    for name, size in [("part-0.json", 128), ("part-1.json", 0), ("_SUCCESS", 0)]:
        os.makedirs(f"{workdir}/1704067200000", exist_ok=True)
        with open(f"{workdir}/1704067200000/{name}", "wb") as f:
            f.write(b"x" * size)
    listed = list_landing_files(spark, workdir)
    inv = landing_inventory(listed).collect()
    assert [(r["batch"], r["file_count"], r["total_kb"]) for r in inv] == [("1704067200000", 1, 0.12)]


def test_listing_one_folder(spark, workdir):
    os.makedirs(f"{workdir}/1704067200000")
    with open(f"{workdir}/1704067200000/part-0.json", "wb") as f:
        f.write(b"x" * 10)
    assert list_landing_files(spark, workdir, "1704067200000").count() == 1
    assert list_landing_files(spark, workdir, "1704153600000").count() == 0
