"""Raw lines and table comparison on small made-up inputs with expected rows."""

from __future__ import annotations

import os

from clickflow.plans import migration
from clickflow.plans.intake import raw_line_intake
from clickflow.plans.migration import compare_copies
from clickflow.sources.workspace import published_run, stored


def test_unreadable_lines_are_set_aside(spark, workdir):
    # Made-up collector lines, some of them damaged.
    lines = {
        "1": ['{"messageId":"m1","context":{"ip":"1.1.1.1"}}', '{"messageId":"m1","context":"none","userId":"7"}', '{"messageId":"m2"', "{}"],
        "2": ["not json", "{}"],
        "3": ['{"messageId":5,"properties":{"page":["x"],"path":"/a"}}'],
    }
    for folder, own in lines.items():
        os.makedirs(f"{workdir}/land/{folder}")
        with open(f"{workdir}/land/{folder}/part-0.json", "w") as f:
            f.write("\n".join(own) + "\n")
    got = raw_line_intake(spark, f"{workdir}/land", f"{workdir}/out")
    assert got.columns == ["partition_0", "lines", "quarantined", "loaded", "null_context", "distinct_message_ids"]
    assert sorted(map(tuple, got.collect())) == [("1", 4, 1, 3, 2, 1), ("2", 2, 1, 1, 1, 0), ("3", 1, 0, 1, 1, 1)]
    run = published_run(spark, f"{workdir}/out")
    kept = spark.read.parquet(f"{run}/quarantine")
    assert sorted(r["line"] for r in kept.collect()) == ["not json", '{"messageId":"m2"']
    events = {r["userId"] for r in spark.read.parquet(f"{run}/events").where("messageId = 'm1'").collect()}
    assert events == {None, "7"}

    # both damaged lines are mended, and the folders are read again
    for folder, text in (("1", '{"messageId":"m2"}\n'), ("2", "{}\n")):
        with open(f"{workdir}/land/{folder}/part-0.json", "w") as f:
            f.write(text)
    again = raw_line_intake(spark, f"{workdir}/land", f"{workdir}/out")
    assert sorted(map(tuple, again.collect())) == [("1", 1, 0, 1, 1, 1), ("2", 1, 0, 1, 1, 0), ("3", 1, 0, 1, 1, 1)]
    assert spark.read.schema("line string").parquet(f"{published_run(spark, f'{workdir}/out')}/quarantine").count() == 0


def test_copies_are_compared_by_value(spark, workdir):
    schema = "a string, b struct<x: string, y: array<string>>, partition_0 string"
    row = lambda a, x, y, folder="1": (a, None if x == "no struct" else (x, y), folder)
    new = [row("k", None, [None]), row("k", None, [None]), row("", "x", []), row(None, "x", None), row("same", "x", ["y"], "2"), row("only new", None, None, "3")]
    old = [row("k", None, [None]), row(None, "x", []), row("x", None, None), row("k", "no struct", None), row("same", "x", ["y"], "2")]
    got = compare_copies(spark.createDataFrame(new, schema), spark.createDataFrame(old, schema), workdir)
    assert got.columns == ["partition_0", "new_rows", "old_rows", "matched", "missing", "extra", "same"]
    assert sorted(map(tuple, got.collect())) == [("1", 4, 4, 1, 3, 3, False), ("2", 1, 1, 1, 0, 0, True), ("3", 1, 0, 0, 1, 0, False)]
    differences = lambda: spark.read.parquet(f"{published_run(spark, workdir)}/differences").groupBy("side").sum("times").collect()
    assert sorted(map(tuple, differences())) == [("extra", 3), ("missing", 4)]
    again = compare_copies(spark.createDataFrame(new, schema), spark.createDataFrame(old + new[:1], schema), workdir)
    assert again.where("partition_0 = '1'").first().matched == 2
    assert sorted(map(tuple, differences())) == [("extra", 3), ("missing", 3)]


def test_matches_are_kept_as_one_row_for_each_folder(spark, workdir, monkeypatch):
    kept = []
    monkeypatch.setattr(migration, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    row = lambda i, folder: (str(i), folder)
    new = [row(i, folder) for i in range(50) for folder in ("1", None)] + [row(1, "1"), row(None, None), row(None, None)]
    old = [row(i, folder) for i in range(50) for folder in ("1", None)] + [row(None, None)]
    got = compare_copies(*(spark.createDataFrame(rows, "a string, partition_0 string") for rows in (new, old)), workdir)
    assert {tuple(r) for r in got.collect()} == {("1", 51, 50, 50, 1, 0, False), (None, 52, 51, 51, 1, 0, False)}
    # two folders, and a digest without a match in each
    assert [df.count() for df in kept] == [4]
    missing = spark.read.parquet(f"{published_run(spark, workdir)}/differences/side=missing")
    assert {(r.a, r.partition_0, r.times) for r in missing.collect()} == {("1", "1", 1), ("None", None, 1)}
