"""Count audits and the side-by-side report."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow.operators.audit import audit_report, key_counts, label_audit_rows, reconcile


def test_counts_with_null_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    r = key_counts(df, "k").first()
    assert (r["row_count"], r["key_count"], r["distinct_key_count"]) == (5, 5, 3)
    empty = key_counts(df.limit(0), "k").first()
    assert tuple(empty) == (0, 0, 0)


def test_damaged_load_is_reported(spark):
    src = spark.createDataFrame([("a",), ("b",), ("c",)], "messageId string")
    loaded = src.where("messageId != 'c'")
    rows = reconcile(src, loaded).withColumn("batch", F.lit("1"))
    report = {r["metric"]: r for r in audit_report(rows).collect()}
    assert not report["row_count"]["matches"] and report["row_count"]["difference"] == 1
    assert not report["key_count"]["matches"]
    whole = audit_report(reconcile(src, src).withColumn("batch", F.lit("1"))).collect()
    assert all(r["matches"] for r in whole)


def test_stored_labels(spark):
    ten = ["s3MessageidCount", "distinctCount", "TotalCount", "redShiftMessageidCount", "distinctCount",
           "TotalCount", "s3SessionidCount", "totalCount", "redShiftSessionidCount", "totalCount"]
    lines = []
    # Made-up check lines: a ten-label check split over two files, and a
    # stale copy that must be ignored.
    for i, label in enumerate(ten):
        f = "b1/part-0.json" if i < 4 else "b1/part-1.json"
        lines.append((f, i if i < 4 else i - 4, "1", label, 100 + i))
    lines.append(("b1/part-9.json.bak", 0, "1", "s3MessageidCount", 999))
    six = ["DL_pk_count", "distinct_DL_pk_count", "DL_total_row_count", "DW_pk_count", "distinct_DW_pk_count"]
    for i, label in enumerate(six):
        lines.append(("b2/part-0.json", i, "2", label, 50 + i))
    rows = spark.createDataFrame(lines, "file string, line int, batch string, metric string, value bigint")
    labelled = {(r["batch"], r["table_name"], r["side"], r["metric"]): r["value"] for r in label_audit_rows(rows).collect()}
    assert labelled[("1", "log", "source", "key_count")] == 100
    assert labelled[("1", "log", "loaded", "row_count")] == 105
    assert labelled[("1", "log_session", "loaded", "row_count")] == 109
    assert labelled[("2", "log", "loaded", "distinct_key_count")] == 54
    report = {(r["batch"], r["metric"]): r for r in audit_report(label_audit_rows(rows)).collect() if r["table_name"] == "log"}
    assert report[("2", "row_count")]["loaded"] is None and report[("2", "row_count")]["matches"] is False


def test_check_files_round_trip(spark, tables, workdir):
    """Stored check lines written out as files read back as the same rows."""
    import json
    import os

    from clickflow.sources.feeds import read_check_files, read_table

    rows = read_table(spark, tables, "audit_rows").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file"], []).append(r)
    for file, lines in by_file.items():
        local = os.path.join(workdir, file.split("://", 1)[1])
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "w") as f:
            for r in sorted(lines, key=lambda r: r["line"]):
                f.write(json.dumps({"metric": r["metric"], "value": r["value"]}) + "\n")
    back = read_check_files(spark, workdir).collect()
    got = sorted((r["file"].split(workdir, 1)[1], r["line"], r["batch"], r["metric"], r["value"]) for r in back)
    expected = sorted(
        ("/" + r["file"].split("://", 1)[1], r["line"], r["batch"], r["metric"], r["value"])
        for r in rows
        if r["file"].endswith(".json")
    )
    assert got == expected


def test_a_second_check_of_a_batch_is_counted(spark):
    """Ten more lines of the same labels are another check, not lines to drop."""
    labels = ["s3MessageidCount", "distinctCount", "TotalCount", "redShiftMessageidCount", "distinctCount",
              "TotalCount", "s3SessionidCount", "totalCount", "redShiftSessionidCount", "totalCount"]
    lines = [(f"b1/{f}.json", i, "1", label, f * 100 + i) for f in (1, 2) for i, label in enumerate(labels)]
    rows = label_audit_rows(spark.createDataFrame(lines, "file string, line int, batch string, metric string, value long"))
    assert rows.count() == 20
    by_metric = rows.groupBy("table_name", "side", "metric").agg(F.sort_array(F.collect_list("value")).alias("v")).collect()
    assert len(by_metric) == 10 and all(b - a == 100 for a, b in (r["v"] for r in by_metric))
