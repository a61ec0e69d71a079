"""How stored tables are laid out: small, and read only where needed."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators.flatten import tag_batch
from clickflow.plans.jobs import AUDIT_TABLE, LOG_TABLE, SESSION_TABLE, batch_write_readback, log_reconcile, run_click_batches
from clickflow.plans.migration import row_digest
from clickflow.schemas import BATCH_COLUMN, CLICK_SCHEMA
from clickflow.sources.storage import read_back, split_by_folder, write_batch
from clickflow.sources.workspace import work_root


def files(root: str) -> set[str]:
    return {"".join(p.suffixes[-2:]) if p.suffix == ".gz" else p.suffix for p in Path(root).rglob("part-*")}


def clicks(spark):
    """Made-up events of two folders."""
    rows = [{"anonymousId": f"v{i % 3}", "messageId": f"m{i}", "timestamp": f"2024-12-17T10:00:{i:02}Z", BATCH_COLUMN: str(i % 2)} for i in range(20)]
    return spark.createDataFrame(rows, T.StructType([*CLICK_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.StringType())]))


def test_logs_and_sessions_are_compressed_and_audits_are_plain(spark, workdir):
    audit = run_click_batches(spark, clicks(spark), workdir).collect()
    assert len(audit) == 20
    assert files(f"{workdir}/{LOG_TABLE}") == files(f"{workdir}/{SESSION_TABLE}") == {".json.gz"}
    assert files(f"{workdir}/{AUDIT_TABLE}") == {".json"}


def test_a_whole_log_is_compressed(spark, workdir):
    assert {r.value for r in log_reconcile(spark, clicks(spark), workdir).collect()} == {20}
    assert files(workdir) == {".json.gz"}


def test_stored_rows_come_back(spark, workdir):
    df = spark.createDataFrame([("é\n", "1"), (None, "2")], f"v string, {BATCH_COLUMN} string")
    write_batch(df, workdir, "t")
    assert files(workdir) == {".json.gz"}
    assert {tuple(r) for r in read_back(spark, workdir, "t", df.schema).collect()} == {("é\n", "1"), (None, "2")}


def test_each_folder_is_read_alone(spark):
    rows = spark.createDataFrame([(1, "b"), (2, ""), (3, "a/=%"), (4, "b"), (5, None), (6, "c")], f"n int, {BATCH_COLUMN} string")
    found = split_by_folder(rows, ["", "a/=%", "b"])
    assert {f: sorted(map(tuple, df.collect())) for f, df in found.items()} == {"": [(2, "")], "a/=%": [(3, "a/=%")], "b": [(1, "b"), (4, "b")]}
    assert not set(found["b"].inputFiles()) & set(found[""].inputFiles())
    assert split_by_folder(rows, []) == {}


def test_digests_are_never_null(spark):
    df = spark.createDataFrame([(None, None)], "a string, b int")
    assert not df.select(row_digest(df).alias("d")).schema["d"].nullable


def test_folder_names_are_cut_without_a_pattern(spark, workdir, capsys):
    spark.range(1).write.json(f"{workdir}/1704067200000")
    df = tag_batch(spark.read.schema("id long").json(f"{workdir}/*/"))
    assert [tuple(r) for r in df.collect()] == [(0, "1704067200000")]
    df.explain()
    assert "regexp" not in capsys.readouterr().out


LONG = 384


def clicks_with_long(spark, column: str, folders: int):
    """Made-up events with a text of ``LONG`` characters that can't be compressed well in one column."""
    text = F.concat(*[F.sha2(F.concat(F.col("id").cast("string"), F.lit(k)), 512) for k in "abc"])
    values = {f.name: F.lit(None).cast(f.dataType) for f in CLICK_SCHEMA.fields}
    values |= {"anonymousId": F.concat(F.lit("v"), (F.col("id") % 50).cast("string")), "messageId": F.concat(F.lit("m"), F.col("id").cast("string"))}
    values |= {"timestamp": F.lit("2024-12-17T10:00:00Z"), column: text, BATCH_COLUMN: (F.col("id") % folders).cast("string")}
    return spark.range(5000).select(*[v.alias(k) for k, v in values.items()])


def shuffled_bytes(spark) -> int:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty(30_000)
    return sc.statusStore().executorList(False).head().totalShuffleWrite()


@pytest.mark.parametrize("job", [batch_write_readback, run_click_batches])
def test_whole_events_are_not_shuffled(spark, workdir, job):
    raw, before = clicks_with_long(spark, "event", 3), shuffled_bytes(spark)
    assert job(spark, raw, workdir).count() in (3, 30)
    assert shuffled_bytes(spark) - before < 5000 * LONG


def test_sessions_shuffle_no_message_ids(spark, workdir):
    """Only the distinct counts of both sides do."""
    raw, before = clicks_with_long(spark, "messageId", 1), shuffled_bytes(spark)
    assert {r.value for r in run_click_batches(spark, raw, workdir).collect()} == {5000, 50}
    assert shuffled_bytes(spark) - before < 3 * 5000 * LONG


def test_built_rows_get_few_files_in_any_folder(spark, workdir):
    names = ["a/=%", "b c", "", None]
    rows = spark.range(0, 400, 1, 40).select("id", F.get(F.array(*map(F.lit, names)), (F.col("id") % 4).cast("int")).alias(BATCH_COLUMN))
    write_batch(rows, workdir, "t", build=lambda df: df.withColumn("twice", F.col("id") * 2))
    write_batch(rows.limit(0), workdir, "t", build=lambda df: df.withColumn("twice", F.col("id") * 2))
    back = read_back(spark, workdir, "t", T.StructType.fromDDL(f"id long, twice long, {BATCH_COLUMN} string")).collect()
    assert sorted(map(tuple, back), key=lambda r: r[0]) == [(i, 2 * i, names[i % 4] or None) for i in range(400)]
    assert all(len(list(f.glob("part-*"))) <= 4 for f in Path(workdir, "t").iterdir() if f.is_dir())
    assert not list(Path(work_root(spark).removeprefix("file:")).glob("together-*"))
