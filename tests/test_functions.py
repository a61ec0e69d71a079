"""Small column helpers."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from clickflow.functions.nested import nested_field
from clickflow.functions.text import normalize_nfc, strip_leading_zeros
from clickflow.operators.flatten import flatten_fields, tag_batch


def test_strip_leading_zeros(spark):
    df = spark.createDataFrame([(v,) for v in ["007", "0", "000", "10", "a01", "", None, "0x1"]], "v string")
    got = [r[0] for r in df.select(strip_leading_zeros("v")).collect()]
    assert got == ["7", "0", "0", "10", "a01", "", None, "0x1"]


def test_nfc(spark):
    word = "피부과"
    df = spark.createDataFrame([(unicodedata.normalize("NFD", word),), (word,), (None,)], "v string")
    assert [r[0] for r in df.select(normalize_nfc("v")).collect()] == [word, word, None]


def test_field_name_with_space(spark):
    df = spark.createDataFrame(
        [({"Actions Amplitude": {"session_id": "42"}},), (None,)],
        "integrations struct<`Actions Amplitude`: struct<session_id: string>>",
    )
    got = [r[0] for r in df.select(nested_field("integrations", "Actions Amplitude", "session_id")).collect()]
    assert got == ["42", None]


def test_flatten_keeps_mapping_order(spark):
    df = spark.createDataFrame([({"a": 1, "b": 2},)], "s struct<a: int, b: int>")
    out = flatten_fields(df, {"second": "s.b", "first": F.col("s.a"), "whole": "s"})
    assert out.columns == ["second", "first", "whole"] and tuple(out.first())[:2] == (2, 1)


def test_folder_from_file_path(spark, workdir):
    spark.createDataFrame([("x",)], "v string").write.json(f"{workdir}/1704067200000")
    df = tag_batch(spark.read.schema("v string").json(f"{workdir}/*/"))
    assert [r["partition_0"] for r in df.collect()] == ["1704067200000"]
    assert [r["partition_0"] for r in tag_batch(df, "7").collect()] == ["7"]
