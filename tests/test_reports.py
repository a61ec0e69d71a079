"""Report rules on small hand-built inputs (values made up for the tests)."""

from __future__ import annotations

import unicodedata

from pyspark.sql import types as T

from clickflow.plans.click_reports import hospital_click_ranking
from clickflow.plans.procedure_reports import promotion_position_counts, search_keyword_counts
from clickflow.schemas import BATCH_COLUMN, PROCEDURE_SCHEMA
from tests.builders import _fill, click_rows


def _procedures(spark, records):
    schema = T.StructType([*PROCEDURE_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.StringType(), True)])
    return spark.createDataFrame([_fill(schema, {BATCH_COLUMN: "1", **r}) for r in records], schema)


def test_positions_are_cleaned(spark):
    recs = [
        {"event": "Promotion Viewed", "properties": {"promotion_id": "p", "position": pos}}
        for pos in [" 2", "2", "02", "0", "00", "top_banner", None, ""]
    ]
    recs.append({"event": "Promotion Clicked", "properties": {"promotion_id": "p", "position": "002 "}})
    recs.append({"event": "Promotion Clicked", "properties": {"promotion_id": None, "position": "2"}})
    got = {r["position"]: (r["views"], r["clicks"]) for r in promotion_position_counts(_procedures(spark, recs)).collect()}
    assert got == {"2": (3, 1), "0": (2, 0), "top_banner": (1, 0), None: (1, 0), "": (1, 0)}


def test_keywords_ignore_case_blanks_and_unicode_form(spark):
    word = "여드름"
    nfd = unicodedata.normalize("NFD", word)
    recs = [
        {"userId": "u1", "context": {"page": {"search": {"keyword": word}}}},
        {"userId": "u2", "context": {"page": {"search": {"keyword": f"  {nfd} "}}}},
        {"userId": "u2", "context": {"page": {"search": {"keyword": "Botox"}}}},
        {"userId": None, "context": {"page": {"search": {"keyword": "BOTOX\t"}}}},
        {"userId": "u3", "context": {"page": {"search": {"keyword": "botox  cream"}}}},
        {"userId": "u3", "context": {"page": {"search": {"keyword": "   "}}}},
        {"userId": "u3", "context": {"page": {"search": None}}},
    ]
    got = {r["keyword"]: (r["searches"], r["users"]) for r in search_keyword_counts(_procedures(spark, recs)).collect()}
    assert got == {word: (2, 2), "botox": (2, 1), "botox  cream": (1, 1)}


def test_hospital_names_by_frequency_after_normalizing(spark):
    name = "서울피부과"
    nfd = unicodedata.normalize("NFD", name)
    recs = [
        {"anonymousId": "a", "properties": {"action": {"hospital": [" 7 ", f"{nfd} "]}}},
        {"anonymousId": "b", "properties": {"action": {"hospital": ["7", name]}}},
        {"anonymousId": "b", "properties": {"button": {"hospital": ["7", "Other"]}}},
        {"anonymousId": "c", "properties": {"action": {"hospital": ["8"]}, "button": {"hospital": ["9", "x"]}}},
        {"anonymousId": "c", "properties": {"action": {"hospital": ["", "blank id"]}}},
        {"anonymousId": None, "properties": {"button": {"hospital": ["8", "B"]}}},
    ]
    rows = hospital_click_ranking(click_rows(spark, recs)).collect()
    got = [(r["rank"], r["hospital_id"], r["hospital_name"], r["clicks"], r["visitors"]) for r in rows]
    assert got == [(1, "7", name, 3, 2), (2, "8", "B", 2, 1)]
