"""Verbatim places against plain Python; merged diagonals on changed notices."""

from __future__ import annotations

import random
import re

from clickflow.llm.licenses import NOTICES, PHRASES, license_notices

SCHEMA = "doc_id long, text string, row string, label string"


def plain(text: str | None) -> tuple:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, s) for p, s in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({s for _, s in places}))


def test_phrases_are_counted_at_all_places(spark):
    rng = random.Random(2)
    pieces = ["cc", "by", "all rights reserved", "CC-BY 4.0", "General Public\nLicense", "reserved", "all", "rights", "été", "word", "license", "cc by-nc"]
    texts = [rng.choice([" ", ", ", "_"]).join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(200)]
    texts += [None, "", "...", "cc", "by", "All rights reserved", "word " * 50_000 + "cc by", "cc by " * 20_000]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(0, texts[0], None, None), (None, "cc by", None, None)]
    got = license_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    found = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got]
    assert sorted(map(str, found)) == sorted(str((i, *plain(t))) for i, t, *_ in rows)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_changed_notices_are_found_on_neighbouring_diagonals(spark):
    notice = next(n for n, label in NOTICES.items() if label == "bsd").split()
    longer = [*notice[:7], "any", *notice[7:]]
    texts = ["before " + " ".join(longer) + " after", " ".join(notice[1:]), " ".join(notice[:5]), " ".join(reversed(notice))]
    got = {r.doc_id: r for r in license_notices(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert [got[i].labels for i in range(4)] == ["bsd", "bsd", "", ""]
    assert got[0].score > got[2].score > got[3].score == 0


def test_changed_words_leave_a_notice_and_parts_make_no_phrase(spark):
    """Made-up changes to a notice, and a made-up phrase in two parts."""
    notice = next(n for n, label in NOTICES.items() if label == "bsd").split()
    changed = lambda *places: " ".join("other" if i in places else w for i, w in enumerate(notice))
    texts = [changed(4, 9), changed(1, 4, 7, 10), "alpha beta gamma x beta gamma delta", "so alpha beta gamma delta"]
    docs = spark.createDataFrame([(i, f"Text before {t}, and text after it.", "", "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in license_notices(docs, phrases={"alpha beta gamma delta": "greek"}).collect()}
    assert [(got[i].n_base, got[i].labels) for i in range(4)] == [(0, "bsd"), (0, ""), (0, ""), (1, "greek")]
    assert got[0].score == 12 / 14


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], SCHEMA)).collect() == []
