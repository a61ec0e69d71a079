"""Counts against plain Python, and verdicts on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from clickflow.llm.quality_rules import distances, fit, judge

DOCS = "doc_id long, text string, lang string, kept string, found int"
SPACE = " \t\n\v\f\r"


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


@pytest.fixture(scope="module")
def languages_and_texts(spark):
    """Two invented languages with common words of their own."""
    rng = random.Random(2)
    common = {"xx": "ti gon u pel".split(), "yy": "ža ör wi ßu".split()}
    rare = lambda: "".join(rng.choice("bcdfghklmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(2, 5)))
    text = lambda lang, n: " ".join(rng.choice(common[lang]) if rng.random() < 0.4 else rare() for _ in range(n))
    docs = [(i, text(lang, rng.randrange(60, 200)), lang) for i in range(400) for lang in [("xx", "yy")[i % 2]]]
    docs += [(1000 + i, "BUY NOW " + " ".join(rare() for _ in range(150)), "xx") for i in range(3)]
    copy = " ".join(rare().upper() for _ in range(100))
    docs += [(2000 + i, f"{copy} {i}", "yy") for i in range(200)]  # half of the language is one shouted text
    return fit(spark.createDataFrame([(*d, "clash", 1) for d in docs], DOCS).repartition(5)), text, rare


def test_good_texts_stay_and_junk_goes(spark, languages_and_texts):
    languages, text, rare = languages_and_texts
    good = [text(lang, n) for lang in ("xx", "yy") for n in (20, 60, 300, 3000)]
    junk = [text("xx", 200).upper(), text("xx", 200).replace(" ", " ### "), " ".join(rare() for _ in range(200)), text("yy", 200)]
    rows = [(i, t, ("xx", "yy")[i // 4]) for i, t in enumerate(good)] + [(10 + i, t, None) for i, t in enumerate(good)]
    rows += [(20 + i, t, "xx") for i, t in enumerate(junk)] + [(30 + i, t, None) for i, t in enumerate(junk[:3])] + [(40, junk[0], "zz")]
    got = {r.doc_id: r.kept for r in judge(spark.createDataFrame([(*r, "clash", 1) for r in rows], DOCS), languages).collect()}
    assert got == {id_: id_ < 20 or id_ == 40 for id_, *_ in rows}


def test_counts_are_those_of_plain_python(spark, languages_and_texts):
    languages, text, _ = languages_and_texts
    rng = random.Random(8)
    texts = [None, "", " \n\n", "a", "é" * 9, "a\nb\na\n\n \na \na", "The the THE", "x " * 9, "<p>|#*$%&</p>", "    x\vy\fz", "w" * 3_000_000]
    texts += [" ".join(rng.choice("abc") for _ in range(n)) for n in (7, 8, 9, 20, 60, 200)]
    texts += [f"{t}\n{t}" for t in (text("xx", 7), text("xx", 8), text("yy", 12), text("yy", 30))] + [text("xx", 400_000)] * 2
    rows = [(i, t, ("xx", None, "other", "")[i % 4], "clash", 1) for i, t in enumerate(texts)] + [(None, "a b", "xx", None, None), (1, "again", "xx", None, None)]
    got = judge(spark.createDataFrame(rows, DOCS), languages).collect()
    assert sorted((str(r.doc_id), *r[1:7]) for r in got) == sorted((str(i), *plain_counts(t)) for i, t, *_ in rows)
    assert all(r.kept is not None and not (r.kept and r.base_failed) for r in got)


def test_distance_is_zero_for_equal_and_one_for_disjoint_histograms():
    assert np.allclose(distances(np.array([[2, 2, 0], [0, 0, 5]]), np.array([0.5, 0.5, 0])), [0, 1])


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert fit(empty) == {} and judge(empty, {}).collect() == []
