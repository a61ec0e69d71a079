"""Seeds against every pair of substitutions, overlaps against all alignments."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from clickflow.llm.decontamination import MASKS, PHRASE, SUBSTITUTIONS, WINDOW, contaminated, without_contaminated

DOCS = "doc_id long, text string, key string, item_id string"


def test_some_seed_survives_any_two_substitutions():
    for changed in itertools.combinations(range(WINDOW), SUBSTITUTIONS):
        starts = ((mask, at) for mask in MASKS for at in range(WINDOW - max(mask)))
        assert any(not {at + k for k in mask} & set(changed) for mask, at in starts)


def plain_overlap(doc: str | None, item: str | None) -> bool:
    lower = {c: c + 32 for c in range(65, 91)}
    a, b = (re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").translate(lower)) for t in (doc, item))
    if len(b) < PHRASE:
        return bool(b) and a == b
    if len(b) < WINDOW:
        return any(a[i : i + len(b)] == b for i in range(len(a)))
    windows = [b[i : i + WINDOW] for i in range(len(b) - WINDOW + 1)]
    return any(
        sum(x == y for x, y in zip(a[i : i + WINDOW], w)) >= WINDOW - SUBSTITUTIONS for i in range(len(a) - WINDOW + 1) for w in windows
    )


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(11)
    word = lambda: rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa été".split()) + str(rng.randrange(9))
    items = [(i, " ".join(word() for _ in range(rng.choice([5, 13, 20, 60])))) for i in range(12)]
    items += [(80, "a copied item of five"), (81, "Yes"), (82, "one two, three"), (90, None), (91, ""), (92, items[3][1]), (None, "a test item that has no id but is long enough to be found in other texts anyway")]
    docs = []
    for i in range(150):
        words = [word() for _ in range(rng.randrange(60))]
        if i % 2:
            copied = (items[i % 12][1]).split()
            for _ in range(rng.randrange(5)):
                copied[rng.randrange(len(copied))] = "changed"
            words[len(words) // 2 : 0] = copied[rng.randrange(3) :]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(words).title(), "x", "y"))
    short = ["So a copied item, of five words", "a copied item of four", "YES!", "Yes it is", "three two one two three", "One. Two. Three."]
    docs += [(210 + i, t, None, None) for i, t in enumerate(short)]
    docs += [(200, None, None, None), (201, "", None, None), docs[1], docs[1], (None, items[3][1], None, None), (202, "word " * 50_000 + items[-1][1], None, None)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), docs, items


def test_overlaps_are_those_of_a_full_comparison(tables):
    docs, tests, doc_rows, item_rows = tables
    got = contaminated(docs, tests).collect()
    want = [(d, i) for d, text, *_ in doc_rows if d != 202 for i, item in item_rows if plain_overlap(text, item)] + [(202, None)]
    assert sorted(map(str, ((r.doc_id, r.item_id) for r in got))) == sorted(map(str, want))
    lengths = {i: len((t or "").split()) for i, t in item_rows}
    assert all(r.n_same >= r.n_words - SUBSTITUTIONS * (r.n_words // WINDOW + 1) and r.n_words >= min(WINDOW, lengths[r.item_id]) for r in got)
    assert {(210, 80), (212, 81), (215, 82)} == {(r.doc_id, r.item_id) for r in got if r.item_id in (80, 81, 82)}


def test_clean_documents_stay(tables):
    docs, tests, doc_rows, item_rows = tables
    clean = [r for r in doc_rows if r[0] != 202 and not any(plain_overlap(r[1], item) for _, item in item_rows)]
    kept = without_contaminated(docs, tests)
    assert kept.columns == docs.columns
    assert sorted(map(str, (tuple(r) for r in kept.collect()))) == sorted(map(str, clean))


def test_empty_tables(spark, tables):
    docs, tests, *_ = tables
    assert contaminated(docs.limit(0), tests).collect() == []
    assert contaminated(docs, tests.limit(0)).collect() == []
