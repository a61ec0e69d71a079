"""Fingerprints against plain Python, groups against all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from clickflow.llm.simhash import close_fingerprints, common_bands, fingerprint_of, near_duplicates, one_per_group
from clickflow.operators.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, task int"


def plain_fingerprint(text: str, words: int = 3) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    found = [w for w in lower.translate({9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ") if w]
    shingles = [" ".join(found[i : i + words]) for i in range(len(found) - words + 1)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of_all_pairs(prints: list[int], most: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= most and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("text", ["", " \n", "One", "one  TWO", "a b c", "a b c d a b c", "Élan É x   y z", "x " * 5000])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint_of(text, 3) == plain_fingerprint(text)


def test_one_mask_covers_only_equal_bits():
    rng = random.Random(1)
    differing = [sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(500)]
    for n in (10, 10**8, 10**10, 10**12):
        masks = common_bands(3, n)
        assert all(any(mask & bits == 0 for mask in masks) for bits in differing)
        assert min(n >> mask.bit_count() for mask in masks) <= 1024
    assert [len(common_bands(3, n)) for n in (10, 10**10, 10**12)] == [4, 10, 20] and len(common_bands(0, 10**10)) == 1


@pytest.mark.parametrize("piece, spread", [(3, None), (2048, None), (2048, 10**10)])
def test_close_fingerprints_are_all_linked(spark, piece, spread):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for c in centres for _ in range(30)}
    prints = sorted(prints)
    rows = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "f long")
    for most in (0, 3):
        got = {r.id % 2**64: r.component for r in connected_components(close_fingerprints(rows, most, piece, spread)).collect()}
        want = groups_of_all_pairs(prints, most)
        ours: dict = {}
        theirs: dict = {}
        for p, w in zip(prints, want):
            ours.setdefault(got.get(p, f"alone {p}"), set()).add(p)
            theirs.setdefault(w, set()).add(p)
        assert sorted(map(sorted, ours.values())) == sorted(map(sorted, theirs.values()))


@pytest.fixture(scope="module")
def odd_docs(spark):
    long = " ".join(f"w{i % 997}" for i in range(30_000))
    texts = [None, "", " \t", "a b c d", "A b  c D", "a b c d", "other words are here", long, long + " end", "é ß"]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)] + [(3, "a b c d", "clash", 3), (None, "a b c d", None, None), (None, "only here", None, None)]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_groups_of_odd_documents(odd_docs):
    docs, rows = odd_docs
    got = [(-1 if r.doc_id is None else r.doc_id, r.component_id) for r in near_duplicates(docs).collect()]
    want = [(-1, 3), (-1, None), (0, 0), (1, 0), (2, 0), (3, 3), (3, 3), (4, 3), (5, 3), (6, 6), (7, 7), (8, 7), (9, 9)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_one_document_of_each_group_stays(odd_docs):
    docs, _ = odd_docs
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([0, 3, 6, 7, 9, None], key=str)


def test_of_rows_that_repeat_an_id_the_same_one_stays(spark):
    """Both texts are made up and have one fingerprint."""
    rows = [(1, "A b c", "x", 1), (1, "a b C", "y", 2)]
    kept = {one_per_group(spark.createDataFrame(r, SCHEMA).coalesce(1)).first() for r in (rows, rows[::-1])}
    assert len(kept) == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).collect() == [] and one_per_group(docs).collect() == []
