"""Targets by hand, plans by their sums, mixed texts by their words."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickflow.llm.mixing import cycling, drawn, fill_targets, measured, mix, plan_mix, split_blocks

SCHEMA = "doc_id long, text string, source string, size string, row int, mix_shard string"


def test_targets_are_shared_by_weight_up_to_the_limit():
    assert fill_targets([100, 100, 100], [5, 2, 1], 300, 3) == [187.5, 75.0, 37.5]
    assert fill_targets([10, 100, 100], [5, 2, 1], 210, 3) == [30, 120, 60]
    assert fill_targets([0, 50], [5, 2], 50, 3) == [0, 50]
    assert fill_targets([1, 1, 100], [8, 1, 1], 102, 3) == [3, 3, 96]
    assert fill_targets([], [], 0, 3) == []


def test_tree_splits_all_blocks_evenly():
    blocks = np.array([1000, 37, 0, 1])
    quotas = lambda blocks, shards, seed: np.array([own for _, _, own in split_blocks(np.array(blocks), shards, seed)]).T
    found = quotas(blocks, 7, 0)
    assert (found.sum(axis=1) == blocks).all() and (found >= 0).all()
    assert found.sum(axis=0).max() - found.sum(axis=0).min() <= 3
    many = np.mean([quotas([30, 10], 4, seed) for seed in range(300)], axis=0)
    assert np.allclose(many, [[7.5] * 4, [2.5] * 4], atol=0.3)
    in_parts = [leaf for first, n, own in split_blocks(blocks, 7, 0, subtree=3) for leaf in split_blocks(own, n, 0, first)]
    assert (np.array([own for _, _, own in in_parts]).T == found).all()


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        source = None if i % 50 == 0 else "hot" if i % 3 else f"s{i % 7}"
        text = " ".join(f"{i}w{k}" for k in range(rng.choice([1, 5, 40, 300])))
        rows.append((i, " " + text + "\n" if i % 2 else text, source, "x", i, "clash"))
    rows += [(1, None, "s1", None, None, None), (2, "", "hot", None, None, None), (None, "no id here", "s2", None, None, None)]
    rows += [(7, "again and again", "copies", None, None, None)] * 5 + [(8, None, "only nulls", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_sources_meet_their_targets(corpus):
    docs, rows = corpus
    sizes = measured(docs)
    options = {"block_words": 500, "shard_words": 4000}
    plan = plan_mix(sizes, cycling(5, 2, 1), **options)
    got = drawn(sizes, plan).collect()
    assert len(got) == len(rows)
    taken: Counter = Counter()
    for r in got:
        own = sum(d["words"] for d in r.draws)
        assert own <= 3 * r["size"]
        taken[r.source] += own
    facts = {r.source: (r.source_size, r.target) for r in got}
    for source, (size, target) in facts.items():
        assert size == sum(len((t or "").split()) for _, t, s, *_ in rows if s == source)
        assert abs(taken[source] - target) <= (5 if source == "copies" else 0.5)
    assert sum(t for _, t in facts.values()) == pytest.approx(sum(n for n, _ in facts.values()))
    again = drawn(sizes, plan_mix(sizes.repartition(7), cycling(5, 2, 1), **options)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mixed_rows_hold_the_words_taken(corpus):
    docs, rows = corpus
    options = {"block_words": 500, "shard_words": 4000}
    mixed = mix(docs, cycling(5, 2, 1), **options)
    assert mixed.columns == [*(c for c in docs.columns if c != "mix_shard"), "mix_shard", "mix_place"]
    got = mixed.collect()
    words: dict = defaultdict(int)
    whole = {(i, s): t for i, t, s, *_ in rows}
    cut = 0
    for r in got:
        words[r.source] += len(r.text.split())
        assert whole[r.doc_id, r.source].startswith(r.text)
        cut += r.text != whole[r.doc_id, r.source]
    assert 0 < cut <= len(words) + 4
    want = {r.source: r.target for r in plan_mix(measured(docs), cycling(5, 2, 1), **options).sources.collect()}
    assert all(abs(words[s] - t) <= (5 if s == "copies" else 0.5) for s, t in want.items())
    assert len({r.mix_shard for r in got}) > 5


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA), cycling(1)).collect() == []
