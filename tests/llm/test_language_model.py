"""Counts and base scores against plain Python; the model against its base."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm.language_model import DRAWS, Restaurants, State, fit, pack, score, seat, seat_parent, unpack

SCHEMA = "doc_id long, text string, row string, word string, n string"


def test_tables_follow_the_restaurant_process():
    rng = np.random.default_rng(0)
    tables = seat(np.full(4000, 200), np.full(4000, 2.0), 0.0, rng)
    assert abs(tables.mean() - sum(2 / (2 + i) for i in range(1, 200)) - 1) < 0.15
    assert (seat(np.array([0, 1, 5]), np.array([1.0, 1.0, 0.0]), 0.5, rng) == [0, 1, 1]).all()
    assert (seat(np.array([30]), np.array([1e12]), 0.5, rng) == 30).all()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    follow = {f"w{i}": [f"w{rng.randrange(60)}" for _ in range(3)] for i in range(60)}
    rows = []
    for i in range(300):
        words = [f"w{rng.randrange(60)}"]
        while len(words) < rng.randrange(2, 80):
            words.append(rng.choice(follow[words[-1]]))
        rows.append((i, " ".join(words).title() + f" only{i}", "clash", "clash", "clash"))
    rows += [(400, None, None, None, None), (401, "", None, None, None), (None, "w1 w2", None, None, None), (3, *rows[3][1:]), (402, "new " * 20_000, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA), rows


@pytest.mark.parametrize("sizes", [{}, {"lexicon": 40, "bucket": 500}])
def test_scores(docs, sizes):
    table, rows = docs
    trains = lambda i: i is None or i % 4 > 0 and i != 402
    words = {str(r[:2]): (r[1] or "").lower().split() + [None] for r in rows}
    counts = Counter(w for r in rows if trains(r[0]) for w in words[str(r[:2])])
    n, v = sum(counts.values()), len(counts)
    model = fit(table.where("doc_id is null or doc_id % 4 > 0 and doc_id != 402").select("text"), **sizes)
    assert (model.tokens, model.words) == (n, v)
    got = sorted(score(table, model).collect(), key=str)
    assert len(got) == len(rows)
    by_id = {r[0]: words[str(r[:2])] for r in rows}
    for r in got:
        own = by_id[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
    held_out = [r for r in got if r.doc_id is not None and r.doc_id % 4 == 0 and r.doc_id < 300]
    gain = sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert gain > 0.5  # however little is held in memory


def test_probabilities_sum_to_one(docs):
    table, _ = docs
    model = fit(table.select("text"))
    restaurants = Restaurants([r.asDict() for r in model.restaurants.collect()], model.state)
    words = np.arange(len(model.deal.lexicon.word))
    for before in words[:10]:
        own, passed_on, _ = restaurants.probabilities(np.full(len(words), before), words)
        total = (own + passed_on * model.state.from_parent(words)).sum()
        unseen = passed_on[0] * model.state.parent.probability(np.zeros(1))[0]
        assert total + unseen == pytest.approx(1, abs=0.03)


def test_packed_numbers_are_restored():
    low, high = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    for numbers in ([], [0], [5, 5, -1, high, low, 0, low, high, 3]):
        assert unpack(pack(np.array(numbers, dtype=np.int64)), len(numbers)).tolist() == numbers


def test_scores_do_not_depend_on_what_is_held_in_memory(docs):
    table, _ = docs
    texts = table.where("doc_id < 300").select("text")
    all_held, few_held = ({r.doc_id: r for r in score(table, fit(texts, **sizes)).collect()} for sizes in ({}, {"lexicon": 20, "bucket": 900}))
    apart = {i: (r.score - few_held[i].score) / r.n_tokens for i, r in all_held.items()}
    # seatings are random, which shows most in short texts
    assert abs(np.mean(list(apart.values()))) < 0.01 and max(map(abs, apart.values())) < 0.15


def test_empty_table(spark, docs):
    table, _ = docs
    none = table.limit(0)
    assert score(none, fit(table.select("text"))).collect() == []
    blank = score(table.where(F.col("doc_id") < 5), fit(none.select("text"))).collect()
    assert all(r.n_known == 0 and r.base_score == 0 for r in blank)


def test_pairs_are_looked_up_in_any_order_without_going_over_the_bucket_again():
    """Words 0 and 1 are in the lexicon, negative ones aren't."""
    customers = {(-9, -7): 2, (-9, 1): 1, (0, -7): 4, (0, 0): 1, (1, 1): 3}
    context, word = map(np.array, zip(*customers))
    columns = {"context": context, "word": word, "n": np.array(list(customers.values()))}
    row = {"bucket": 0, "size": len(word)} | {name: pack(column) for name, column in columns.items()}
    parent = seat_parent(np.array([1, 2]), np.array([3, 1]), 0.5, np.random.default_rng(0))
    state = State(np.array([50, 30]), np.array([20, 10], np.float32), np.array([0.1, 0.2], np.float32), 0.01, parent, 0.5, 0)
    own = Restaurants([row], state)
    wanted = [(1, 1), (-9, 1), (-8, 1), (0, -7), (1, 0), (1, 1), (-9, -7)]
    first = own.probabilities(*map(np.array, zip(*wanted)))
    tables = dict(zip(customers, own.seated(DRAWS)))
    for pair, *got in zip(wanted, *first):
        total = 1 + {0: 50, 1: 30, -9: 3}.get(pair[0], 0)
        after = {0: 20, 1: 10, -9: 2}.get(pair[0], 0)
        held = customers[pair] - 0.5 * tables[pair] if pair in customers else 0
        assert got == [held / total, (1 + 0.5 * after) / total, pair in customers]
    own.n = own.word = None  # each message of a bucket only looks up its own pairs
    again = own.probabilities(*map(np.array, zip(*wanted[::-1])))
    assert all(np.array_equal(a[::-1], b) for a, b in zip(first, again))
