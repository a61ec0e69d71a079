"""Totals after batches of changes against a recount of what is left."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from clickflow.llm.token_counts import Tokenizer, commit, count_tokens, totals

CHANGES = "text string, source string, lang string, change int, tokens string, bytes string"


def test_long_texts_are_counted():
    t = Tokenizer.read()
    assert count_tokens("", t) == 0 and count_tokens("Hello world", t) == 2
    space = " " * 300_000
    assert count_tokens("a" + space + "b", t) >= 3
    assert count_tokens("a" * 100_000, t) > 1000
    mixed = "one  two\n\n three's 42!? " * 50
    assert count_tokens(mixed + " " * 2000, t) - count_tokens(mixed, t) <= 2000


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_add_up_to_a_recount(spark, workdir, seed):
    rng = random.Random(seed)
    versions = [Tokenizer.read(), Tokenizer.read("byte_bpe_multi_50k")]
    corpus: Counter = Counter()
    rollup = f"{workdir}/rollup"
    for batch in range(4):
        left = sorted(corpus.elements(), key=str)
        gone = rng.sample(left, len(left) // 3)
        new = [(rng.choice([None, "", "some text", f"été {rng.random()}"]), rng.choice([None, "a", "b"]), rng.choice([None, "en"])) for _ in range(20)]
        corpus.subtract(gone)
        corpus.update(new)
        changes = spark.createDataFrame([(*r, -1, "x", "y") for r in gone] + [(*r, 1, "x", "y") for r in new], CHANGES)
        for v in versions:
            assert commit(changes, f"{batch} {v.version}", rollup, v)
            assert not commit(changes, f"{batch} {v.version}", rollup, v)
    want: dict = {}
    for v in versions:
        for (text, source, lang), n in corpus.items():
            row = want.setdefault((source, lang, v.version), [0, 0, 0])
            for i, x in enumerate((1, count_tokens(text or "", v), len((text or "").encode()))):
                row[i] += n * x
    got = {(r.source, r.lang, r.tokenizer): [r.documents, r.tokens, r.bytes] for r in totals(spark, rollup).collect()}
    assert got == {k: v for k, v in want.items() if v[0]}


def test_nothing_committed(spark, workdir):
    assert totals(spark, f"{workdir}/none").collect() == []
    assert commit(spark.createDataFrame([], CHANGES), "empty", f"{workdir}/none", Tokenizer.read())
    assert totals(spark, f"{workdir}/none").collect() == []
