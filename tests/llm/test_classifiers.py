"""Held-out accuracy on invented documents, and scores of odd texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickflow.llm import quality, toxicity
from clickflow.llm.labelled import fold
from clickflow.llm.words import slices

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, labelled_id string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def tables(spark):
    """Invented texts: rude ones have a made-up insult, bad ones shout."""
    rng = random.Random(4)
    syllables = "ba be bi do du fa go ka le lu mi na pe ra so ti ve zu".split()
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4)))
    docs, labels = [], []
    for i in range(1500):
        words = [word() for _ in range(rng.randrange(3, 200))]
        toxic, good = int(i % 5 == 0), int(i % 7 > 0)
        if toxic:
            words.insert(rng.randrange(len(words)), "grumf" + word() if i % 2 else "Blorgh")
        text = " ".join(words)
        docs.append((i, text if good else text.upper().replace(" ", "!! "), "xx" if i % 2 else "yy", "s", None, "clash", "clash"))
        if i % 11:
            labels.append((i, good, toxic))
    labels += [labels[0], (5000, 1, 1), (None, 1, 0), (3, None, None), (6, 0, 1), (6, 1, 0)]
    odd = [(2000, None), (2001, ""), (2002, " \n"), (2003, "a"), (2004, "ba " * 100_000 + "blorgh"), (None, "ba be"), (7, "ba be")]
    docs += [(i, t, None, None, None, None, None) for i, t in odd]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS), docs, labels


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_held_out_accuracy(tables, kind):
    docs, labels, doc_rows, _ = tables
    module, score, least = (toxicity, toxicity.toxicity, 0.5) if kind == "toxic" else (quality, quality.quality, quality.GOOD)
    model = module.fit(docs, labels)
    held_out = fold(docs["doc_id"], module.FOLDS) == module.HELD_OUT
    got = docs.select("doc_id", held_out.alias("held_out"), score(docs["text"], model, docs.sparkSession).alias("p")).collect()
    assert len(got) == len(doc_rows) and all(0 <= r.p <= 1 for r in got)
    own = [r for r in got if r.held_out and r.doc_id < 1500]
    truth = (lambda i: i % 5 == 0) if kind == "toxic" else (lambda i: i % 7 > 0)
    assert len(own) > 200 and np.mean([(r.p >= least) == truth(r.doc_id) for r in own]) > 0.95

    kept = toxicity.without_toxic(docs, labels, model) if kind == "toxic" else quality.good_documents(docs, model)
    assert kept.columns == docs.columns
    stays = [r.doc_id for r in kept.collect()]
    if kind == "toxic":
        assert 2004 not in stays and {2000, 2001, 2002, 2003} <= set(stays)
    else:
        assert sorted(map(str, stays)) == sorted(str(r.doc_id) for r in got if r.p >= least)


def test_thresholds_come_from_all_labelled_documents_but_those_trained_on(tables):
    docs, labels, *_ = tables
    model = toxicity.fit(docs, labels, per_class=40)  # too few of each language in the sample
    scores = docs.select("doc_id", "lang", (F.col("doc_id") % 5 == 0).cast("double").alias("toxic"))
    scores = scores.select("doc_id", "lang", F.when(F.col("doc_id").isin(model.seen), 1 - F.col("toxic")).otherwise(F.col("toxic")).alias("right"))
    # documents that the network has seen have wrong scores here, and don't count
    found = toxicity.calibrated(scores.select("doc_id", "lang", (F.col("right") * 0.2 + 0.3).alias("score")), labels, model)
    assert found.own == pytest.approx({"xx": 0.4, "yy": 0.4}) and found.general == pytest.approx(0.4)
    few = toxicity.calibrated(scores.where("doc_id < 40").withColumn("score", F.lit(0.9)), labels, model)
    assert (few.own, few.general) == ({}, 0.5)
    bins = np.array([0.9, 0.5, 0.1]), np.array([0.95, 0.6, 0.2]), np.array([5, 3, 0]), np.array([5, 4, 90])
    assert toxicity.threshold(*bins) == pytest.approx(0.35)


def test_all_of_a_long_text_trains_the_filters():
    rng = np.random.default_rng(3)
    texts = [rng.integers(97, 110, 40_000, dtype=np.uint8) for _ in range(200)]
    labels = np.arange(200) % 2
    before = quality.train(texts, labels, steps=1)
    texts[7] = np.append(texts[7][:-300], np.full(300, 65, np.uint8))  # only the last chunk differs
    assert not np.array_equal(before.filters[:, 65], quality.train(texts, labels, steps=1).filters[:, 65])


def test_pieces_of_long_texts_change_nothing(tables, monkeypatch):
    docs, labels, *_ = tables
    words, characters = toxicity.fit(docs, labels), quality.fit(docs, labels)
    texts = ["ba do fu " * 700 + "blorgh", "grumf ba " + "ba do fu " * 900, "Ba! " * 3000 + "!!", "x"]

    def scores() -> list[float]:
        parts = [next(slices(pa.array([t]))) for t in texts]
        rude = [float(words.scores(*next(toxicity.word_buckets(pa.array([t])))).item()) for t in texts]
        return rude + [float(characters.scores(p.data, p.offsets).item()) for p in parts]

    whole = scores()
    monkeypatch.setattr(toxicity, "PIECE", 100)
    monkeypatch.setattr(quality, "PIECE", 4 * quality.HALF)
    assert np.allclose(scores(), whole, atol=1e-6)


def test_scores_do_not_depend_on_neighbouring_texts(tables):
    docs, labels, doc_rows, _ = tables
    texts = [r[1] for r in doc_rows[-40:]] + ["ab", "!! A", "B" * 255, "B" * 256, "B!! " * 65]
    words, characters = toxicity.fit(docs, labels), quality.fit(docs, labels)
    rude = lambda part: np.concatenate([words.scores(*p) for p in toxicity.word_buckets(pa.array(part))])
    good = lambda part: np.concatenate([characters.scores(p.data, p.offsets) for p in slices(pa.array(part))])
    for score in (rude, good):
        assert np.allclose(score(texts), [score(pa.array([t], pa.string()))[0] for t in texts], atol=1e-5)


def test_tables_without_both_classes(spark, tables):
    docs, labels, *_ = tables
    few = docs.limit(5)
    for own, share in ((labels.limit(0), 0.5), (labels.where("toxic = 0 and quality = 1"), None)):
        for module, score in ((toxicity, toxicity.toxicity), (quality, quality.quality)):
            scores = {r[0] for r in few.select(score(few["text"], module.fit(docs, own), spark)).collect()}
            assert len(scores) == 1 and (share is None or scores == {share})
    none = docs.limit(0)
    assert toxicity.without_toxic(none, labels, toxicity.fit(none, labels)).collect() == []
    assert quality.good_documents(none, quality.fit(none, labels)).collect() == []
