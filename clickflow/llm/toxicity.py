"""Toxicity of texts by a convolutional network over words.

A word's vector is the sum of two hashed embeddings, of the word and of its
first bytes, so that inflected forms share what was learnt about their stem.
Filters over one, two and three words slide over the whole text, each keeps
its greatest response, and these give one probability. Words that were not
seen in training have zero vectors and say nothing.

The network is trained in numpy on a bounded sample of labelled documents. The
decision whether a text is toxic compares its score with a threshold for its
language. This is calibrated on all labelled documents that the network has not
seen; the score itself does not depend on the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.labelled import fit_output, fold, labelled_ids, labelled_sample, share_of_ones, sigmoid
from clickflow.llm.words import ALPHANUMERIC, Words, find_words, hash_words, lists_by_text, slices
from clickflow.sources.workspace import stored

LOG_BUCKETS = 18
STEM_BYTES = 4
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8

#: Labelled documents of each class that training uses at most.
PER_CLASS = 1500
#: Labelled documents of a language that its own threshold needs, of each class.
LEAST_TO_CALIBRATE = 10
#: Bins of the score histograms for each unit of log-odds.
BINS = 64
#: Words of a very long text that are worked on at once.
PIECE = 1 << 18

FOLDS, HELD_OUT = 5, 0


def word_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of a column of texts: a row of two embedding buckets for each
    word, and the bounds of the texts' words."""
    for part in slices(texts):
        words = find_words(part, ALPHANUMERIC)
        whole = hash_words(part, words)
        stem = hash_words(part, Words(words.starts, np.minimum(words.ends, words.starts + STEM_BYTES), words.bounds))
        shift = np.uint64(64 - LOG_BUCKETS)
        buckets = np.stack([whole >> shift, (stem >> shift) + np.uint64(1 << LOG_BUCKETS)], axis=1)
        yield buckets.astype(np.int32), words.bounds


@dataclass
class ToxicityModel:
    embedding: np.ndarray  # both tables, one above the other
    filters: list[np.ndarray]  # for each width: word, embedding, filter
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    seen: list = field(default_factory=list)  # ids of the documents that the network was trained on

    @classmethod
    def untrained(cls, share: float = 0.5) -> ToxicityModel:
        """A model that gives every text the score ``share``."""
        rng = np.random.default_rng(0)
        filters = [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        for w in filters:
            w[:, 0, :] = np.abs(w[:, 0, :])
        filters[0][0, 0, 0] = 1
        n = len(WIDTHS) * FILTERS
        share = min(max(share, 1e-3), 1 - 1e-3)
        zeros = np.zeros((2 << LOG_BUCKETS, SIZE), np.float32)
        return cls(zeros, filters, np.zeros(n, np.float32), np.zeros(n, np.float32), float(np.log(share / (1 - share))))

    def responses(self, buckets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Word vectors, and for each width the filters' responses at all words;
        -inf where a filter would reach into the next text."""
        vectors = self.embedding[buckets[:, 0]] + self.embedding[buckets[:, 1]]
        out = []
        for i, w in enumerate(self.filters):
            r = np.full((len(vectors), FILTERS), -np.inf, dtype=np.float32)
            n = len(vectors) - len(w) + 1
            if n > 0:
                r[:n] = sum(vectors[k : k + n] @ w[k] for k in range(len(w))) + self.bias[i * FILTERS : (i + 1) * FILTERS]
                for k in range(1, len(w)):
                    late = bounds[1:] - k
                    r[late[late >= bounds[:-1]]] = -np.inf
            out.append(r)
        return vectors, out

    def pooled(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each filter's greatest response in each text, 0 at least."""
        reach = max(WIDTHS) - 1
        if len(bounds) == 2 and len(buckets) > PIECE + reach:  # pieces overlap by as much as a filter reaches over
            pieces = (buckets[i : i + PIECE + reach] for i in range(0, len(buckets), PIECE))
            return np.max([self.pooled(p, np.array([0, len(p)])) for p in pieces], axis=0)
        pooled = np.zeros((len(bounds) - 1, len(self.weights)), dtype=np.float32)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            greatest = [np.maximum.reduceat(r, bounds[full], axis=0) for r in self.responses(buckets, bounds)[1]]
            pooled[full] = np.maximum(np.concatenate(greatest, axis=1), 0)
        return pooled

    def scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of each text to be toxic; of one without words, too."""
        return sigmoid(self.pooled(buckets, bounds) @ self.weights + self.intercept)


def train(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.05) -> ToxicityModel:
    """Train on texts given as rows of buckets. The first place of each
    embedding starts as the log-odds of the class in texts that have the
    bucket, drawn towards 0 where there are few."""
    model = ToxicityModel.untrained()
    rng = np.random.default_rng(1)
    ones = np.zeros((2, len(model.embedding)))
    for t, y in zip(texts, labels):
        ones[int(y), np.unique(t)] += 1
    odds = np.log((ones[1] + 2) / (ones[0] + 2))
    seen = ones.sum(axis=0) >= 3
    model.embedding[seen, 0] = odds[seen] / 2
    model.embedding[seen, 1:] = rng.normal(0, 0.05, (seen.sum(), SIZE - 1))
    model.bias[:] = -0.5
    model.weights[:] = 0.2

    for epoch in range(epochs):
        step = rate * 0.7**epoch
        order = rng.permutation(len(texts))
        for i in range(0, len(order), batch):
            own = [j for j in order[i : i + batch] if len(texts[j]) >= max(WIDTHS)]
            if not own:
                continue
            buckets = np.concatenate([texts[j] for j in own])
            bounds = np.concatenate(([0], np.cumsum([len(texts[j]) for j in own])))
            vectors, responses = model.responses(buckets, bounds)
            at = np.stack([np.concatenate([r[a:b].argmax(axis=0) + a for r in responses]) for a, b in zip(bounds, bounds[1:])])
            pooled = np.concatenate([r[at[:, k * FILTERS : (k + 1) * FILTERS], np.arange(FILTERS)] for k, r in enumerate(responses)], axis=1)
            pooled = np.maximum(pooled, 0)
            wrong = sigmoid(pooled @ model.weights + model.intercept) - labels[own]
            back = np.where(pooled > 0, wrong[:, None] * model.weights, 0).astype(np.float32)
            model.weights -= (4 * step * (wrong @ pooled) / len(own)).astype(np.float32)
            model.intercept -= 4 * step * float(wrong.mean())
            model.bias -= step * back.mean(axis=0)
            for k, w in enumerate(model.filters):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                for word in range(len(w)):
                    place = at[:, part] + word
                    change = step * back[:, part, None] * w[word].T[None]
                    w[word] -= step * np.einsum("tf,tfs->sf", back[:, part], vectors[place]) / len(own)
                    for table in (0, 1):
                        bucket = buckets[place, table]
                        known = seen[bucket]
                        np.subtract.at(model.embedding, bucket[known], change[known])
    return model


def threshold(low: np.ndarray, high: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> float:
    """The threshold with the best F1; of several the middle of the widest gap.
    Given are the lowest and the highest score in each bin of a histogram, and
    the numbers of toxic and of all texts in it."""
    order = np.argsort(-low)
    low, high, toxic, n = low[order], high[order], toxic[order], n[order]
    f1 = 2 * np.cumsum(toxic) / (np.cumsum(n) + toxic.sum())
    gap = low - np.append(high[1:], 0)
    best = max(np.flatnonzero(f1 >= f1.max() - 1e-9), key=lambda i: gap[i])
    return float(low[best] - gap[best] / 2)


@dataclass
class Thresholds:
    """From which score on a text counts as toxic: by language, and ``general``
    for a text whose language has none."""

    own: dict[str, float]
    general: float

    def for_language(self, lang: Column) -> Column:
        return F.coalesce(*[F.when(lang == name, F.lit(t)) for name, t in self.own.items()], F.lit(self.general))


def calibrated(scores: DataFrame, labels: DataFrame, model: ToxicityModel) -> Thresholds:
    """Thresholds from ``scores`` (``doc_id``, ``lang``, ``score``) of all labelled
    documents outside the held-out fold that the network has not seen. A language
    with fewer than LEAST_TO_CALIBRATE of either class shares the threshold of all
    together; 0.5 if they are too few, too."""
    spark = scores.sparkSession
    seen = spark.createDataFrame([(i,) for i in model.seen], f"labelled_id {scores.schema['doc_id'].dataType.simpleString()}")
    unseen = labelled_ids(labels, "toxic", FOLDS, HELD_OUT).join(F.broadcast(seen), "labelled_id", "left_anti")
    odds = F.floor(F.log(F.col("score") / (1 - F.col("score"))) * BINS)
    bins = scores.join(unseen, F.col("doc_id") == F.col("labelled_id")).groupBy("lang", odds.alias("bin"))
    bins = bins.agg(F.min("score").alias("low"), F.max("score").alias("high"), F.sum("label_value").alias("toxic"), F.count("*").alias("n")).toArrow().to_pandas()

    def from_bins(own: pd.DataFrame) -> float | None:
        low, high, toxic, n = (own[c].to_numpy(dtype=np.float64) for c in ("low", "high", "toxic", "n"))
        return threshold(low, high, toxic, n) if min(toxic.sum(), (n - toxic).sum()) >= LEAST_TO_CALIBRATE else None

    own = {lang: from_bins(rows) for lang, rows in bins.groupby("lang")}
    together = from_bins(bins.groupby("bin", as_index=False).agg({"low": "min", "high": "max", "toxic": "sum", "n": "sum"}))
    return Thresholds({lang: t for lang, t in own.items() if t is not None}, 0.5 if together is None else together)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit a model for ``labels.toxic`` on at most ``per_class`` documents of
    each class outside the held-out fold, and on their whole texts. Without
    labels of both classes every text gets the share of toxic labels."""

    @F.arrow_udf("array<int>")
    def flat_buckets(texts: pa.Array) -> pa.Array:
        parts = [
            lists_by_text(pa.array(b.ravel()), np.repeat(np.arange(len(bounds) - 1), 2 * np.diff(bounds)), len(bounds) - 1)
            for b, bounds in word_buckets(texts)
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    share = share_of_ones(labels, "toxic", FOLDS, HELD_OUT)
    sample = labelled_sample(docs, labels, "toxic", ["text"], per_class, FOLDS, HELD_OUT)
    sample = sample.select("labelled_id", "label_value", flat_buckets(F.col("text")).alias("buckets")).toArrow().to_pandas()
    sample = sample.sort_values("labelled_id", ignore_index=True)
    y = sample["label_value"].to_numpy(dtype=np.int64)
    if len(np.unique(y)) < 2:
        return ToxicityModel.untrained(share)
    texts = [np.asarray(b, dtype=np.int32).reshape(-1, 2) for b in sample["buckets"]]
    calibrating = np.random.default_rng(2).random(len(y)) < 0.3
    model = train([t for t, c in zip(texts, calibrating) if not c], y[~calibrating])
    # embeddings know the texts they were trained on, so the output layer is fitted on others
    pooled = np.concatenate([model.pooled(t, np.array([0, len(t)])) for t in texts])
    model.weights, model.intercept = fit_output(pooled[calibrating], y[calibrating], share, model.weights, model.intercept)
    model.seen = [id_ for id_, c in zip(sample["labelled_id"].tolist(), calibrating) if not c]
    return model


def toxicity(text: Column, model: ToxicityModel, spark) -> Column:
    """The score of each text; a null counts as an empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.scores(*part) for part in word_buckets(texts)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return scored.asNondeterministic()(text)  # so that Spark runs it once a row


def without_toxic(docs: DataFrame, labels: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents whose score is below their language's threshold. They are
    stored with their scores, so that no text is scored twice. Null and empty
    texts have a score like any other; repeated rows all stay or all go."""
    mark = "toxicity of " + " ".join(docs.columns)  # no column has this name
    scored = stored(docs.withColumn(mark, toxicity(F.col("text"), model, docs.sparkSession)), "toxicity-scored")
    score = F.col(f"`{mark}`")
    thresholds = calibrated(scored.select("doc_id", "lang", score.alias("score")), labels, model)
    return scored.where(score < thresholds.for_language(F.col("lang"))).drop(mark)


def toxicity_scores(spark, tables: str) -> DataFrame:
    """Score the documents table with a model fitted to the labels outside one fold."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(docs, labels)
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    scored = stored(docs.select("doc_id", "lang", held_out.alias("held_out"), toxicity(F.col("text"), model, spark).alias("score")), "toxicity-scores")
    flagged = F.col("score") >= calibrated(scored, labels, model).for_language(F.col("lang"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), flagged.alias("flagged"))
