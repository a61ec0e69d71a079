"""Quality of texts by a convolutional network over bytes.

Filters over WIDTH consecutive bytes respond to character patterns: shouting,
markup remains, symbols between words, repetition. A text is covered from its
first to its last byte by chunks that overlap by half. Each filter's greatest
response in a chunk is the chunk's feature; a text's features are the greatest
and the mean over its chunks, and these give one probability.

The network is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.labelled import fit_output, fold, labelled_sample, share_of_ones, sigmoid
from clickflow.llm.words import slices

WIDTH = 6
FILTERS = 8
#: Bytes of half a chunk.
HALF = 256

#: Bytes whose responses are held at once, of short texts together or of a long one.
PIECE = 1 << 20

#: Labelled documents of each class that training uses at most.
PER_CLASS = 1000
FOLDS, HELD_OUT = 4, 2
#: Documents with at least this score are good.
GOOD = 0.7


@dataclass
class QualityModel:
    filters: np.ndarray  # place in the filter, byte value, filter
    bias: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def untrained(cls, share: float = 0.5) -> QualityModel:
        """A model that gives every text the score ``share``."""
        share = min(max(share, 1e-3), 1 - 1e-3)
        filters = np.random.default_rng(0).normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        return cls(filters, np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS, np.float32), float(np.log(share / (1 - share))))

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Each filter's response at each byte; past the end count zero bytes."""
        data = np.append(data, np.zeros(WIDTH - 1, np.uint8))
        n = len(data) - WIDTH + 1
        out = np.take(self.filters[0], data[:n], axis=0)
        for k in range(1, WIDTH):
            out += np.take(self.filters[k], data[k : k + n], axis=0)
        return out + self.bias

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The features of texts that lie one after the other in ``data``."""
        out = np.zeros((len(offsets) - 1, 2 * FILTERS), np.float32)
        full = np.flatnonzero(np.diff(offsets))
        if not len(full):
            return out
        sizes = np.diff(offsets)[full]
        halves = -(-sizes // HALF)
        first = np.cumsum(halves) - halves
        starts = np.repeat(offsets[full], halves) + HALF * (np.arange(halves.sum()) - np.repeat(first, halves))
        # places from which a filter would see the next text
        late = np.unique(np.concatenate([(offsets[full + 1] - k)[sizes >= k] for k in range(1, WIDTH)]))
        half = np.zeros((len(starts), FILTERS), np.float32)
        for i in range(0, len(starts), PIECE // HALF):
            own = starts[i : i + PIECE // HALF]
            end = starts[i + len(own)] if i + len(own) < len(starts) else len(data)
            responses = self.responses(data[own[0] : end + WIDTH - 1])[: end - own[0]]
            a, b = np.searchsorted(late, [own[0], end])
            responses[late[a:b] - own[0]] = -np.inf
            half[i : i + len(own)] = np.maximum(np.maximum.reduceat(responses, own - own[0], axis=0), 0)
        last = np.append(first[1:], len(half)) - 1
        chunk = np.maximum(half, np.append(half[1:], half[-1:], axis=0))
        chunk[last] = half[last]
        inner = np.ones(len(half), bool)
        inner[last[halves > 1]] = False  # the last half is in the chunk before it
        chunk[~inner] = 0
        out[full, :FILTERS] = np.maximum.reduceat(chunk, first, axis=0)
        out[full, FILTERS:] = np.add.reduceat(chunk, first, axis=0) / np.maximum(halves - 1, 1)[:, None]
        return out

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(self.features(data, offsets) @ self.weights + self.intercept)


class Adam:
    """Steps of like size for all parameters of an array."""

    def __init__(self, values: np.ndarray, rate: float):
        self.values, self.rate, self.n = values, rate, 0
        self.mean, self.square = np.zeros_like(values), np.zeros_like(values)

    def step(self, slope: np.ndarray) -> None:
        self.n += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope * slope - self.square)
        size = np.sqrt(self.square / (1 - 0.99**self.n)) + 1e-8
        self.values -= self.rate * self.mean / (1 - 0.9**self.n) / size


def train(texts: list[np.ndarray], labels: np.ndarray, steps: int = 160, batch: int = 512) -> QualityModel:
    """Train the filters on single chunks with their text's label, then leave
    it to the output layer to combine the chunks of a text. All chunks are used
    equally often, and at least once; ``steps`` says how many batches there are at least."""
    model = QualityModel.untrained()
    rng = np.random.default_rng(1)
    size = 2 * HALF
    chunks, of = [], []
    for i, t in enumerate(texts):
        rows = -(-max(1, len(t)) // size)
        chunks.append(np.append(t, np.zeros(rows * size + WIDTH - 1 - len(t), np.uint8)))
        of += [(i, k * size) for k in range(rows)]
    of = np.array(of)
    weight = 1 / np.bincount(of[:, 0])[of[:, 0]] ** 0.5  # long texts don't outweigh the others
    out = np.where(np.arange(FILTERS) % 2, 0.3, -0.3).astype(np.float32)
    intercept = np.zeros(1, np.float32)
    parameters = [Adam(model.filters, 0.02), Adam(model.bias, 0.02), Adam(out, 0.02), Adam(intercept, 0.02)]
    for _ in range(-(-steps * batch // len(of))):
        order = rng.permutation(len(of))
        for i in range(0, len(order), batch):
            own = order[i : i + batch]
            data = np.stack([chunks[t][at : at + size + WIDTH - 1] for t, at in of[own]])
            responses = np.take(model.filters[0], data[:, :size], axis=0)
            for k in range(1, WIDTH):
                responses += np.take(model.filters[k], data[:, k : k + size], axis=0)
            at = responses.argmax(axis=1)
            greatest = np.maximum(np.take_along_axis(responses, at[:, None, :], axis=1)[:, 0] + model.bias, 0)
            wrong = (sigmoid(greatest @ out + intercept) - labels[of[own, 0]]) * weight[own]
            back = np.where(greatest > 0, wrong[:, None] * out, 0)
            slope = np.zeros_like(model.filters)
            for k in range(WIDTH):
                np.add.at(slope[k], (np.take_along_axis(data, at + k, axis=1), np.arange(FILTERS)), back)
            slopes = [slope + 1e-3 * model.filters, back.sum(axis=0), wrong @ greatest, wrong.sum(keepdims=True)]
            for s, g in zip(parameters, slopes):
                s.step(g.astype(np.float32))
    return model


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> QualityModel:
    """Fit a model for ``labels.quality`` on at most ``per_class`` documents of
    each class outside the held-out fold, and on their whole texts. Without
    labels of both classes every text gets the share of good labels."""
    share = share_of_ones(labels, "quality", FOLDS, HELD_OUT)
    sample = labelled_sample(docs, labels, "quality", ["text"], per_class, FOLDS, HELD_OUT)
    sample = sample.select("labelled_id", "label_value", F.coalesce("text", F.lit("")).alias("text")).toArrow().to_pandas()
    sample = sample.sort_values("labelled_id", ignore_index=True)
    y = sample["label_value"].to_numpy(dtype=np.int64)
    if len(np.unique(y)) < 2:
        return QualityModel.untrained(share)
    texts = [np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8) for t in sample["text"]]
    model = train(texts, y)
    features = np.concatenate([model.features(t, np.array([0, len(t)])) for t in texts])
    model.weights, model.intercept = fit_output(features, y, share, model.weights, model.intercept)
    return model


def quality(text: Column, model: QualityModel, spark) -> Column:
    """The probability of each text to be good; a null counts as an empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.scores(part.data, part.offsets) for part in slices(texts)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return scored.asNondeterministic()(text)  # so that Spark runs it once a row


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents whose score is GOOD or higher."""
    mark = "quality of " + " ".join(docs.columns)  # no column has this name
    scored = docs.withColumn(mark, quality(F.col("text"), model, docs.sparkSession))
    return scored.where(F.col(f"`{mark}`") >= GOOD).drop(mark)


def quality_scores(spark, tables: str) -> DataFrame:
    """Score the documents table with a model fitted to the labels outside one fold."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), fit(docs, labels), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
