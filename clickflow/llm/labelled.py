"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; null
    for a null id."""
    return (F.crc32(id.cast("string")) % folds).cast("int")


def labelled_ids(labels: DataFrame, label: str, folds: int, held_out: int, id_col: str = "doc_id") -> DataFrame:
    """``labelled_id`` and ``label_value`` of all documents outside the held-out
    fold. Ids with a null label or with both labels are left out."""
    ids = labels.where(fold(F.col(id_col), folds) != held_out).groupBy(F.col(id_col).alias("labelled_id"))
    return ids.agg(F.min(label).alias("label_value"), F.max(label).alias("other")).where("label_value = other").drop("other")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, columns: list[str], per_class: int, folds: int, held_out: int, id_col: str = "doc_id") -> DataFrame:
    """``labelled_id``, ``label_value`` and the given ``columns`` of at most
    ``per_class`` documents of each class, chosen by a hash of their ids from
    the ``labelled_ids``."""
    ids = labelled_ids(labels, label, folds, held_out, id_col)
    by_hash = F.xxhash64("labelled_id")
    ids = ids.where("label_value = 0").orderBy(by_hash).limit(per_class).union(ids.where("label_value = 1").orderBy(by_hash).limit(per_class))
    # at most 2 * per_class ids
    docs = docs.select(F.col(id_col).alias("labelled_id"), *columns)
    return docs.join(F.broadcast(ids), "labelled_id").dropDuplicates(["labelled_id"])


def share_of_ones(labels: DataFrame, label: str, folds: int, held_out: int, id_col: str = "doc_id") -> float:
    """The share of class 1 among all labels outside the held-out fold; half
    if there are none."""
    share = labels.where(fold(F.col(id_col), folds) != held_out).agg(F.avg(F.col(label).cast("double"))).first()[0]
    return 0.5 if share is None else share


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.asarray(x, dtype=np.float64), -30, 30)))


def fit_output(features: np.ndarray, labels: np.ndarray, share: float, weights: np.ndarray, intercept: float, ridge: float = 0.1) -> tuple[np.ndarray, float]:
    """Fit a logistic output layer by Newton's method, with each class weighted
    so that ``share`` of all is class 1. Kept as it was if a class is missing."""
    if len(np.unique(labels)) < 2:
        return weights, intercept
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    each = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = sigmoid(x @ w)
        slope = x.T @ (each * (p - labels)) + penalty * w
        curve = (x.T * (each * p * (1 - p) + 1e-9)) @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1].astype(np.float32), float(w[-1])
