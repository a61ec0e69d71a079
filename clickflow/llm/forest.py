"""Groups of linked items inside one task."""

from __future__ import annotations

import numpy as np


class Forest:
    """Items 0..n-1, joined into groups by links. Links are absorbed as they
    are found, so a task holds and returns at most one link per item however
    many it has found."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """One link from every item but the first of each group."""
        items = np.flatnonzero(self.root != np.arange(len(self.root)))
        return items, self.root[items]


def all_pairs(a_count: np.ndarray, b_count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each i, every combination of a_count[i] times b_count[i] positions:
    i itself, the first and the second position."""
    n = a_count * b_count
    i = np.repeat(np.arange(len(n)), n)
    k = np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
    return i, k // b_count[i], k % b_count[i]
