"""A filter of fixed size that tells which hashes of a text are worth a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has 2**LOG_BITS bits: 16 MB, however many hashes it holds.
LOG_BITS = 27


class BitFilter:
    """Says of a 64-bit hash that it was surely not, or perhaps, among those
    the filter was built from. With very many hashes it lets more through,
    which costs time in the join behind it but never a match."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, hashes: DataFrame) -> BitFilter:
        """Build from the one column of ``hashes`` (signed 64-bit). Spark sets
        the bits; the driver gets 2**LOG_BITS / 64 numbers at most."""
        slots = [F.shiftrightunsigned("hash", 64 - LOG_BITS), F.col("hash").bitwiseAND((1 << LOG_BITS) - 1)]
        slots = hashes.toDF("hash").select(F.explode(F.array(*slots)).alias("slot"))
        bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
        found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow().to_pandas()
        words = np.zeros(1 << (LOG_BITS - 6), dtype=np.uint64)
        words[found["at"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64).view(np.uint64)
        return cls(words)

    def _has(self, slots: np.ndarray) -> np.ndarray:
        return (self.words[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) != 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that may be in the filter."""
        at = np.flatnonzero(self._has(hashes >> np.uint64(64 - LOG_BITS)))
        return at[self._has(hashes[at] & np.uint64((1 << LOG_BITS) - 1))]
