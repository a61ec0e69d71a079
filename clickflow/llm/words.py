"""Words of whole texts as numpy arrays.

Arrow hands a task a column of texts as one byte buffer with offsets. The
functions here find and hash every word of that buffer with array
operations, a slice of texts at a time, so that no Python loop runs per word
and memory follows the slice, not the batch. Within a very long text the work
goes on in pieces, so that only what is kept of it grows with its length. A
word's identity is a 64-bit hash of its bytes with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; one longer text is taken alone.
SLICE_BYTES = 1 << 20

#: Bytes hashed at once.
_PIECE = SLICE_BYTES - 1

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = _lower()
AS_WRITTEN = np.arange(256, dtype=np.uint8)


def word_bytes(separators: list[tuple[int, int]]) -> np.ndarray:
    """Which byte values belong to words, given the ranges that separate them."""
    table = np.ones(256, dtype=bool)
    for first, last in separators:
        table[first : last + 1] = False
    return table


#: Words are what stands between ASCII white space.
SPACED = word_bytes([(0x09, 0x0D), (0x20, 0x20)])
#: Words are runs of letters and digits; every non-ASCII byte counts as a letter.
ALPHANUMERIC = word_bytes([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


@dataclass
class Texts:
    """Some texts as bytes, with text i at ``data[offsets[i]:offsets[i + 1]]``.
    ``first`` is the row of text 0 in the column they come from."""

    data: np.ndarray
    offsets: np.ndarray
    first: int


@dataclass
class Words:
    """The words of some texts in order: byte positions, and for each text the
    range ``bounds[i]:bounds[i + 1]`` of its words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in slices of about ``size`` bytes; a null
    counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield Texts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i)
        i = j


def find_words(texts: Texts, kind: np.ndarray) -> Words:
    """Every word of the texts; no word runs from one text into the next."""
    data = texts.data
    starts, ends = [], []
    for at in range(0, len(data), SLICE_BYTES):
        inside = kind[data[max(at - 1, 0) : at + SLICE_BYTES]]
        if not at:
            inside = np.append(False, inside)
        starts.append(np.flatnonzero(inside[1:] & ~inside[:-1]) + at)
        ends.append(np.flatnonzero(inside[:-1] & ~inside[1:]) + at)
    if len(data) and kind[data[-1]]:
        ends.append([len(data)])
    cuts = np.unique(texts.offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[kind[data[cuts - 1]] & kind[data[cuts]]]
    starts, ends = (np.concatenate([*found, cuts]).astype(np.int64) for found in (starts, ends))
    if len(cuts):
        starts, ends = np.sort(starts), np.sort(ends)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""

    def powers(base: int) -> np.ndarray:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_BASE), powers(_BASE_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class ByteSums:
    """Running sums over lower-cased bytes, from which the hash of any span of
    bytes follows in constant time. ``letters`` says what each byte counts as."""

    def __init__(self, data: np.ndarray, letters: np.ndarray = LOWER):
        n = 1 << max(20, int(len(data)).bit_length())
        powers, self._inverse = _powers(n)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((letters[data].astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self._sums[1:])

    def sums(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The sums over spans as if each stood at the start."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.sums(starts, ends))


def _hash_of_long(data: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The hash of one span of any length, from sums over its pieces."""
    total = np.zeros(1, np.uint64)
    for at in range(0, len(data), _PIECE):
        piece = data[at : at + _PIECE]
        total += ByteSums(piece, letters).sums(np.array([0]), np.array([len(piece)])) * np.uint64(pow(_BASE, at, 1 << 64))
    return mix(total)


def hash_words(texts: Texts, words: Words, letters: np.ndarray = LOWER) -> np.ndarray:
    """The hashes of the words, by pieces of the texts."""
    out = np.empty(len(words.starts), np.uint64)
    i = 0
    while i < len(out):
        start = words.starts[i]
        j = int(np.searchsorted(words.ends, start + _PIECE, side="right"))
        if j > i:
            own = slice(i, j)
            out[own] = ByteSums(texts.data[start : words.ends[j - 1]], letters).hashes(words.starts[own] - start, words.ends[own] - start)
        else:
            j = i + 1
            out[i:j] = _hash_of_long(texts.data[start : words.ends[i]], letters)
        i = j
    return out


def rolling(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """At each word position, one hash of the words at the given offsets from
    it. The last positions, whose span would leave the array, are left out."""
    n = max(0, len(hashes) - max(offsets))
    out = np.full(n, len(offsets), dtype=np.uint64)
    for place, k in enumerate(offsets):
        out += hashes[k : k + n] * np.uint64(pow(_BASE, place + 1, 1 << 64))
    return mix(out)


def rolling_in_texts(hashes: np.ndarray, words: Words, offsets: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The rolling hashes that lie within one text, and their word positions."""
    found = rolling(hashes, offsets)
    text = words.text_of_word()
    at = np.flatnonzero(text[: len(found)] == text[max(offsets) :][: len(found)])
    return found[at], at


def lists_by_text(values: pa.Array, text: np.ndarray, n: int) -> pa.Array:
    """One list for each of n texts, given which text each value belongs to."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)), values)


def hashes_of(text: str, kind: np.ndarray) -> np.ndarray:
    """The word hashes of a single text."""
    (texts,) = slices(pa.array([text]))
    return hash_words(texts, find_words(texts, kind))
