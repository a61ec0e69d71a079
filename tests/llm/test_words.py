"""Words of texts that are longer than the pieces they are worked on in."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from clickflow.llm import words


@pytest.mark.parametrize("piece", [1, 7, 64])
def test_pieces_change_nothing(monkeypatch, piece):
    texts = ["", "one Two  three\n", "x" * 200, "end", "start of\tanother", "é" * 50 + " b", " ", "last"]
    column = pa.array(texts)
    kinds = (words.SPACED, words.ALPHANUMERIC)

    def found():
        (part,) = words.slices(column, size=1 << 20)
        each = [words.find_words(part, kind) for kind in kinds]
        return [(w.starts.tolist(), w.ends.tolist(), w.bounds.tolist(), words.hash_words(part, w).tolist()) for w in each]

    whole = found()
    data = "".join(texts).encode()
    starts, ends, bounds, hashes = whole[0]
    assert [data[a:b].decode() for a, b in zip(starts, ends)] == [w for t in texts for w in t.split()]
    assert np.diff(bounds).tolist() == [len(t.split()) for t in texts] and len(set(hashes)) == len(hashes)
    monkeypatch.setattr(words, "SLICE_BYTES", piece)
    monkeypatch.setattr(words, "_PIECE", piece)
    assert found() == whole
