"""Alignment of two sequences by their longest common subsequence."""

from __future__ import annotations

import numpy as np


def in_common(a: list, b: list) -> np.ndarray:
    """Which items of ``a`` are in a longest common subsequence with ``b``."""
    found = np.zeros(len(a), dtype=bool)
    shorter = min(len(a), len(b))
    start = next((i for i in range(shorter) if a[i] != b[i]), shorter)
    end = next((i for i in range(shorter - start) if a[-1 - i] != b[-1 - i]), shorter - start)
    found[:start] = found[len(a) - end :] = True
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    in_both = set(a) & set(b)
    at_a = [i for i, item in enumerate(a) if item in in_both]
    b = [item for item in b if item in in_both]
    places: dict = {}
    for bit, i in enumerate(at_a):
        places.setdefault(a[i], []).append(bit)
    places = {item: sum(1 << bit for bit in bits) for item, bits in places.items()}
    # one number per item of b, whose zero bits mark where the length grows
    full = (1 << len(at_a)) - 1
    rows = [full]
    for item in b:
        row = rows[-1]
        meets = row & places[item]
        rows.append((row + meets | row - meets) & full)
    i, bit = len(b), len(at_a) - 1
    while i and bit >= 0:
        if rows[i] >> bit & 1:
            bit -= 1
        elif not rows[i - 1] >> bit & 1:
            i -= 1
        else:
            found[start + at_a[bit]] = True
            i, bit = i - 1, bit - 1
    return found
