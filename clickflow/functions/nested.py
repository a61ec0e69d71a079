"""Nested struct and positional array access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nested_field(*parts: str) -> Column:
    """Reach into nested structs one field at a time.

    Unlike a dotted path, field names may contain spaces or dots
    (``nested_field("integrations", "Actions Amplitude", "session_id")``).
    A null parent gives a null leaf.
    """
    c = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        c = c.getField(p)
    return c


def unpack_array(arr: Column | str, names: list[str]) -> list[Column]:
    """Split a positional array into named columns; missing slots are null."""
    arr = as_column(arr)
    return [F.get(arr, i).alias(n) for i, n in enumerate(names)]
