"""DuckDB statements of what some queries return, one ``<query>.sql`` file
each, over views named after the stored tables. Tests compare the Spark
queries with them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Every statement, keyed by query name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
