"""Each query with a DuckDB statement of its result gives the same rows,
on the regular tables and on the small tables with odd rows."""

from __future__ import annotations

import pytest

from clickflow import catalog
from clickflow.plans.sql import oracle_queries
from tests.compare import assert_same_rows, duckdb_rows

STATEMENTS = oracle_queries()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_query_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(catalog, name)(spark, folder)
    expected, cols = duckdb_rows(folder, STATEMENTS[name])
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
