"""Every query that has a DuckDB statement returns exactly the rows DuckDB
computes from the same raw tables, on the small sample and on the table copy
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.helpers import duckdb_rows, rows
from tillwise.plans import catalog
from tillwise.plans.duckdb_sql import duckdb_queries

QUERIES = sorted(duckdb_queries())


@pytest.mark.parametrize("name", QUERIES)
def test_matches_duckdb_on_sample(spark, data_dir, name):
    sf = str(data_dir / "sf0.001")
    got = rows(getattr(catalog, name)(spark, sf).collect())
    assert got == duckdb_rows(sf, duckdb_queries()[name])


@pytest.mark.parametrize("name", QUERIES)
def test_matches_duckdb_on_odd_rows(spark, data_dir, name):
    sf = str(data_dir / "odd")
    got = rows(getattr(catalog, name)(spark, sf).collect())
    assert got == duckdb_rows(sf, duckdb_queries()[name])
