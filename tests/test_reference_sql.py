"""Each deterministic query equals its reference SQL run by DuckDB, on the
sf0.01 tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from roadpulse.operators.reference_sql import REFERENCE_SQL
from roadpulse.plans import jobs
from tests.sql_compare import assert_same, duck_connection

TABLE_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks(data_root):
    return {name: duck_connection(os.path.join(data_root, name)) for name in TABLE_SETS}


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, ducks, table_set, name):
    folder = os.path.join(data_root, table_set)
    result = getattr(jobs, name)(spark, folder)
    expected = ducks[table_set].sql(REFERENCE_SQL[name]).df()
    assert_same(result.toPandas(), expected)
