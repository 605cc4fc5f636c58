"""Check that every query with a SQL definition matches it on sample, edge-case and empty feeds."""

from __future__ import annotations

import pytest

from tests.support import assert_same_table
from waybill.catalog import discover_queries, load_sql_definition

QUERIES = [
    name for name, query in discover_queries().items() if load_sql_definition(query)
]
CASES = [(data, name) for data in ("sample", "odd", "empty") for name in QUERIES]


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_its_sql(both_results, data, name):
    assert_same_table(*both_results.result())
