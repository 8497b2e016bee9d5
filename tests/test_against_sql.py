"""Check that every query with a reference SQL implementation returns the same result."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from inktrail.queries.catalog import discover_queries
from tests.support.compare import assert_matches_sql


def _iter_reference_queries():
    for name, query in discover_queries().items():
        module = f"{query.__module__}_sql"
        if find_spec(module) and (
            sql := getattr(import_module(module), name.upper(), None)
        ):
            yield pytest.param(sql, id=name, marks=pytest.mark.query(name))


@pytest.mark.parametrize("sql", list(_iter_reference_queries()))
def test_query_matches_reference_sql(result, folder, sql):
    assert_matches_sql(result, folder, sql)
