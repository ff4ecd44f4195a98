"""Check that every query with a SQL definition returns the same results as that SQL."""

import pytest

from stockweave.operators import ordered
from stockweave.queries import sql
from stockweave.queries.registry import QUERIES
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("name", sql.list_defined_queries())
def test_query_matches_sql_definition(spark, data_dir, name, monkeypatch):
    # Lower the minimum slice size so the larger groups are split even in these small test tables.
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 5)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, sql.get_query_sql(name)
    )
