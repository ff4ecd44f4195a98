"""Check that every registered query returns its expected schema, even on empty tables."""

import pytest

from stockweave.queries.registry import QUERIES
from tests.helpers import assert_rows, run_query
from tests.tangled import write_snapshot


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("nothing")
    write_snapshot(folder, None)
    return str(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_result_schema_on_empty_tables(spark, empty_dir, name):
    run_query(QUERIES[name], spark, empty_dir)


def test_assert_rows_fails_on_missing_column(spark):
    with pytest.raises(AssertionError):
        assert_rows(spark.range(1), [{"id": 0, "name": "a"}])
