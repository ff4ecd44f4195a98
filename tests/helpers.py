"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from functools import cache

import duckdb
import pyarrow.parquet as pq

from stockweave import tables
from stockweave.session import create_literal_df
from tests.result_schemas import RESULT_SCHEMAS

SNAPSHOT_TABLES = (
    *tables.SHOP_TABLES,
    tables.FEED_FILES,
    tables.FLAG_LINES,
    tables.WAREHOUSE_LINES,
    tables.STOCK_LINES,
    tables.REPORT_ARCHIVE,
)


def make_df(spark, table, *rows):
    """Create a DataFrame for ``table`` from dicts or tuples of leading columns; omitted columns are null."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return create_literal_df(spark, row_dicts, table.schema)


def publish(store, table, *rows):
    store.publish(
        replace={
            table.name: store.write(
                table, make_df(store.spark, table, *rows).coalesce(1)
            )
        }
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, optionally selecting only ``columns``."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    tuples = (tuple(row.values()) for row in rows)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def load(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    return _connect_database(data_dir).sql(sql).to_arrow_table()


def run_query(query, spark, data_dir):
    """Run a predefined query and assert that its result has the expected schema."""
    result_df = query(spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_SCHEMAS[query.__name__]
    return result_df


def assert_query(query, spark, data_dir, expected):
    """Assert that a predefined query returns its schema and the ``expected`` dicts, ignoring extra keys."""
    result_df = run_query(query, spark, data_dir)
    assert_rows(result_df, expected, result_df.columns)


def assert_rows(actual_df, expected, columns=None):
    """Assert that ``actual_df`` matches the ``expected`` dicts in any order, including duplicates.

    If ``columns`` is given, ``actual_df`` must have exactly those columns and other keys are ignored.
    """
    expected = list(expected)
    for expected_columns in [columns] if columns else expected:
        assert set(actual_df.columns) == set(expected_columns)

    def to_multiset(rows):
        return Counter(
            tuple(_to_comparable(row[name]) for name in actual_df.columns)
            for row in rows
        )

    actual_counts = to_multiset(collect_dicts(actual_df))
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"{actual_df.columns}\nsurplus {unexpected[:4]}\nlacking {missing[:4]}"


def assert_matches_sql(actual_df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert actual_df.columns == expected.column_names
    assert_rows(actual_df, expected.to_pylist())


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{round(value, 10):.8g}")
    return repr(value) if isinstance(value, (list, dict)) else value


@cache
def _connect_database(data_dir):
    connection = duckdb.connect()
    for table in SNAPSHOT_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection
