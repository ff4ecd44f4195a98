"""Helpers for conditional expressions and filters."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def is_distinct_from(old: Column, new: Column) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~old.eqNullSafe(new)


def case_when(cases: Iterable[tuple[object, Column]]) -> Column:
    """Return the value of the first matching (value, condition) pair, or null if none matches."""
    (value, condition), *remaining_cases = cases
    case_expr = when(condition, value)
    for value, condition in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def prevent_inlining(expr: Column) -> Column:
    """Wrap a ``withColumn`` expression so that Spark won't inline it into dependent columns.

    When each column in a chain references the previous one several times, inlining makes planning
    time exponential. A single-row generator acts as an optimization barrier.
    """
    return explode(array(expr))


def where_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for expensive columns that can't benefit from data skipping.

    Spark would push down an ordinary filter and inline the column expressions, evaluating them
    twice. A generator that emits zero or one row is not pushed down.
    """
    return rows.withColumn("_kept", explode(when(condition, array(lit(0))))).drop(
        "_kept"
    )
