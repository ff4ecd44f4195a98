"""Validate and cast records using only column expressions, with no shuffle.

An invalid record is rejected with its first error, and the rest of the feed is still processed.
Errors that fail a whole feed (column overflows and duplicate keys) are evaluated in ``verdicts``.
"""

from collections.abc import Iterable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    format_string,
    get,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from stockweave.feeds import (
    ENTRY_FIELDS,
    ENTRY_QUANTITY,
    PRODUCT_ID,
    WAREHOUSE_ID,
    Feed,
)
from stockweave.functions import fields
from stockweave.functions.conditions import case_when, where_computed
from stockweave.functions.text import fold_id, is_missing

_ERROR_DESCRIPTIONS = {
    fields.MISSING_VALUE: "is missing",
    fields.INVALID_BOOLEAN: "is neither true nor false",
    fields.INVALID_DECIMAL: "is not a number",
    fields.INVALID_DATE: "is not an ISO date",
}


class _Check(NamedTuple):
    field: str
    code: str
    raw: Column
    fails: Column | None = None


def validate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Validate and cast raw records, returning one row per input row. Other columns pass through.

    The result contains:

    - ``failed_check``, the position of the first failed check, and that check's
      ``error_field``, ``error_code`` and ``raw_value``; all four are null for a valid record;
    - every field cast to its type; only ids are meaningful in a rejected record;
    - the normalized key for each id, and the original text in ``raw``;
    - for the nested feed, the raw ``entries`` before the first error, for :func:`explode_staged_entries`.
    """
    for projection in _build_validation_projections(feed):
        records = records.withColumns(projection)
    return records.drop("stocks", "good_entries", "bad_quantity")


def validate_fields(
    records: DataFrame, selected_fields: Sequence[fields.Field]
) -> DataFrame:
    """Validate and cast the given fields independently, adding a ``<name>_error`` column for each.

    Invalid values become null. Ids are left unchanged, as they are in a rejected record.
    """
    errors = {
        f"{field.name}_error": field.error(col(field.name)) for field in selected_fields
    }
    return records.withColumns(errors).withColumns(
        {
            field.name: when(isnull(error_column), field.value(col(field.name)))
            for field, error_column in zip(selected_fields, errors)
            if not isinstance(field, fields.ExternalId)
        }
    )


def is_valid() -> Column:
    """Return whether a validated record passed all checks."""
    return col("failed_check").isNull()


def is_complete_entry(entry: Column) -> Column:
    """Return whether a raw entry has a warehouse and a quantity. Others are skipped without validation."""
    return ~is_missing(entry.stock_id_1c) & ~is_missing(entry.quantity)


def get_staged_rows(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return where_computed(validated, is_valid())


def explode_staged_entries(validated: DataFrame) -> DataFrame:
    """Return one typed row per staged entry of the nested feed, with its record's product and position."""
    entries = explode_records_and_entries(validated).filter(col("entry_no") > 0)
    return entries.drop("price", "total_quantity", "raw")


def explode_records_and_entries(validated: DataFrame) -> DataFrame:
    """Explode each nested record into a parent row (``entry_no`` 0) and one row per staged entry.

    Entries are cast after exploding because higher-order array functions do not support codegen.
    """
    entry = col("entry")
    padded_entries = concat(array(lit(None)), "entries")
    # Use posexplode_outer because posexplode makes Spark evaluate the array twice.
    return (
        validated.select(
            "*", posexplode_outer(padded_entries).alias("entry_no", "entry")
        )
        .filter((col("entry_no") == 0) | is_complete_entry(entry))
        .withColumns(
            {
                WAREHOUSE_ID.name: entry.stock_id_1c,
                WAREHOUSE_ID.key: fold_id(entry.stock_id_1c),
                ENTRY_QUANTITY.name: ENTRY_QUANTITY.value(entry.quantity),
            }
        )
        .drop("entries")
    )


def rejects(validated: DataFrame) -> DataFrame:
    """Return rejected records with a message describing their first error. Requires ``record_no``."""
    code = col("error_code")
    raw_value = col("raw_value")
    description = case_when(
        (text, code == c) for c, text in _ERROR_DESCRIPTIONS.items()
    )
    message = format_string(
        "Record %d: '%s' %s", "record_no", "error_field", description
    )
    value_suffix = when(raw_value != "", format_string("got '%s'", raw_value))
    return validated.filter(~is_valid()).withColumn(
        "message", concat_ws(", ", message, value_suffix)
    )


def mask_rejected_values(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return all validated records, with the value columns of rejected records set to null."""
    return validated.withColumns(
        {name: when(is_valid(), col(name)) for name in feed.values}
    )


def first_overflow_error(selected_fields: Iterable[fields.Field]) -> Column:
    """Return the first overflow error among the given typed fields of a staged row or entry, or null."""
    return coalesce(*(field.misfit(col(field.name)) for field in selected_fields))


def find_overflows(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per staged id that is too long and per staged number that overflows.

    Adds ``entry_no`` (0 for record-level fields), ``field_name``, ``problem`` and ``raw_value``.
    """
    entry_no = col("entry_no") if feed.nested else lit(0)

    def build_finding(
        field: fields.Field, is_staged: Column, raw_column: str
    ) -> Column:
        return struct(
            entry_no.alias("entry_no"),
            lit(field.name).alias("field_name"),
            when(is_staged, field.misfit(col(field.name))).alias("problem"),
            col(raw_column)[field.name].alias("raw_value"),
        )

    is_staged_by_field, findings = dict.fromkeys(feed.fields, is_valid()), []
    if feed.nested:
        has_staged_entries = exists("entries", is_complete_entry)
        validated = explode_records_and_entries(
            validated.withColumn("stages_entries", has_staged_entries)
        )
        is_staged_by_field[PRODUCT_ID] |= col("stages_entries")
        findings = [
            build_finding(field, entry_no > 0, "entry") for field in ENTRY_FIELDS
        ]
    findings += [
        build_finding(field, (entry_no == 0) & is_staged_by_field[field], "raw")
        for field in feed.fields
    ]
    has_overflow = coalesce(*(finding.problem for finding in findings)).isNotNull()
    return (
        validated.withColumn("finding", explode(when(has_overflow, array(*findings))))
        .filter(col("finding.problem").isNotNull())
        .drop("entry_no", "raw_value")
        .select("*", "finding.*")
    )


@cache
def _build_validation_projections(feed: Feed) -> list[dict[str, Column]]:
    """Build the ordered projections for :func:`validate_records`. Cached because they are slow to build."""
    raw = col("raw")
    checks = [
        _Check(field.name, code, raw[field.name], failure_condition)
        for field in feed.fields
        for code, failure_condition in field.faults(raw[field.name]).items()
    ]
    # Emit only the failed check's number, which keeps the generated code small enough to compile.
    failed_check = case_when(
        (number, check.fails) for number, check in enumerate(checks, 1)
    )
    projections = [
        {"raw": struct(*feed.raw_columns)},
        {field.name: field.value(raw[field.name]) for field in feed.fields}
        | {field.key: fold_id(raw[field.name]) for field in feed.ids}
        | {"failed_check": failed_check},
    ]
    if feed.nested:
        checks.append(
            _Check(ENTRY_QUANTITY.name, fields.INVALID_DECIMAL, col("bad_quantity"))
        )
        projections += _build_entry_projections(check_number=len(checks))

    def lookup_by_failed_check(values: Iterable) -> Column:
        value = get(array(*map(lit, values)), col("failed_check") - 1)
        return when(~is_valid(), value)

    error_columns = {
        "error_field": lookup_by_failed_check(check.field for check in checks),
        "error_code": lookup_by_failed_check(check.code for check in checks),
        "raw_value": lookup_by_failed_check(check.raw for check in checks),
    }
    return [*projections, error_columns]


def _build_entry_projections(check_number: int) -> list[dict[str, Column]]:
    """Build projections that stage entries up to the first ``bad_quantity``, which rejects the record.

    Entries before the invalid one remain staged. Incomplete entries are skipped without validation.
    """

    def has_invalid_quantity(entry: Column) -> Column:
        return ENTRY_QUANTITY.error(entry.quantity).isNotNull() & is_complete_entry(
            entry
        )

    stocks = coalesce("stocks", array())
    valid_prefix_len = col("good_entries")
    first_invalid_pos = array_position(
        array_append(transform(stocks, has_invalid_quantity), True), True
    )
    return [
        {"good_entries": first_invalid_pos.cast("int") - 1},
        {
            "entries": F.slice(
                stocks, 1, when(is_valid(), valid_prefix_len).otherwise(0)
            ),
            "bad_quantity": get(stocks, valid_prefix_len).quantity,
            "failed_check": coalesce(
                "failed_check", when(valid_prefix_len < size(stocks), check_number)
            ),
        },
    ]
