"""Evaluate whether each delivery of a feed can be applied, before any table is modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nullif, struct, when

from stockweave.feeds import ENTRY_FIELDS, PRODUCT_ID, Feed
from stockweave.operators.validation import (
    validate_records,
    first_overflow_error,
    is_valid,
    explode_records_and_entries,
)
from stockweave.sources.scratch import materialize
from stockweave.sources.xml_scan import is_flag_enabled

# Verdicts, in order of precedence.
MALFORMED = "malformed"
EMPTY = "empty"
COLUMN_OVERFLOW = "misfit"
DUPLICATE_KEY = "duplicate_key"
ACCEPTED = "accepted"

# Report statuses.
SUCCESS = "success"
WITH_ERRORS = "completed_with_errors"
FAILED = "failed"

_ITEM_KEY = ["delivery_id", "is_entry", "product_key", "warehouse_key"]


def evaluate_deliveries(validated: DataFrame, feed: Feed) -> DataFrame:
    """Aggregate validated records into one row per delivery, with counts, ``verdict`` and ``status``.

    A delivery with no valid records is ``empty`` and changes nothing, regardless of its flag,
    so that a broken export is not mistaken for a shop with no products.
    """
    is_entry = col("is_entry")
    key_stats = (
        _flatten_items(validated, feed)
        .groupBy(_ITEM_KEY)
        .agg(count("*").alias("copies"), F.max("misfit").alias("misfit"))
    )
    is_staged = col("product_key").isNotNull()

    def count_items(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    verdict = (
        when(count_items(is_staged & ~is_entry) == 0, EMPTY)
        .when(F.max(is_staged & col("misfit")), COLUMN_OVERFLOW)
        .when(F.max(is_staged & (col("copies") > 1)), DUPLICATE_KEY)
        .otherwise(ACCEPTED)
    )
    outcomes = key_stats.groupBy("delivery_id").agg(
        count_items(~is_entry).alias("records_read"),
        count_items(is_staged & ~is_entry).alias("products_parsed"),
        count_items(~is_staged).alias("rejected"),
        count_items(is_entry).alias("entries_staged"),
        verdict.alias("verdict"),
    )
    return outcomes.withColumn("status", _status_column())


def evaluate_feeds(documents: DataFrame, validated: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per XML delivery, combining :func:`evaluate_deliveries` with file metadata.

    Each row in ``documents`` has one ``header``. Header values come from the first well-formed file that
    has them. One malformed file makes the whole feed ``malformed``, as the rest hold only partial data.
    """

    def first_non_null(
        value_expr: str, order_by: str, condition: str = "true"
    ) -> Column:
        return expr(
            f"min_by({value_expr}, {order_by}) FILTER (WHERE ({value_expr}) IS NOT NULL AND {condition})"
        )

    header_fields = "problem", feed.flag, "info_update_date"
    files = documents.groupBy("delivery_id", "file_id", "location").agg(
        *(
            first_non_null(f"header.{name}", "coalesce(part.number, 0)").alias(name)
            for name in header_fields
        ),
        F.max("modified_at").alias("modified_at"),
    )
    file_order = "(file_id, location)"
    is_well_formed = "problem IS NULL"
    feed_metadata = files.groupBy("delivery_id").agg(
        lit(feed.file_name).alias("file_name"),
        first_non_null(
            "'file ' || coalesce(location, string(file_id)) || ': ' || problem",
            file_order,
        ).alias("problem"),
        is_flag_enabled(first_non_null(feed.flag, file_order, is_well_formed)).alias(
            "complete"
        ),
        nullif(
            first_non_null("info_update_date", file_order, is_well_formed), lit("")
        ).alias("info_update_date"),
        F.max("modified_at").alias("modified_at"),
    )
    is_malformed = col("problem").isNotNull()
    delivery_stats = evaluate_deliveries(validated, feed).drop(
        "records_read", "entries_staged"
    )
    # Both sides are already partitioned by delivery, so a sort-merge join needs no extra stage.
    outcomes = feed_metadata.join(
        delivery_stats.hint("merge"), "delivery_id", "left"
    ).fillna({"verdict": EMPTY, "products_parsed": 0, "rejected": 0})
    return outcomes.withColumns(
        {
            "verdict": when(is_malformed, MALFORMED).otherwise(col("verdict")),
            "products_parsed": when(is_malformed, 0).otherwise(col("products_parsed")),
            "rejected": when(~is_malformed, col("rejected")),
        }
    ).withColumn("status", _status_column())


def find_duplicate_keys(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return keys staged more than once in a delivery, as records or as entries (``is_entry``)."""
    return (
        _flatten_items(validated, feed, "line_id")
        .filter(col("product_key").isNotNull())
        .groupBy(_ITEM_KEY)
        .agg(
            count("*").alias("occurrences"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .filter(col("occurrences") > 1)
    )


def find_fatal_keys(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return staged XML record keys that fail their feed, each with its ``fault`` and first position."""
    has_overflow = col("misfit")
    occurrences = col("occurrences")
    # Report each key's first overflowing record, or its first record if none overflows.
    first_position = F.min(struct(~has_overflow, "file_id", "record_no"))
    return (
        _flatten_items(validated, feed, "file_id", "record_no")
        .filter(col("product_key").isNotNull())
        .groupBy(_ITEM_KEY)
        .agg(
            count("*").alias("occurrences"),
            F.max(has_overflow).alias("misfit"),
            first_position.alias("place"),
        )
        .filter(has_overflow | (occurrences > 1))
        .select(
            "delivery_id",
            when(has_overflow, COLUMN_OVERFLOW).otherwise(DUPLICATE_KEY).alias("fault"),
            "place.file_id",
            "place.record_no",
            "product_key",
            "warehouse_key",
            occurrences,
        )
    )


def get_accepted_deliveries(
    lines: DataFrame, feed: Feed, scratch_dir: str | None = None
) -> tuple[list[int], DataFrame]:
    """Return the sorted ids and validated records of the accepted deliveries.

    Revalidating a flat record costs about as much as writing it and reading it back. Nested
    records cost several times more to revalidate, so they are materialized under ``scratch_dir``.
    """
    validated = validate_records(lines, feed).drop("raw")
    if feed.nested:
        validated = materialize(validated, scratch_dir)
    accepted = evaluate_deliveries(validated, feed).filter(col("verdict") == ACCEPTED)
    accepted_ids = sorted(
        row.delivery_id for row in accepted.select("delivery_id").collect()
    )
    return accepted_ids, validated.filter(col("delivery_id").isin(accepted_ids))


def _flatten_items(
    validated: DataFrame, feed: Feed, *passthrough_columns: str
) -> DataFrame:
    """Flatten records and staged entries into one schema, so both can be evaluated in a single pass.

    Rejected records have null keys, so partial aggregation reduces them to one row per task
    before the shuffle.
    """
    warehouse_key = col("warehouse_key") if "warehouse_key" in feed.keys else lit("")
    is_entry = lit(False)
    overflow_error = first_overflow_error(feed.fields)
    if feed.nested:
        validated = explode_records_and_entries(validated)
        is_entry = col("entry_no") > 0
        warehouse_key = when(is_entry, col("warehouse_key")).otherwise("")
        overflow_error = when(
            is_entry, first_overflow_error([PRODUCT_ID, *ENTRY_FIELDS])
        ).otherwise(overflow_error)
    is_staged = is_entry | is_valid()
    return validated.select(
        "delivery_id",
        *passthrough_columns,
        is_entry.alias("is_entry"),
        when(is_staged, col("product_key")).alias("product_key"),
        when(is_staged, warehouse_key).alias("warehouse_key"),
        overflow_error.isNotNull().alias("misfit"),
    )


def _status_column() -> Column:
    return (
        when(col("verdict").isin(MALFORMED, COLUMN_OVERFLOW, DUPLICATE_KEY), FAILED)
        .when(col("rejected") > 0, WITH_ERRORS)
        .otherwise(SUCCESS)
    )
