"""Validation queries by field type, returning each field's typed value and error code per record."""

from pyspark.sql import DataFrame, SparkSession

from stockweave.feeds import STOCK_FEED, WAREHOUSE_FEED, Feed
from stockweave.functions.fields import Boolean, ExternalId, Field, Number, OptionalDate
from stockweave.operators.validation import validate_fields
from stockweave.queries.snapshot import Snapshot


def required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each warehouse record has both ids. A single space counts as present."""
    return _validate_snapshot_fields(
        Snapshot(spark, data_dir), WAREHOUSE_FEED, ExternalId
    )


def validate_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each warehouse record's two booleans. Only ``true`` and ``false`` are accepted."""
    return _validate_snapshot_fields(Snapshot(spark, data_dir), WAREHOUSE_FEED, Boolean)


def validate_iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each warehouse record's three optional dates, ignoring any UTC offset."""
    return _validate_snapshot_fields(
        Snapshot(spark, data_dir), WAREHOUSE_FEED, OptionalDate
    )


def validate_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each warehouse record's required price. An overflow yields null without an error."""
    return _validate_snapshot_fields(Snapshot(spark, data_dir), WAREHOUSE_FEED, Number)


def default_zero_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stock record's price and total, defaulting missing values to 0."""
    return _validate_snapshot_fields(Snapshot(spark, data_dir), STOCK_FEED, Number)


def _validate_snapshot_fields(
    snapshot: Snapshot, feed: Feed, kind: type[Field]
) -> DataFrame:
    selected_fields = [field for field in feed.fields if isinstance(field, kind)]
    lines_df = snapshot.read(feed.lines).select(
        "line_id", "delivery_id", *(f.name for f in selected_fields)
    )
    return validate_fields(lines_df, selected_fields)
