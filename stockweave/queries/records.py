"""Queries over unpacked feed records that do not depend on the shop's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stockweave.analytics import feed_history, feed_quality, repair
from stockweave.feeds import FEEDS, FLAG_FEED, STOCK_FEED, WAREHOUSE_FEED, Feed
from stockweave.operators import validation, verdicts
from stockweave.plans.quarantine import QUARANTINE, number_records, quarantine_lines
from stockweave.plans.staging_load import STAGING, load_staging
from stockweave.queries.snapshot import Snapshot, union_feeds
from stockweave.sources.database import embedded_database
from stockweave.tables import WAREHOUSE_LINES


def product_flags_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each flag record, returning its typed values or its first error."""
    return _parse_snapshot_records(Snapshot(spark, data_dir), FLAG_FEED)


def warehouses_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each warehouse record, returning its typed values or its first error."""
    return _parse_snapshot_records(Snapshot(spark, data_dir), WAREHOUSE_FEED)


def stock_products_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stock record, returning its typed product-level values or its first error."""
    return _parse_snapshot_records(Snapshot(spark, data_dir), STOCK_FEED)


def stock_items_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the staged stock entries into one typed row per product and warehouse."""
    entries_df = validation.explode_staged_entries(
        Snapshot(spark, data_dir).checked(STOCK_FEED)
    )
    return entries_df.select(
        "line_id", "entry_no", "delivery_id", "product_id_1c", "stock_id_1c", "quantity"
    )


def record_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record number that identifies each warehouse record in error reports."""
    lines_df = Snapshot(spark, data_dir).read(WAREHOUSE_LINES)
    return number_records(lines_df.select("line_id", "delivery_id"))


def row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected records from all feeds, with record number, field, reason and invalid value."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.store()
    quarantine_lines(store, {feed: snapshot.read(feed.lines) for feed in FEEDS})
    return store.read(QUARANTINE)


def schema_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids and numbers that overflow their target columns, failing the entire delivery."""

    def find_feed_overflows(feed: Feed) -> DataFrame:
        overflows_df = validation.find_overflows(
            Snapshot(spark, data_dir).checked(feed), feed
        )
        columns = (
            "line_id",
            "entry_no",
            "field_name",
            "delivery_id",
            "problem",
            "raw_value",
        )
        return overflows_df.select(lit(feed.name).alias("feed"), *columns)

    return union_feeds(find_feed_overflows)


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that are duplicated within a delivery, causing it to fail."""

    def find_feed_duplicates(feed: Feed) -> DataFrame:
        nested_set = when(col("is_entry"), "stock_entries").otherwise("stock_products")
        staged_set = nested_set if feed.nested else lit(feed.name)
        duplicates_df = verdicts.find_duplicate_keys(
            Snapshot(spark, data_dir).checked(feed), feed
        )
        return duplicates_df.select(staged_set.alias("staged_set"), "*").drop(
            "is_entry"
        )

    return union_feeds(find_feed_duplicates)


def feed_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivery would be applied and how many records would be rejected."""

    def evaluate_feed(feed: Feed) -> DataFrame:
        verdicts_df = verdicts.evaluate_deliveries(
            Snapshot(spark, data_dir).checked(feed), feed
        )
        return verdicts_df.select(lit(feed.name).alias("feed"), "*")

    return union_feeds(evaluate_feed)


def rejected_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all errors for each rejected record, with a corrected value where one can be inferred."""
    snapshot = Snapshot(spark, data_dir)
    errors_df = union_feeds(
        lambda feed: repair.record_faults(snapshot.read(feed.lines), feed)
    )
    return repair.propose_repairs(errors_df)


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each warehouse feed field independently."""
    return feed_quality.field_profile(
        Snapshot(spark, data_dir).lines(WAREHOUSE_FEED), WAREHOUSE_FEED
    )


def feed_key_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and key counts per warehouse delivery to detect incomplete exports."""
    return feed_quality.key_counts(Snapshot(spark, data_dir).read(WAREHOUSE_LINES))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per delivery and warehouse."""
    return feed_quality.price_quantiles(Snapshot(spark, data_dir).lines(WAREHOUSE_FEED))


def total_quantity_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted stock records whose total differs from the sum of their warehouse quantities."""
    _, validated_df = Snapshot(spark, data_dir).accepted(STOCK_FEED)
    return feed_quality.total_mismatches(validated_df)


def warehouse_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each warehouse price across the accepted deliveries."""
    return feed_history.price_history(
        *Snapshot(spark, data_dir).accepted(WAREHOUSE_FEED)
    )


def stock_feed_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantities added, changed or removed by each accepted stock export."""
    return feed_history.stock_delta(*Snapshot(spark, data_dir).accepted(STOCK_FEED))


def database_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted warehouse rows into an embedded database and read them back."""
    database = embedded_database(spark)
    load_staging(Snapshot(spark, data_dir).lines(WAREHOUSE_FEED), database)
    return STAGING.conform(database.read(spark, STAGING.name, key="product_id_1c"))


def _parse_snapshot_records(snapshot: Snapshot, feed: Feed) -> DataFrame:
    field_names = [field.name for field in feed.fields]
    if feed.target:
        field_names.sort(key=feed.target.columns.index)
    parsed_df = validation.mask_rejected_values(snapshot.checked(feed), feed)
    return parsed_df.select(
        "line_id", "delivery_id", *field_names, "error_field", "error_code"
    )
