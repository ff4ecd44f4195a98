"""Queries over the shop's catalog and stored prices."""

from pyspark.sql import DataFrame, SparkSession

from stockweave import tables
from stockweave.analytics import catalog_audit, inventory, matching
from stockweave.feeds import FLAG_FEED, STOCK_FEED
from stockweave.plans.cleanup import MERGES, merge_duplicates
from stockweave.queries.snapshot import Snapshot


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return external ids shared by multiple products, SKUs or warehouses."""
    return catalog_audit.duplicate_ids(Snapshot(spark, data_dir).catalog())


def catalog_duplicate_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a deduplicated catalog and return the rows that were merged or relinked."""
    store = Snapshot(spark, data_dir).store(*tables.CATALOG_TABLES)
    merge_duplicates(store)
    return store.read(MERGES)


def catalog_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dangling references between products, SKUs, warehouses and stock rows."""
    return catalog_audit.broken_links(Snapshot(spark, data_dir).catalog())


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a cluster of products connected by shared external ids."""
    snapshot = Snapshot(spark, data_dir)
    return catalog_audit.identity_clusters(
        *map(snapshot.read, (tables.PRODUCTS, tables.SKUS))
    )


def sku_quantity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs whose stored total does not match their stock rows."""
    snapshot = Snapshot(spark, data_dir)
    return catalog_audit.sku_total_mismatches(
        *map(snapshot.read, (tables.SKUS, tables.STOCK_ROWS))
    )


def case_insensitive_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each flag record to its stored flag and report whether the ids are spelled differently."""
    snapshot = Snapshot(spark, data_dir)
    flags_df = snapshot.read(tables.PRODUCT_FLAGS)
    return matching.flag_id_matches(snapshot.checked(FLAG_FEED), flags_df)


def unmatched_feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock feed's product and warehouse ids that cannot be resolved in the catalog."""
    snapshot = Snapshot(spark, data_dir)
    _, validated_df = snapshot.accepted(STOCK_FEED)
    return matching.unmatched_ids(validated_df, snapshot.catalog())


def unmatched_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unresolved feed ids against product ids to find likely typos."""
    snapshot = Snapshot(spark, data_dir)
    return matching.id_suggestions(
        *map(snapshot.read, (tables.STOCK_LINES, tables.PRODUCTS))
    )


def product_offer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its flag, warehouse price range and stock on hand."""
    snapshot = Snapshot(spark, data_dir)
    return inventory.product_offers(
        snapshot.catalog(), *map(snapshot.read, tables.OWNED_TABLES)
    )


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse's inventory value at current SKU prices."""
    return inventory.valuation(Snapshot(spark, data_dir).catalog())


def warehouse_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices that are outliers relative to the same product's price in other warehouses."""
    return inventory.price_outliers(
        Snapshot(spark, data_dir).read(tables.WAREHOUSE_PRICES)
    )
