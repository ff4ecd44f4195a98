"""Queries for the row-level changes made by each sync step of each accepted delivery.

Deliveries are applied in order as full exports, with the delete and Reset flags set. Nothing is
written. Each row contains the ``delivery_id``, the table's key, and ``old_`` and ``new_`` values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from stockweave.feeds import FLAG_FEED, WAREHOUSE_FEED, Feed
from stockweave.operators import catalog_sync as catalog
from stockweave.operators.backlog import Replay
from stockweave.operators.keyed_sync import DELETE, INSERT, UPDATE
from stockweave.queries.snapshot import Snapshot


def flags_update_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored flags whose value a delivery changes."""
    return _get_table_step_changes(Snapshot(spark, data_dir), FLAG_FEED, UPDATE)


def flags_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags inserted by each delivery."""
    return _get_table_step_changes(Snapshot(spark, data_dir), FLAG_FEED, INSERT)


def flags_delete_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags deleted because their record is missing from a delivery or was rejected."""
    return _get_table_step_changes(Snapshot(spark, data_dir), FLAG_FEED, DELETE)


def warehouses_update_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse price rows in which a delivery changes at least one value."""
    return _get_table_step_changes(Snapshot(spark, data_dir), WAREHOUSE_FEED, UPDATE)


def warehouses_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product-warehouse pairs inserted by each delivery."""
    return _get_table_step_changes(Snapshot(spark, data_dir), WAREHOUSE_FEED, INSERT)


def warehouses_delete_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse prices deleted because they are missing from a delivery's staged rows."""
    return _get_table_step_changes(Snapshot(spark, data_dir), WAREHOUSE_FEED, DELETE)


def product_price_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose prices or quantity a delivery changes."""
    return _get_product_step_changes(Snapshot(spark, data_dir), catalog.PRODUCT_UPDATE)


def product_reset_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products reset to zero because they are missing from a delivery."""
    return _get_product_step_changes(Snapshot(spark, data_dir), catalog.PRODUCT_RESET)


def sku_price_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs whose prices, quantity or availability a delivery changes."""
    return _get_sku_step_changes(Snapshot(spark, data_dir), catalog.SKU_UPDATE)


def sku_reset_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs reset to zero because their parent product is missing from a delivery."""
    return _get_sku_step_changes(Snapshot(spark, data_dir), catalog.SKU_RESET)


def stock_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock rows that a delivery inserts or updates with a new quantity."""
    return _get_stock_step_changes(
        Snapshot(spark, data_dir), catalog.STOCK_INSERT, catalog.STOCK_UPDATE
    )


def stock_scoped_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock rows pruned when a listed product omits a warehouse. Reports don't count these."""
    return _get_stock_step_changes(Snapshot(spark, data_dir), catalog.STOCK_PRUNE)


def stock_delete_missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock rows deleted because their product is missing from a delivery."""
    return _get_stock_step_changes(Snapshot(spark, data_dir), catalog.STOCK_RESET)


def _get_table_step_changes(snapshot: Snapshot, feed: Feed, *steps: str) -> DataFrame:
    key = [external_id.name for external_id in feed.ids]
    return _get_step_changes(snapshot.table_sync(feed, complete=True), key, steps)


def _get_product_step_changes(snapshot: Snapshot, *steps: str) -> DataFrame:
    return _get_step_changes(
        snapshot.catalog_sync(catalog.sync_products), ["product_id"], steps
    )


def _get_sku_step_changes(snapshot: Snapshot, *steps: str) -> DataFrame:
    return _get_step_changes(
        snapshot.catalog_sync(catalog.sync_skus), ["sku_id"], steps
    )


def _get_stock_step_changes(snapshot: Snapshot, *steps: str) -> DataFrame:
    return _get_step_changes(
        snapshot.catalog_sync(catalog.sync_stock_rows), ["sku_id", "stock_id"], steps
    )


def _get_step_changes(
    replay: Replay, key: Sequence[str], steps: Sequence[str]
) -> DataFrame:
    before, after = col("before"), col("after")
    value_columns = [
        row[name].alias(f"{prefix}_{name}")
        for name in replay.state_columns
        if name not in key
        for prefix, row in (("old", before), ("new", after))
    ]
    changes_df = replay.changes().filter(col("step").isin(*steps))
    return changes_df.select(
        "delivery_id",
        *(coalesce(after[name], before[name]).alias(name) for name in key),
        *value_columns,
    )
