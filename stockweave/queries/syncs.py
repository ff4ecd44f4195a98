"""Queries that sync parsed feed records to the shop's tables, or preview a sync as a dry run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from stockweave import tables
from stockweave.analytics import previews
from stockweave.analytics.inventory import catalog_rows
from stockweave.feeds import FLAG_FEED, STOCK_FEED, WAREHOUSE_FEED
from stockweave.operators import catalog_sync
from stockweave.operators.backlog import counters
from stockweave.operators.validation import explode_staged_entries
from stockweave.plans.publishing import publish_replay
from stockweave.plans.syncs import settle, sync_lines
from stockweave.queries.snapshot import Snapshot, get_run_options


def first_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse price table after an initial load from a backlog of deliveries."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.store()
    sync_lines(
        store,
        WAREHOUSE_FEED,
        snapshot.lines(WAREHOUSE_FEED),
        get_run_options(spark),
        complete=False,
    )
    return store.read(tables.WAREHOUSE_PRICES)


def sync_product_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and publish full flag exports, and return every insert, update and delete."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.store(tables.PRODUCT_FLAGS)
    replay = snapshot.table_sync(FLAG_FEED, complete=True)
    return publish_replay(store, FLAG_FEED.lines.name, replay).select(
        "delivery_id",
        coalesce("after.id_1c", "before.id_1c").alias("id_1c"),
        col("step").alias("change_type"),
        col("before.it_ya").alias("old_it_ya"),
        col("after.it_ya").alias("new_it_ya"),
    )


def sync_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and publish full warehouse exports, and return the change counts for each delivery."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.store(tables.WAREHOUSE_PRICES)
    rows_before = store.read(tables.WAREHOUSE_PRICES).count()
    metrics_df = sync_lines(
        store,
        WAREHOUSE_FEED,
        snapshot.lines(WAREHOUSE_FEED),
        get_run_options(spark),
        complete=True,
    )
    inserted, updated, deleted = map(col, tables.TABLE_COUNTERS)
    # An unpartitioned window is safe here because there is only one row per delivery.
    rows_after = rows_before + F.sum(inserted - deleted).over(
        Window.orderBy("delivery_id")
    )
    unchanged = (rows_after - inserted - updated).alias("unchanged")
    return metrics_df.select(
        "delivery_id",
        inserted,
        updated,
        unchanged,
        deleted,
        rows_after.alias("rows_after"),
    )


def snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse price table after applying upserts and deletes from full exports."""
    return Snapshot(spark, data_dir).table_sync(WAREHOUSE_FEED, complete=True).final()


def stock_price_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products, SKUs and stock rows after syncing full stock exports."""
    snapshot = Snapshot(spark, data_dir)
    catalog = snapshot.catalog()
    backlog = settle(snapshot.backlog(complete=True))
    return catalog_rows(
        *(sync(catalog, backlog).final() for sync in catalog_sync.CATALOG_SYNCS)
    )


def sync_catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products after syncing full stock exports, which price listed products and zero the rest."""
    return Snapshot(spark, data_dir).catalog_sync(catalog_sync.sync_products).final()


def sync_catalog_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs after syncing full stock exports. Pricing matches on SKU id, zeroing on parent id."""
    return Snapshot(spark, data_dir).catalog_sync(catalog_sync.sync_skus).final()


def stock_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accepted stock entries to the shop's internal product, SKU and warehouse keys."""
    snapshot = Snapshot(spark, data_dir)
    _, validated_df = snapshot.accepted(STOCK_FEED)
    resolved_df = catalog_sync.resolve_entries(
        explode_staged_entries(validated_df), snapshot.catalog()
    )
    return resolved_df.select("delivery_id", *tables.STOCK_ROWS.columns)


def sync_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published stock rows after upserting and deleting stale rows, without Reset."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.store(tables.STOCK_ROWS)
    replay = snapshot.catalog_sync(catalog_sync.sync_stock_rows, complete=False)
    publish_replay(store, STOCK_FEED.lines.name, replay)
    return store.read(tables.STOCK_ROWS)


def stock_sync_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six report counters for each full stock export."""
    snapshot = Snapshot(spark, data_dir)
    backlog = settle(snapshot.backlog(complete=True))
    change_dfs = (
        sync(snapshot.catalog(), backlog).changes()
        for sync in catalog_sync.CATALOG_SYNCS
    )
    return counters(
        spark, change_dfs, STOCK_FEED.counters, [d.id for d in backlog.deliveries]
    )


def stock_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return audit entries for the quantity changes that stock exports make to default SKUs."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.store()
    backlog = settle(snapshot.backlog(complete=False))
    changes_df = catalog_sync.build_stock_changes(
        snapshot.catalog(), backlog, get_run_options(spark).run_time
    )
    store.publish(
        append={
            tables.STOCK_CHANGES.name: store.write(tables.STOCK_CHANGES, changes_df)
        }
    )
    return store.read(tables.STOCK_CHANGES)


def warehouse_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows a warehouse delivery would insert or update, and the existing rows it omits."""
    snapshot = Snapshot(spark, data_dir)
    prices_df = snapshot.read(tables.WAREHOUSE_PRICES)
    return previews.warehouse_changes(*snapshot.accepted(WAREHOUSE_FEED), prices_df)


def delete_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how much of each warehouse's data the delete flag would remove."""
    snapshot = Snapshot(spark, data_dir)
    prices_df = snapshot.read(tables.WAREHOUSE_PRICES)
    return previews.delete_impact(*snapshot.accepted(WAREHOUSE_FEED), prices_df)


def reset_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the products that Reset would zero and the impact on their related records."""
    snapshot = Snapshot(spark, data_dir)
    return previews.reset_impact(*snapshot.accepted(STOCK_FEED), snapshot.catalog())


def stale_price_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale warehouse records that would overwrite more recently edited rows."""
    snapshot = Snapshot(spark, data_dir)
    _, validated_df = snapshot.accepted(WAREHOUSE_FEED)
    return previews.stale_overwrites(
        validated_df, snapshot.read(tables.WAREHOUSE_PRICES)
    )
