"""End-to-end imports of a snapshot's packed inbox, from XML to published tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count_if, lit

from stockweave import tables
from stockweave.analytics.inventory import catalog_rows
from stockweave.feeds import FLAG_FEED, STOCK_FEED, WAREHOUSE_FEED, Feed
from stockweave.plans.audit import feed_totals
from stockweave.plans.imports import import_inbox
from stockweave.plans.maintenance import backup_of, initialize_tables
from stockweave.plans.mirror import changes_between
from stockweave.queries.snapshot import Snapshot, get_run_options
from stockweave.sources.store import TableStore


def import_product_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every flag feed and return the published product flags."""
    return _import_snapshot_feed(spark, data_dir, FLAG_FEED).read(tables.PRODUCT_FLAGS)


def import_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every warehouse feed and return the published warehouse prices."""
    return _import_snapshot_feed(spark, data_dir, WAREHOUSE_FEED).read(
        tables.WAREHOUSE_PRICES
    )


def import_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every stock feed and return the published products, SKUs and stock rows."""
    store = _import_snapshot_feed(spark, data_dir, STOCK_FEED)
    return catalog_rows(
        *map(store.read, (tables.PRODUCTS, tables.SKUS, tables.STOCK_ROWS))
    )


def change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every warehouse feed and return the net changes that a push would send."""
    store = _import_snapshot_feed(spark, data_dir, WAREHOUSE_FEED)
    changes_df = changes_between(store.at(1), store, tables.WAREHOUSE_PRICES)
    return changes_df.withColumn("changed_columns", array_join("changed_columns", ","))


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published warehouse table's row count and price total after each warehouse feed."""
    return feed_totals(_import_snapshot_feed(spark, data_dir, WAREHOUSE_FEED))


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the owned tables twice. The second run must preserve the existing backups."""
    store = Snapshot(spark, data_dir).store(*tables.OWNED_TABLES)
    count_dfs = []
    for run_no in (1, 2):
        outcomes = initialize_tables(store)
        for table in tables.OWNED_TABLES:
            current_df = store.read(table).select(lit(False).alias("is_backup"))
            backup_df = store.read(backup_of(table)).select(lit(True))
            count_dfs.append(
                current_df.union(backup_df).agg(
                    lit(run_no).alias("run_no"),
                    lit(table.name).alias("table_name"),
                    lit(outcomes[table.name]).alias("outcome"),
                    count_if(~col("is_backup")).alias("table_rows"),
                    count_if("is_backup").alias("backup_rows"),
                )
            )
    return reduce(DataFrame.union, count_dfs)


def _import_snapshot_feed(spark: SparkSession, data_dir: str, feed: Feed) -> TableStore:
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.store(*tables.SHOP_TABLES)
    import_inbox(
        store, snapshot.path(tables.FEED_FILES), get_run_options(spark), feeds=[feed]
    )
    return store
