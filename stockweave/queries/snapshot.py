"""Access to the tables in a snapshot."""

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stockweave.feeds import FEEDS, STOCK_FEED, Feed
from stockweave.functions.times import as_local
from stockweave.operators.backlog import Delivery, Replay
from stockweave.operators.catalog_sync import Catalog, StockBacklog, sync_stock_rows
from stockweave.operators.validation import validate_records
from stockweave.operators.verdicts import get_accepted_deliveries
from stockweave.plans.syncs import RunOptions, settle, sync_table
from stockweave.session import repartition_small_scan
from stockweave.sources.filesystem import FileSystem
from stockweave.sources.scratch import new_scratch_path
from stockweave.sources.store import TableStore
from stockweave.tables import CATALOG_TABLES, Table

# Queries use a fixed run time so that their results are deterministic. Set this session config to
# an ISO timestamp to override it.
RUN_TIME_SETTING = "stockweave.runTime"
DEFAULT_RUN_OPTIONS = RunOptions(run_time=datetime(2025, 2, 1))


def get_run_options(spark: SparkSession) -> RunOptions:
    override = spark.conf.get(RUN_TIME_SETTING, None)
    return (
        RunOptions(as_local(datetime.fromisoformat(override)))
        if override
        else DEFAULT_RUN_OPTIONS
    )


class Snapshot:
    """Reader for the published tables and ``<table>.parquet`` files under ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._published = TableStore(spark, self._data_dir)

    def __contains__(self, table: Table) -> bool:
        fs = FileSystem(self.spark, self._data_dir)
        return table.name in self._published or fs.exists(self.path(table))

    def path(self, table: Table) -> str:
        return f"{self._data_dir}/{table.name}.parquet"

    def folders(self, table: Table) -> list[str]:
        if table.name in self._published:
            return self._published.folders(table.name)
        return [self.path(table)]

    def read(self, table: Table) -> DataFrame:
        return self._published.read(table, self.folders(table))

    def catalog(self) -> Catalog:
        return Catalog(*map(self.read, CATALOG_TABLES))

    def lines(self, feed: Feed) -> DataFrame:
        """Read a feed's unpacked records, repartitioning if needed so validation uses all cores."""
        return repartition_small_scan(self.read(feed.lines), "line_id")

    def checked(self, feed: Feed) -> DataFrame:
        """Return a feed's unpacked records, validated and typed."""
        return validate_records(self.lines(feed), feed)

    def accepted(self, feed: Feed) -> tuple[list[int], DataFrame]:
        """Return the ids and validated records of a feed's accepted deliveries."""
        return get_accepted_deliveries(self.lines(feed), feed)

    def table_sync(self, feed: Feed, complete: bool) -> Replay:
        """Replay a flat feed's accepted deliveries on its table, with deletes if ``complete``."""
        ids, validated_df = self.accepted(feed)
        deliveries = [Delivery(delivery_id, complete) for delivery_id in ids]
        return sync_table(feed, self.read(feed.target), validated_df, deliveries)

    def backlog(self, complete: bool) -> StockBacklog:
        """Build the backlog of accepted stock deliveries, with Reset enabled if ``complete``."""
        ids, validated_df = self.accepted(STOCK_FEED)
        return StockBacklog.of(
            validated_df, [Delivery(delivery_id, complete) for delivery_id in ids]
        )

    def catalog_sync(
        self, sync_fn: Callable[[Catalog, StockBacklog], Replay], complete: bool = True
    ) -> Replay:
        """Replay the stock feed's accepted deliveries on one catalog table."""
        backlog = self.backlog(complete)
        # Only the stock row sync reads the backlog often enough to justify materializing it.
        return sync_fn(
            self.catalog(), settle(backlog) if sync_fn is sync_stock_rows else backlog
        )

    def store(self, *seed_tables: Table) -> TableStore:
        """Create a new store seeded with the given tables."""
        store = TableStore(self.spark, new_scratch_path(self.spark, "store"))
        store.publish(
            replace={table.name: self.folders(table) for table in seed_tables}
        )
        return store


def union_feeds(build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Call ``build_df`` for each of the three feeds and union the results by column name."""
    return reduce(DataFrame.unionByName, map(build_df, FEEDS))
