"""Keep a published table in sync with a streaming aggregation using upserts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from stockweave.session import (
    is_single_machine,
    session_settings,
    get_shuffle_partitions,
)
from stockweave.sources.store import TableStore, get_partition_value
from stockweave.tables import Table

# Keyword arguments for ``DataStreamWriter.trigger``. The default processes all available data and stops.
Trigger = Mapping[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Keep state on executor disks rather than on the heap, and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_VERSION_COLUMN = "store_version"


@dataclass(frozen=True)
class LiveTable:
    """A keyed, merge-on-read ``table`` optimized for frequent, small upserts.

    A full rewrite scales with table size, however small the batch. Instead, an upsert appends its
    rows tagged with the store version, and :meth:`read` returns the latest row for each key.
    When a tier reaches ``folders_per_tier`` folders, they are compacted into one folder in the next
    tier. This keeps the folder count low and write amplification logarithmic.
    """

    table: Table
    folders_per_tier: int = 8

    @property
    def name(self) -> str:
        return self.table.name

    def read(self, store: TableStore) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(store, store.folders(self.name)).select(self.table.columns)

    def upsert(self, store: TableStore, updates_df: DataFrame) -> None:
        """Publish ``updates_df``, replacing existing rows with the same key. This is idempotent."""
        versioned_df = updates_df.withColumn(
            _VERSION_COLUMN, lit(store.version).cast("bigint")
        )
        folders = store.folders(self.name) + self._write(store, versioned_df, tier=0)
        tier, threshold = 0, self.folders_per_tier
        while [get_partition_value(folder) for folder in folders[-threshold:]] == [
            str(tier)
        ] * threshold:
            tier += 1
            folders[-threshold:] = self._write(
                store, self._newest(store, folders[-threshold:]), tier
            )
        store.publish(replace={self.name: folders})

    def follow(
        self,
        aggregated_df: DataFrame,
        store: TableStore,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start a query that upserts the rows of ``aggregated_df`` changed by each micro-batch.

        Checkpoints and state are stored alongside the tables. A batch replayed after a crash
        writes the same totals again, so nothing is double-counted.
        """
        if self.name not in store:
            store.publish(replace={self.name: []})
        writer = (
            aggregated_df.writeStream.outputMode("update")
            .option("checkpointLocation", get_checkpoint_folder(store, self.name))
            .foreachBatch(lambda batch_df, _: self.upsert(store, batch_df))
            .trigger(**trigger)
        )
        with session_settings(store.spark, _get_state_store_settings(store.spark)):
            return writer.start()

    @property
    def _stored(self) -> Table:
        return Table(self.name, {**self.table.types, _VERSION_COLUMN: "bigint"})

    def _write(self, store: TableStore, df: DataFrame, tier: int) -> list[str]:
        return list(store.write_parts(self._stored, df, lit(tier)).values())

    def _newest(self, store: TableStore, folders: Sequence[str]) -> DataFrame:
        df = store.read(self._stored, folders)
        if len(folders) < 2:
            return df
        latest_record = F.max(struct(_VERSION_COLUMN, *self.table.values)).alias(
            "newest"
        )
        return (
            df.groupBy(*self.table.key)
            .agg(latest_record)
            .select(*self.table.key, "newest.*")
        )


def get_checkpoint_folder(store: TableStore, name: str) -> str:
    return f"{store.root}/progress/{name}"


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings, capping partitions at the core count on a single machine.

    Every micro-batch commits every state partition, so extra partitions add overhead.
    """
    num_partitions = get_shuffle_partitions(spark)
    if is_single_machine(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    return {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
