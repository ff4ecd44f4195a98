"""Live tables maintained from streams of individual feed records and stock log entries.

All aggregations are independent of arrival order and late rows are never dropped, so each table
always equals the batch result over the rows processed so far.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when
from pyspark.sql.streaming import StreamingQuery

from stockweave import tables
from stockweave.analytics.stock_history import daily_movements, latest_levels
from stockweave.feeds import STOCK_FEED, WAREHOUSE_FEED
from stockweave.operators.validation import (
    validate_records,
    first_overflow_error,
    is_valid,
)
from stockweave.sources.store import TableStore
from stockweave.streaming.upserts import (
    AVAILABLE_NOW_TRIGGER,
    LiveTable,
    Trigger,
    get_checkpoint_folder,
)
from stockweave.tables import Table

LATEST_PRICES = LiveTable(
    Table(
        "latest_prices",
        {
            "product_key": "string",
            "delivery_id": "bigint",
            "line_id": "bigint",
            "price": tables.CATALOG_PRICE,
            "total_quantity": tables.QUANTITY,
            "records_seen": "bigint",
        },
        key=("product_key",),
    )
)
REJECT_SHARES = LiveTable(
    Table(
        "reject_shares",
        {
            "delivery_id": "bigint",
            "warehouse_key": "string",
            "records_read": "bigint",
            "rejected": "bigint",
            "reject_share": "double",
        },
        key=("delivery_id", "warehouse_key"),
    )
)
STOCK_LEVELS = LiveTable(
    Table(
        "stock_levels",
        {
            "sku_id": "bigint",
            "stock_id": "bigint",
            "quantity": tables.QUANTITY,
            "last_log_id": "bigint",
            "last_logged_at": "timestamp_ntz",
        },
        key=("sku_id", "stock_id"),
    )
)
DAILY_MOVEMENTS = LiveTable(
    Table(
        "daily_movements",
        {
            "stock_id": "bigint",
            "log_date": "date",
            "entry_count": "bigint",
            "inflow": "decimal(26,3)",
            "outflow": "decimal(26,3)",
        },
        key=("stock_id", "log_date"),
    )
)


def read_parquet_stream(
    spark: SparkSession,
    table: Table,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving under ``folder`` as a streaming DataFrame."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def follow_latest_prices(
    stock_lines: DataFrame,
    store: TableStore,
    quarantine: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> list[StreamingQuery]:
    """Maintain each product's latest valid price and total quantity in ``LATEST_PRICES``.

    Records are validated individually, without waiting for the rest of their delivery. Those that
    fail validation or overflow a column are written unchanged to the Parquet folder ``quarantine``,
    with the error in ``problem``.
    """
    error = when(is_valid(), first_overflow_error(STOCK_FEED.fields)).otherwise(
        col("error_code")
    )
    validated_df = validate_records(stock_lines, STOCK_FEED).withColumn(
        "problem", error
    )
    latest_record = F.max(struct("delivery_id", "line_id", "price", "total_quantity"))
    latest_df = (
        validated_df.filter(col("problem").isNull())
        .groupBy("product_key")
        .agg(latest_record.alias("newest"), count("*").alias("records_seen"))
        .select("product_key", "newest.*", "records_seen")
    )
    quarantine_writer = (
        validated_df.filter(col("problem").isNotNull())
        .select("line_id", "delivery_id", "raw.*", "problem")
        .writeStream.option(
            "checkpointLocation", get_checkpoint_folder(store, "quarantine")
        )
        .trigger(**trigger)
    )
    return [
        LATEST_PRICES.follow(latest_df, store, trigger),
        quarantine_writer.start(quarantine, format="parquet"),
    ]


def follow_reject_shares(
    warehouse_lines: DataFrame,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> list[StreamingQuery]:
    """Maintain the record rejection rate per delivery and warehouse in ``REJECT_SHARES``."""
    reject_shares_df = (
        validate_records(warehouse_lines, WAREHOUSE_FEED)
        .fillna("", ["warehouse_key"])
        .groupBy("delivery_id", "warehouse_key")
        .agg(count("*").alias("records_read"), count_if(~is_valid()).alias("rejected"))
        .withColumn("reject_share", col("rejected") / col("records_read"))
    )
    return [REJECT_SHARES.follow(reject_shares_df, store, trigger)]


def follow_stock_levels(
    log: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Maintain the latest logged quantity per SKU and warehouse in ``STOCK_LEVELS``."""
    return [STOCK_LEVELS.follow(latest_levels(log), store, trigger)]


def follow_daily_movements(
    log: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Maintain each warehouse's daily inflow and outflow in ``DAILY_MOVEMENTS``.

    Duplicates can arrive arbitrarily late, so every entry's ID is retained in the on-disk state store.
    """
    entries_df = _drop_nearby_duplicates(
        log.select("log_id", "stock_id", "logged_at", "diff_count")
    )
    return [DAILY_MOVEMENTS.follow(daily_movements(entries_df), store, trigger)]


def _drop_nearby_duplicates(log: DataFrame) -> DataFrame:
    """Deduplicate by ``log_id`` within each Arrow batch, before the shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication and sends all rows for a key to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["log_id"], return_index=True)[1])

    return log.mapInArrow(deduplicate_batches, log.schema)
