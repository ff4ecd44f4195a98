"""Sync a feed's accepted deliveries into the published tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockweave import tables
from stockweave.feeds import Feed
from stockweave.functions.times import LOCAL_ZONE
from stockweave.operators.backlog import Delivery, Replay, has_complete_delivery
from stockweave.operators.catalog_sync import (
    CATALOG_SYNCS,
    Catalog,
    StockBacklog,
    build_stock_changes,
)
from stockweave.operators.keyed_sync import keyed_sync
from stockweave.operators.ordered import OrderedGroups
from stockweave.operators.validation import get_staged_rows
from stockweave.operators.verdicts import get_accepted_deliveries
from stockweave.plans.maintenance import create_missing_tables, last_log_id, trimmed_log
from stockweave.plans.publishing import Drafts, TableChanges
from stockweave.session import run_concurrently, create_literal_df
from stockweave.sources.buckets import BUCKET_BYTES, BucketedTable
from stockweave.sources.scratch import materialize, temporary_folder
from stockweave.sources.store import TableStore


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a run.

    ``run_time`` timestamps reports and log entries and sets the retention cutoffs. With
    ``log_changes``, a stock sync appends an entry for each changed quantity to the stock log and, per
    delivery, to ``tables.STOCK_CHANGES``. A backlog longer than ``deliveries_per_pass`` is processed
    in batches. A fully rewritten table is split into buckets of ``bucket_bytes``.
    """

    run_time: datetime = field(default_factory=partial(datetime.now, LOCAL_ZONE))
    site_id: int | None = None
    log_changes: bool = False
    deliveries_per_pass: int = 8
    bucket_bytes: int = BUCKET_BYTES


def sync_table(
    feed: Feed,
    target_df: DataFrame,
    validated_df: DataFrame,
    deliveries: Sequence[Delivery],
) -> Replay:
    """Build the keyed sync of a flat feed's validated records into its target table."""
    key_columns = [external_id.name for external_id in feed.ids]
    return keyed_sync(
        feed.target,
        target_df,
        get_staged_rows(validated_df),
        key_columns,
        feed.values,
        deliveries,
    )


def read_catalog(store: TableStore) -> Catalog:
    return Catalog(*map(store.read, tables.CATALOG_TABLES))


def settle(backlog: StockBacklog, scratch: str | None = None) -> StockBacklog:
    """Materialize a backlog so it is not recomputed for each table joined to it."""
    listings_df, quantities_df = run_concurrently(
        backlog.listings.sparkSession,
        partial(materialize, backlog.listings, scratch),
        partial(materialize, backlog.quantities, scratch),
    )
    return replace(backlog, listings=listings_df, quantities=quantities_df)


def compute_changes(
    drafts: Drafts,
    feed: Feed,
    validated_df: DataFrame,
    deliveries: Sequence[Delivery],
    options: RunOptions,
    scratch: str,
) -> list[TableChanges]:
    """Compute each target table's changes for the accepted ``deliveries``, staging under ``scratch``.

    The stock feed's log is drafted immediately; the other tables are left to ``Drafts.write_snapshots``.
    """
    if not deliveries:
        return []
    store = drafts.store
    validated_df = validated_df.filter(
        col("delivery_id").isin([delivery.id for delivery in deliveries])
    )
    if feed.target:
        target = BucketedTable(store, feed.target)
        rows = (
            target.rows
            if has_complete_delivery(deliveries)
            else target.read_around(get_staged_rows(validated_df))
        )
        return [
            TableChanges(
                target, sync_table(feed, rows, validated_df, deliveries), scratch
            )
        ]
    changes, log = run_concurrently(
        store.spark,
        partial(
            _compute_catalog_changes,
            drafts,
            StockBacklog.of(validated_df, deliveries),
            options,
            scratch,
        ),
        partial(
            drafts.derived,
            tables.STOCK_LOG,
            partial(trimmed_log, store, options.run_time),
        ),
    )
    # The retention cutoff is constant within a run, so only the first delivery needs to trim the log.
    drafts.replace(deliveries[0].id, log)
    return changes


def sum_report_counters(
    feed: Feed, changes: Sequence[TableChanges], delivery_id: int
) -> dict[str, int]:
    return {
        name: sum(table.counts[delivery_id, name] for table in changes)
        for name in feed.counters
    }


def sync_lines(
    store: TableStore,
    feed: Feed,
    lines_df: DataFrame,
    options: RunOptions,
    *,
    complete: bool,
) -> DataFrame:
    """Apply and publish the accepted deliveries from already unpacked records.

    Skips deliveries applied by an earlier call. Returns the counters for each applied delivery.
    """
    create_missing_tables(store, feed.owned_tables)
    spark = store.spark
    source = feed.lines.name
    counter_rows = []
    handled_df = create_literal_df(
        spark, [{"delivery_id": d} for d in store.handled(source)], "delivery_id bigint"
    )
    with temporary_folder(spark, source) as scratch:
        ids, validated_df = get_accepted_deliveries(
            lines_df.join(handled_df, "delivery_id", "left_anti"), feed, scratch
        )
        for batch in batched(ids, options.deliveries_per_pass):
            drafts = Drafts(store, batch, options.bucket_bytes)
            deliveries = [Delivery(d, complete) for d in batch]
            changes = compute_changes(
                drafts, feed, validated_df, deliveries, options, scratch
            )
            run_concurrently(
                spark, *(partial(drafts.write_snapshots, table) for table in changes)
            )
            drafts.publish(source)
            counter_rows += [
                {"delivery_id": d, **sum_report_counters(feed, changes, d)}
                for d in batch
            ]
    schema = ", ".join(f"{name} bigint" for name in ("delivery_id", *feed.counters))
    return create_literal_df(spark, counter_rows, schema)


def _compute_catalog_changes(
    drafts: Drafts, backlog: StockBacklog, options: RunOptions, scratch: str
) -> list[TableChanges]:
    store = drafts.store
    # A single delivery needs no aggregation, so its staged records can be used without materializing.
    backlog = settle(backlog, scratch) if len(backlog.deliveries) > 1 else backlog
    catalog = read_catalog(store)
    if options.log_changes:
        _draft_log_entries(
            drafts, build_stock_changes(catalog, backlog, options.run_time)
        )
    scoped_catalog = catalog.within_reach(backlog)

    def compute_table_changes(
        sync_fn: Callable[[Catalog, StockBacklog], Replay],
    ) -> TableChanges:
        replay = sync_fn(scoped_catalog, backlog)
        return TableChanges(BucketedTable(store, replay.table), replay, scratch)

    return run_concurrently(
        store.spark,
        *(partial(compute_table_changes, sync_fn) for sync_fn in CATALOG_SYNCS),
    )


def _draft_log_entries(drafts: Drafts, entries_df: DataFrame) -> None:
    """Write entries per delivery and append them to the stock log, continuing from its last id."""
    store = drafts.store
    written_df = store.read(
        tables.STOCK_CHANGES,
        list(drafts.write_appends(tables.STOCK_CHANGES, entries_df)),
    )
    last_id = last_log_id(store)
    ordered = OrderedGroups(
        written_df,
        ["entry_type"],
        ["delivery_id", "product_id", "stock_id"],
        copies=False,
    )
    numbered_df = ordered.numbered("position").withColumn(
        "log_id", col("position").cast("bigint") + last_id
    )
    drafts.write_appends(tables.STOCK_LOG, numbered_df, label="delivery_")
