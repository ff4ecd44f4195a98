"""Test that applying a backlog in one batch matches applying its deliveries sequentially."""

from dataclasses import replace
from datetime import datetime
from functools import cache
from operator import itemgetter

import pytest

from stockweave import tables
from stockweave.feeds import FLAG_FEED, STOCK_FEED, WAREHOUSE_FEED
from stockweave.plans.syncs import sync_lines
from stockweave.queries import imports, steps, stock_log, syncs
from stockweave.queries.snapshot import DEFAULT_RUN_OPTIONS, Snapshot
from tests.brute_force import ReferenceShop, inbox_batches, read_line_batches
from tests.helpers import assert_query, assert_rows, load, run_query, collect_tuples


@cache
def synced(data_dir, feed, complete):
    return ReferenceShop(data_dir, read_line_batches(data_dir, feed, complete))


def build_counter_rows(shop):
    return [
        {"delivery_id": delivery_id, **counts}
        for (delivery_id, _), counts in shop.counters.items()
    ]


def build_catalog_rows(shop):
    tables_by_kind = {
        "product": tables.PRODUCTS,
        "sku": tables.SKUS,
        "stock": tables.STOCK_ROWS,
    }
    null_defaults = dict.fromkeys(["stock_id", "price", "available"])
    return [
        {**null_defaults, **row, "kind": kind}
        for kind, table in tables_by_kind.items()
        for row in shop[table]
    ]


def test_flag_changes(spark, data_dir):
    events = synced(data_dir, FLAG_FEED, complete=True).events
    event_names = {
        "insert": "db_inserted",
        "update": "db_updated",
        "delete": "db_deleted",
    }
    expected = [
        {**row, "change_type": kind}
        for kind, name in event_names.items()
        for row in events[name]
    ]
    assert_query(syncs.sync_product_flags, spark, data_dir, expected)


def test_warehouse_counters(spark, data_dir):
    rows = build_counter_rows(synced(data_dir, WAREHOUSE_FEED, complete=True))
    expected = [
        {**row, "unchanged": row.get("matched", 0) - row["db_updated"]} for row in rows
    ]
    assert_query(syncs.sync_warehouses, spark, data_dir, expected)


@pytest.mark.parametrize(
    "query, feed, complete, table",
    [
        (syncs.snapshot_sync, WAREHOUSE_FEED, True, tables.WAREHOUSE_PRICES),
        (syncs.sync_catalog_products, STOCK_FEED, True, tables.PRODUCTS),
        (syncs.sync_catalog_skus, STOCK_FEED, True, tables.SKUS),
        (syncs.sync_stock_levels, STOCK_FEED, False, tables.STOCK_ROWS),
    ],
)
def test_synced_table(spark, data_dir, query, feed, complete, table):
    assert_query(query, spark, data_dir, synced(data_dir, feed, complete)[table])


@pytest.mark.parametrize(
    "feed, complete", [(FLAG_FEED, True), (STOCK_FEED, True), (STOCK_FEED, False)]
)
def test_single_delivery_passes_with_small_buckets_match_reference(
    spark, data_dir, feed, complete
):
    snapshot = Snapshot(spark, data_dir)
    expected = synced(data_dir, feed, complete)
    store = snapshot.store(*tables.SHOP_TABLES)
    options = replace(DEFAULT_RUN_OPTIONS, deliveries_per_pass=1, bucket_bytes=10_000)
    counters_df = sync_lines(
        store, feed, snapshot.read(feed.lines), options, complete=complete
    )
    assert_rows(
        counters_df, build_counter_rows(expected), ["delivery_id", *feed.counters]
    )
    for table in feed.owned_tables or (tables.PRODUCTS, tables.SKUS, tables.STOCK_ROWS):
        assert_rows(store.read(table), expected[table], table.columns)


def test_synced_catalog(spark, data_dir):
    expected = build_catalog_rows(synced(data_dir, STOCK_FEED, complete=True))
    assert_query(syncs.stock_price_sync, spark, data_dir, expected)


@pytest.mark.parametrize(
    "query, feed, event",
    [
        (steps.flags_update_changed, FLAG_FEED, "db_updated"),
        (steps.flags_insert_new, FLAG_FEED, "db_inserted"),
        (steps.flags_delete_missing, FLAG_FEED, "db_deleted"),
        (steps.warehouses_update_changed, WAREHOUSE_FEED, "db_updated"),
        (steps.warehouses_insert_new, WAREHOUSE_FEED, "db_inserted"),
        (steps.warehouses_delete_missing, WAREHOUSE_FEED, "db_deleted"),
        (steps.product_price_update, STOCK_FEED, "products_updated"),
        (steps.product_reset_missing, STOCK_FEED, "products_reset"),
        (steps.sku_price_update, STOCK_FEED, "skus_updated"),
        (steps.sku_reset_missing, STOCK_FEED, "skus_reset"),
        (steps.stock_upsert, STOCK_FEED, "stocks_upserted"),
        (steps.stock_scoped_delete, STOCK_FEED, "stocks_pruned"),
        (steps.stock_delete_missing_products, STOCK_FEED, "stocks_deleted"),
    ],
)
def test_rows_changed_by_sync_step(spark, data_dir, query, feed, event):
    assert_query(
        query, spark, data_dir, synced(data_dir, feed, complete=True).events[event]
    )


def test_catalog_counters(spark, data_dir):
    expected = build_counter_rows(synced(data_dir, STOCK_FEED, complete=True))
    assert_query(syncs.stock_sync_metrics, spark, data_dir, expected)


def read_log_entries(data_dir):
    constant_fields = {"entry_type": "import", "description": "Update from XML"}
    return [
        {
            **row,
            **constant_fields,
            "before_count": row["old_count"],
            "after_count": row["new_count"],
        }
        | {
            "diff_count": row["new_count"] - row["old_count"],
            "logged_at": datetime(2025, 2, 1),
        }
        for row in synced(data_dir, STOCK_FEED, complete=False).events["logged"]
    ]


def test_stock_change_log(spark, data_dir):
    assert_query(syncs.stock_change_log, spark, data_dir, read_log_entries(data_dir))


def test_stock_log_maintenance(spark, data_dir):
    max_log_id = max(
        (row["log_id"] for row in load(data_dir, tables.STOCK_LOG)), default=0
    )
    entries = sorted(
        read_log_entries(data_dir),
        key=itemgetter("delivery_id", "product_id", "stock_id"),
    )
    appended_rows = [
        entry | {"log_id": log_id}
        for log_id, entry in enumerate(entries, max_log_id + 1)
    ]
    retained_rows = synced(data_dir, STOCK_FEED, complete=False)[tables.STOCK_LOG]
    assert_query(
        stock_log.stock_log_upkeep, spark, data_dir, retained_rows + appended_rows
    )


@pytest.mark.parametrize(
    "query, table",
    [
        (imports.import_product_flags, tables.PRODUCT_FLAGS),
        (imports.import_warehouses, tables.WAREHOUSE_PRICES),
    ],
)
def test_flat_import(spark, data_dir, query, table):
    assert_query(
        query, spark, data_dir, ReferenceShop(data_dir, inbox_batches(data_dir))[table]
    )


def test_stock_import(spark, data_dir):
    expected = build_catalog_rows(ReferenceShop(data_dir, inbox_batches(data_dir)))
    assert_query(imports.import_stock_prices, spark, data_dir, expected)


def test_change_detection_returns_net_changes(spark, data_dir):
    table = tables.WAREHOUSE_PRICES
    old_rows, new_rows = (
        {
            (row["product_id_1c"], row["stock_id_1c"]): row
            for row in ReferenceShop(data_dir, batches)[table]
        }
        for batches in ([], inbox_batches(data_dir))
    )
    expected = [
        {**rows[key], "change_type": kind, "changed_columns": None}
        for kind, rows, other_rows in (
            ("insert", new_rows, old_rows),
            ("delete", old_rows, new_rows),
        )
        for key in rows.keys() - other_rows.keys()
    ]
    for key in old_rows.keys() & new_rows.keys():
        if changed_columns := ",".join(
            name for name in table.values if old_rows[key][name] != new_rows[key][name]
        ):
            expected.append(
                {
                    **new_rows[key],
                    "change_type": "update",
                    "changed_columns": changed_columns,
                }
            )
    assert_query(imports.change_detection, spark, data_dir, expected)


def test_publishes_one_snapshot_per_backlog_delivery(spark, data_dir):
    shop, expected = ReferenceShop(data_dir), []
    for batch in inbox_batches(data_dir):
        if batch.feed is WAREHOUSE_FEED:
            shop.apply(batch)
            prices = [row["price"] for row in shop[tables.WAREHOUSE_PRICES]]
            table_stats = {"table_rows": len(prices), "table_total": sum(prices)}
            expected.append(
                {
                    **batch.report(),
                    "applied": batch.verdict == "accepted",
                    **table_stats,
                }
            )
    assert_query(imports.snapshot_publish, spark, data_dir, expected)


def test_repeated_init_preserves_first_backup(spark, data_dir):
    assert collect_tuples(imports.init_tables(spark, data_dir)) == [
        (run_no, table.name, outcome, 0, len(load(data_dir, table)))
        for run_no, outcome in ((1, "backed_up"), (2, "backup_exists"))
        for table in tables.OWNED_TABLES
    ]
