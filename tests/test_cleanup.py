"""Tests for rejected record repair and catalog deduplication. All corrupted values are synthetic."""

from decimal import Decimal

from stockweave import tables
from stockweave.analytics.repair import propose_repairs, record_faults
from stockweave.feeds import FEEDS, STOCK_FEED, WAREHOUSE_FEED
from stockweave.plans.cleanup import MERGES, merge_duplicates
from stockweave.plans.quarantine import (
    QUARANTINE,
    quarantine_lines,
    get_valid_lines_table,
)
from stockweave.queries import records
from stockweave.queries.snapshot import Snapshot
from tests.brute_force import Batch, normalize_external_id
from tests.helpers import (
    assert_rows,
    collect_dicts,
    make_df,
    load,
    publish,
    collect_tuples,
)

VALID_RECORD = {
    "product_id_1c": "p",
    "stock_id_1c": "w",
    "price": "1",
    "it_rrc": "true",
    "arch": "true",
}


def get_proposed_repairs(spark, field, values):
    lines_df = make_df(
        spark,
        tables.WAREHOUSE_LINES,
        *({**VALID_RECORD, field: value} for value in values)
    )
    repairs_df = propose_repairs(record_faults(lines_df, WAREHOUSE_FEED))
    return dict(collect_tuples(repairs_df, "raw_value", "proposed_value"))


def is_valid(feed, record):
    batch = Batch(feed, 0)
    batch.add(record)
    return bool(batch.rows)


def test_repairs_only_unambiguous_numbers(spark):
    expected = {
        "12,50": "12.50",
        "1 200.00": "1200.00",
        "1\xa0200,5 руб.": "1200.5",
        "0,125": "0.125",
    }
    expected |= {"1,200.50": "1200.50", "1,200,300": "1200300"}
    expected |= dict.fromkeys(["1,250", "n/a", "<10", "15.0.1", "руб", "", None])
    assert get_proposed_repairs(spark, "price", expected) == expected


def test_repairs_dates_and_booleans(spark):
    dates = {
        "17.01.2025": "2025-01-17",
        "7.1.2025 10:15": "2025-01-07 10:15",
        "2024/7/3": "2024-07-03",
    }
    dates |= dict.fromkeys(["31.02.2025", "2024", "01/02/2025"])
    assert get_proposed_repairs(spark, "edit_date", dates) == dates
    booleans = {"Истина": "true", " 0": "false", "YES": "true", "maybe": None}
    assert get_proposed_repairs(spark, "arch", booleans) == booleans


def test_record_is_recoverable_only_if_all_errors_are_repairable(spark):
    def make_record(line_id, *quantities):
        return (
            line_id,
            1,
            "p",
            "1,5",
            "2",
            [{"stock_id_1c": "w", "quantity": q} for q in quantities],
        )

    lines_df = make_df(
        spark,
        tables.STOCK_LINES,
        make_record(1, "1", "2,5"),
        make_record(2, "?", "3 шт"),
    )
    repairs_df = propose_repairs(record_faults(lines_df, STOCK_FEED))
    assert collect_tuples(
        repairs_df, "line_id", "entry_no", "rules", "recoverable"
    ) == [
        (1, 0, "decimal_comma", True),
        (1, 2, "decimal_comma", True),
        (2, 0, "decimal_comma", False),
        (2, 1, None, False),
        (2, 2, "unit_suffix", False),
    ]


def test_proposed_repairs_fix_exactly_the_recoverable_records(spark, data_dir):
    repairs = collect_dicts(records.rejected_record_repair(spark, data_dir))
    for feed in FEEDS:
        lines = load(data_dir, feed.lines)
        rejected = {line["line_id"]: line for line in lines if not is_valid(feed, line)}
        feed_repairs = [repair for repair in repairs if repair["feed"] == feed.name]
        for repair in feed_repairs:
            line, entry_no = rejected[repair["line_id"]], repair["entry_no"]
            target = line["stocks"][entry_no - 1] if entry_no else line
            target[repair["field_name"]] = (
                repair["proposed_value"] or repair["raw_value"]
            )
        recoverable = {
            repair["line_id"]: repair["recoverable"] for repair in feed_repairs
        }
        assert recoverable == {
            line_id: is_valid(feed, line) for line_id, line in rejected.items()
        }


def test_splits_input_into_valid_and_quarantined_records(spark, store, data_dir):
    snapshot = Snapshot(spark, data_dir)
    quarantine_lines(store, {feed: snapshot.read(feed.lines) for feed in FEEDS})
    quarantined_keys = set(collect_tuples(store.read(QUARANTINE), "feed", "line_id"))
    for feed in FEEDS:
        input_lines = load(data_dir, feed.lines)
        valid_lines = [
            line
            for line in input_lines
            if (feed.name, line["line_id"]) not in quarantined_keys
        ]
        assert_rows(store.read(get_valid_lines_table(feed)), valid_lines)


def test_merges_duplicates_without_summing_stock(store):
    publish(
        store,
        tables.PRODUCTS,
        (1, "a", 20),
        (2, "A ", 20),
        (3, None),
        (4, None),
        (5, "b", 50),
    )
    publish(
        store, tables.SKUS, (10, 1, "a"), (20, 2, "a"), (21, 2, "variant"), (50, 5, "a")
    )
    publish(store, tables.WAREHOUSES, (1, "w"), (2, "W"), (3, ""), (4, ""))
    quantity = Decimal(7)
    stock_rows = [
        (10, 1, 1, None),
        (20, 1, 2, quantity),
        (20, 2, 2, quantity),
        (21, 3, 2, quantity),
    ]
    publish(store, tables.STOCK_ROWS, *stock_rows)
    merge_duplicates(store)

    products = collect_tuples(store.read(tables.PRODUCTS), "product_id", "sku_id")
    assert products == [(1, 10), (3, None), (4, None), (5, 50)]
    assert collect_tuples(store.read(tables.SKUS), "sku_id", "product_id") == [
        (10, 1),
        (21, 1),
        (50, 5),
    ]
    assert collect_tuples(store.read(tables.WAREHOUSES), "stock_id") == [
        (1,),
        (3,),
        (4,),
    ]
    assert collect_tuples(store.read(tables.STOCK_ROWS)) == [
        (10, 1, 1, 7),
        (21, 3, 1, 7),
    ]


def test_deduplication_reconciles_row_counts_and_is_idempotent(spark, data_dir):
    store = Snapshot(spark, data_dir).store(*tables.CATALOG_TABLES)
    merge_duplicates(store)
    actions = collect_tuples(store.read(MERGES), "table_name", "action")
    for table in tables.CATALOG_TABLES:
        merged_count = actions.count((table.name, "merged"))
        assert store.read(table).count() + merged_count == len(load(data_dir, table))
    for table in (tables.PRODUCTS, tables.WAREHOUSES):
        deduplicated_ids = sorted(
            filter(
                None,
                (
                    normalize_external_id(row["id_1c"])
                    for row in collect_dicts(store.read(table))
                ),
            )
        )
        assert deduplicated_ids == sorted(
            {normalize_external_id(row["id_1c"]) for row in load(data_dir, table)}
            - {None, ""}
        )
    stock_keys = collect_tuples(store.read(tables.STOCK_ROWS), "sku_id", "stock_id")
    assert len(stock_keys) == len(set(stock_keys))

    merge_duplicates(store)
    assert store.read(MERGES).count() == len(actions)
