"""Small test cases with hand-computed results, covering ties, nulls, duplicates and boundary values."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from stockweave import tables
from stockweave.operators.verdicts import WITH_ERRORS
from stockweave.queries import catalog, files, records, runs, stock_log, syncs
from tests.helpers import SNAPSHOT_TABLES, make_df, collect_tuples


def make_warehouse_line(
    line_id, delivery_id, product_id, warehouse_id, price, edit_date=None
):
    return (
        line_id,
        delivery_id,
        product_id,
        warehouse_id,
        price,
        edit_date,
        None,
        None,
        "false",
        "false",
    )


def make_stored_price(product_id, warehouse_id, price, edit_date=None, arch=0):
    return product_id, warehouse_id, edit_date, Decimal(price), 0, None, None, arch


def make_stock_line(line_id, delivery_id, product_id, total_quantity, **quantities):
    entries = [
        {"stock_id_1c": stock_id, "quantity": quantity}
        for stock_id, quantity in quantities.items()
    ]
    return line_id, delivery_id, product_id, "1", total_quantity, entries


def make_log_entry(log_id, before_count, after_count, diff_count, logged_at, sku_id=10):
    return (
        log_id,
        1,
        sku_id,
        1,
        None,
        before_count,
        after_count,
        diff_count,
        None,
        None,
        logged_at,
    )


def report(
    report_id,
    status,
    started_at,
    finished_at,
    record_count=None,
    exported_at=None,
    errors=None,
    fatal=None,
):
    row_errors = errors and [{"message": message} for message in errors]
    fatal_error = fatal and {"error_type": fatal}
    return (
        report_id,
        1,
        "f",
        status,
        exported_at,
        started_at,
        finished_at,
        record_count,
        None,
        row_errors,
        fatal_error,
    )


JAN_5, JAN_9 = date(2024, 1, 5), date(2024, 1, 9)
LAST_SECOND = datetime(2024, 1, 31, 23, 59, 59)
YEAR_AGO = datetime(2024, 2, 1)
APRIL = datetime(2024, 4, 1)
ERRORS = ["Row 6:  bad", "Row 77: bad", None]
SNAPSHOT = {
    tables.WAREHOUSE_PRICES.name: [
        make_stored_price("a", "w1", 10, JAN_9),
        make_stored_price("a", "w2", 50),
        make_stored_price("A ", "w3", "1.99"),
        make_stored_price("b", "w1", 7, arch=1),
    ],
    tables.WAREHOUSE_LINES.name: [
        make_warehouse_line(1, 1, "A", "w1", "10.004", "2024-01-09"),
        make_warehouse_line(2, 1, "a", "w2", "oops"),
        make_warehouse_line(3, 1, "c", "w1", "3"),
        # This delivery contains a duplicate key, so the whole delivery is rejected.
        make_warehouse_line(4, 2, "a", "w1", "1", "2030-01-01"),
        make_warehouse_line(5, 2, "a ", "W1", "1"),
        make_warehouse_line(6, 3, "a", "w1", "10.005", "2024-01-05"),
        make_warehouse_line(7, 3, "C", "w1", "3.00"),
    ],
    tables.STOCK_LINES.name: [
        make_stock_line(1, 1, "a", "5", s1="5", s2="0"),
        make_stock_line(2, 1, "b", "oops", s1="1"),
        make_stock_line(3, 2, "A", None, s1="4.0004", s9="-1"),
        make_stock_line(4, 2, "xyz", "0", s1=""),
        make_stock_line(5, 3, "a", "1e12"),
    ],
    tables.FLAG_LINES.name: [(1, 1, "a", "yes")],
    tables.PRODUCT_FLAGS.name: [("a", 0), ("A", 1)],
    tables.PRODUCTS.name: [
        (1, "a", 10, 9),
        (2, "A ", 10),
        (3, "b", None),
        (4, " ", 10),
        (5, "xyzz", 10),
    ],
    tables.SKUS.name: [
        (10, 1, "a", 2, None, 3),
        (11, 2, "b", None, None, None),
        (12, 99, None, 0, None, 1),
    ],
    tables.WAREHOUSES.name: [(1, "s1", "Main"), (2, "s2", "North")],
    tables.STOCK_ROWS.name: [(10, 1, 1, 5), (10, 7, 1, -2), (11, 1, 3, 4)],
    tables.STOCK_LOG.name: [
        make_log_entry(1, None, 3, 3, LAST_SECOND),
        make_log_entry(3, 0, -1, -1, YEAR_AGO),
        *[make_log_entry(2, 3, 0, -3, YEAR_AGO)] * 2,
        make_log_entry(4, 2, 6, None, APRIL),
        make_log_entry(5, 0, 9, 9, None, sku_id=11),
    ],
    tables.REPORT_ARCHIVE.name: [
        report(
            1,
            "success",
            "2025-01-30T23:59:50",
            "2025-01-30T21:00Z",
            100,
            "2025-01-30T10:00",
        ),
        *[report(2, "failed", None, "2025-01-31T00:00:01", errors=ERRORS, fatal="Cut")]
        * 2,
        report(3, "failed", "2025-01-31T09:00", "2025-01-31T00:00:01"),
        report(
            4,
            WITH_ERRORS,
            "2025-01-31T00:01",
            "2025-01-31T00:01:30",
            300,
            "2025-01-30T06:00Z",
        ),
        report(5, "success", None, "yesterday", 5, errors=[" Row 8: bad"]),
    ],
    tables.FEED_FILES.name: [
        (file_id, delivery_id, name, APRIL, content)
        for file_id, delivery_id, name, content in [
            (1, 2, "a.xml", b"<a/>"),
            (2, 1, "a.xml", b"<a/>"),
            (3, 2, "b.xml", b"<a/>"),
            (4, 1, "c.xml", b""),
            (5, 2, "c.xml", b""),
        ]
    ],
}
EXPECTED_RESULTS = {
    syncs.warehouse_change_preview: [
        (1, "A ", "w3", "missing", None, Decimal("1.99"), None),
        (1, "a", "w2", "missing", None, 50, None),
        (1, "b", "w1", "missing", None, 7, None),
        (1, "c", "w1", "insert", None, None, 3),
        (3, "A ", "w3", "missing", None, Decimal("1.99"), None),
        (3, "C", "w1", "insert", None, None, 3),
        (3, "a", "w1", "update", "edit_date,price", 10, Decimal("10.01")),
        (3, "a", "w2", "missing", None, 50, None),
        (3, "b", "w1", "missing", None, 7, None),
    ],
    syncs.delete_impact_preview: [
        *((1, "w1", 2, 1, 0, 0.5), (1, "w2", 1, 1, 1, 1), (1, "w3", 1, 1, 0, 1)),
        *((3, "w1", 2, 1, 0, 0.5), (3, "w2", 1, 1, 0, 1), (3, "w3", 1, 1, 0, 1)),
    ],
    syncs.reset_impact_preview: [
        *(
            (1, 3, "rejected", 0, 1, 4),
            (1, 4, "no_id", 0, 0, 0),
            (1, 5, "absent", 0, 0, 0),
        ),
        *(
            (2, 3, "absent", 0, 1, 4),
            (2, 4, "no_id", 0, 0, 0),
            (2, 5, "absent", 0, 0, 0),
        ),
    ],
    syncs.stale_price_overwrites: [
        (6, 3, "a", "w1", Decimal("10.01"), JAN_5, JAN_9, 4)
    ],
    syncs.stock_key_resolution: [
        *((1, 10, 1, 1, 5), (1, 10, 1, 2, 5), (1, 10, 2, 1, 0), (1, 10, 2, 2, 0)),
        *((2, 10, 1, 1, 4), (2, 10, 1, 2, 4)),
    ],
    records.warehouse_price_history: [
        ("a", "w1", 1, 3, 10, 0, 0),
        ("a", "w1", 3, None, Decimal("10.01"), 0, 0),
        ("c", "w1", 1, None, 3, 0, 0),
    ],
    records.stock_feed_delta: [
        (2, "a", "s1", 1, "changed", 5, 4),
        (2, "a", "s2", 1, "removed", 0, None),
        (2, "a", "s9", 1, "added", None, -1),
    ],
    records.total_quantity_mismatch: [(3, 2, "A", 0, 2, 3, -3)],
    records.duplicate_key_check: [("warehouses", 2, "a", "w1", 2, 4, 5)],
    records.schema_misfits: [("stock", 5, 0, "total_quantity", 3, "overflow", "1e12")],
    records.feed_preflight: [
        ("flags", 1, 1, 0, 1, 0, "empty", "completed_with_errors"),
        ("stock", 1, 2, 1, 1, 2, "accepted", "completed_with_errors"),
        ("stock", 2, 2, 2, 0, 2, "accepted", "success"),
        ("stock", 3, 1, 1, 0, 0, "misfit", "failed"),
        ("warehouses", 1, 3, 2, 1, 0, "accepted", "completed_with_errors"),
        ("warehouses", 2, 2, 2, 0, 0, "duplicate_key", "failed"),
        ("warehouses", 3, 2, 2, 0, 0, "accepted", "success"),
    ],
    catalog.product_offer_table: [
        (1, 9, 1, 3, Decimal("1.99"), 50, 5, 1),
        (2, None, 1, 3, Decimal("1.99"), 50, 0, 0),
        (3, None, None, 0, None, None, 4, 1),
        (4, None, None, 0, None, None, 0, 0),
        (5, None, None, 0, None, None, 0, 0),
    ],
    catalog.inventory_valuation: [
        (1, "Main", 2, 9, 10, 1),
        (2, "North", 0, 0, 0, 0),
        (7, None, 0, 0, 0, 0),
    ],
    # A price of exactly five times the median is not an outlier, but one just under a fifth of it is.
    catalog.warehouse_price_outliers: [("A ", "w3", Decimal("1.99"), 10, 3)],
    catalog.catalog_duplicate_ids: [("shop_product", "a", 2, 2, 1, 2)],
    catalog.catalog_broken_links: [
        ("product_without_default_sku", 3, None, None),
        ("sku_without_product", 99, 12, None),
        ("stock_product_differs", 3, 11, 1),
        ("stock_without_warehouse", 1, 10, 7),
    ],
    catalog.product_identity_clusters: [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ],
    catalog.sku_quantity_reconciliation: [
        (11, 2, None, 1, 4, -4),
        (12, 99, 1, 0, 0, 1),
    ],
    catalog.unmatched_feed_ids: [
        ("no_product", "xyz", 1, 2, 2),
        ("no_sku", "xyz", 1, 2, 2),
        ("no_warehouse", "s9", 1, 2, 2),
    ],
    catalog.unmatched_id_suggestions: [("xyz", 5, "xyzz")],
    stock_log.month_end_stock: [
        (1, date(2024, 1, 1), 1, 1, 3),
        (1, date(2024, 2, 1), 1, 0, -1),
        (1, date(2024, 3, 1), 1, 0, -1),
        (1, date(2024, 4, 1), 1, 1, 6),
    ],
    stock_log.product_stock_card: [
        (1, 1, LAST_SECOND, 1, 3, 3),
        (2, 1, YEAR_AGO, 2, -3, 0),
        (3, 1, YEAR_AGO, 3, -1, -1),
        (4, 1, APRIL, 4, None, -1),
    ],
    stock_log.stock_log_reconciliation: [(10, 1, 4, 6, 5, -1)],
    stock_log.stock_log_gaps: [
        (4, "gap", 10, 1, -1, 2),
        (4, "wrong_diff", 10, 1, 4, None),
    ],
    stock_log.stockout_periods: [(2, 10, 1, YEAR_AGO, APRIL, 60 * 86_400, 2)],
    runs.import_health_daily: [(date(2025, 1, 31), "f", 4, 1, 1, 2, 400, 3, 30)],
    runs.import_outages: [(2, 1, "f", 2, "Cut", 4, 89)],
    runs.stale_feed_imports: [(4, 1, "f", "2025-01-30T06:00Z", 3600)],
    runs.row_error_patterns: [("f", "Row #: bad", 3, 2, 1)],
    runs.import_duration_model: [pytest.approx(("f", 2, 0, 0.1, 0), abs=1e-9)],
    files.resent_files: [(1, 2, "a.xml", 2, 1)],
}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("worked")
    for table in SNAPSHOT_TABLES:
        pq.write_table(
            make_df(spark, table, *SNAPSHOT[table.name]).toArrow(),
            snapshot_dir / f"{table.name}.parquet",
        )
    return str(snapshot_dir)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, worked, query):
    assert collect_tuples(query(spark, worked)) == EXPECTED_RESULTS[query]


def test_retention_keeps_log_rows_but_drops_reports_at_exact_cutoff(spark, worked):
    assert collect_tuples(stock_log.stock_log_retention(spark, worked), "log_id") == [
        (2,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_tuples(runs.report_retention(spark, worked), "report_id") == [
        (2,),
        (2,),
        (3,),
        (4,),
    ]


def test_quality_profile_assigns_each_value_to_one_category(spark, worked):
    profile = collect_tuples(records.field_quality_profile(spark, worked))
    assert len(profile) == 3 * 8
    assert {
        (1, "price", 0, 0, 0, 2, 1, "oops"),
        (1, "edit_date", 2, 0, 0, 1, 0, None),
    } < set(profile)
