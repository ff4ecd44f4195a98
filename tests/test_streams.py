"""Test that record streams produce the same tables regardless of row order and batching."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from stockweave import cli, tables
from stockweave.sources.store import TableStore, get_partition_value
from stockweave.streaming import records
from stockweave.streaming.upserts import LiveTable
from tests.helpers import make_df, collect_tuples


@pytest.fixture
def arrive(spark, store, tmp_path):
    """Return a helper that appends source rows and runs a stream from its checkpoint until it catches up."""
    source_dir = str(tmp_path / "arrivals")

    def append_and_process(start_queries, table, *rows, store_cls=TableStore):
        make_df(spark, table, *rows).coalesce(1).write.mode("append").parquet(
            source_dir
        )
        for query in start_queries(
            records.read_parquet_stream(spark, table, source_dir),
            store_cls(spark, store.root),
        ):
            query.awaitTermination()
        return TableStore(spark, store.root)

    return append_and_process


def make_log_entry(log_id, month, after_count, diff_count):
    counts = {"after_count": Decimal(after_count), "diff_count": Decimal(diff_count)}
    return {
        "log_id": log_id,
        "sku_id": 1,
        "stock_id": 2,
        "logged_at": datetime(2024, month, 1),
        **counts,
    }


def test_late_record_is_counted_without_overwriting_latest_price(
    spark, arrive, tmp_path
):
    quarantine_dir = str(tmp_path / "quarantine")
    start_queries = partial(records.follow_latest_prices, quarantine=quarantine_dir)
    arrive(start_queries, tables.STOCK_LINES, (5, 2, "P ", "20"), (6, 2, "p", "1e20"))
    store = arrive(
        start_queries, tables.STOCK_LINES, (9, 1, "p", "10"), (7, 3, "p", "n/a")
    )
    assert collect_tuples(records.LATEST_PRICES.read(store)) == [("p", 2, 5, 20, 0, 2)]
    quarantined_rows = collect_tuples(
        spark.read.parquet(quarantine_dir), "line_id", "price", "problem"
    )
    assert quarantined_rows == [(6, "1e20", "overflow"), (7, "n/a", "invalid_decimal")]


def test_late_entry_does_not_overwrite_newer_stock_level(arrive):
    arrive(records.follow_stock_levels, tables.STOCK_LOG, make_log_entry(1, 6, 7, 1))
    store = arrive(
        records.follow_stock_levels, tables.STOCK_LOG, make_log_entry(2, 1, 3, 1)
    )
    assert collect_tuples(
        records.STOCK_LEVELS.read(store), "quantity", "last_log_id"
    ) == [(7, 1)]


def test_duplicates_count_once_and_unchanged_days_are_not_rewritten(arrive):
    start_queries = records.follow_daily_movements
    table_name = records.DAILY_MOVEMENTS.name
    initial_folders = arrive(
        start_queries, tables.STOCK_LOG, make_log_entry(1, 12, 0, 5)
    ).folders(table_name)
    store = arrive(
        start_queries,
        tables.STOCK_LOG,
        make_log_entry(1, 12, 0, 5),
        make_log_entry(2, 1, 0, -3),
    )
    assert collect_tuples(records.DAILY_MOVEMENTS.read(store)) == [
        (2, date(2024, 1, 1), 1, 0, 3),
        (2, date(2024, 12, 1), 1, 5, 0),
    ]
    assert set(initial_folders) < set(store.folders(table_name))


def test_batch_replay_after_crash_is_idempotent(arrive):
    class CrashAfterPublishStore(TableStore):
        def publish(self, replace):
            super().publish(replace)
            if any(replace.values()):
                raise InterruptedError

    valid_row = (1, 1, "p", "W", "1", None, None, None, "true", "true")
    start_queries = records.follow_reject_shares
    with pytest.raises(StreamingQueryException):
        arrive(
            start_queries,
            tables.WAREHOUSE_LINES,
            valid_row,
            store_cls=CrashAfterPublishStore,
        )
    store = arrive(
        start_queries, tables.WAREHOUSE_LINES, (2, 1, "p", "w "), (3, 1, "p")
    )
    assert collect_tuples(records.REJECT_SHARES.read(store)) == [
        (1, "", 1, 1, 1.0),
        (1, "w", 2, 1, 0.5),
    ]


def test_cli_streams_and_syncs_parquet_records(spark, store, tmp_path):
    source_dir = str(tmp_path / "lines")
    valid_row = (1, 1, "p", "W", "1", None, None, None, "true", "true")
    make_df(spark, tables.WAREHOUSE_LINES, valid_row, (2, 1, "q", "w")).write.parquet(
        source_dir
    )
    cli.main(
        ["follow", "--tables", store.root, "reject_shares", source_dir, "--every", "0"]
    )
    cli.main(
        ["sync-lines", "--tables", store.root, "warehouses", source_dir, "--complete"]
    )
    store = TableStore(spark, store.root)
    assert collect_tuples(records.REJECT_SHARES.read(store)) == [(1, "w", 2, 1, 0.5)]
    assert collect_tuples(
        store.read(tables.WAREHOUSE_PRICES), "stock_id_1c", "price"
    ) == [("W", 1)]


def test_tiered_compaction_keeps_latest_row_per_key(spark, store):
    live_table = LiveTable(tables.WAREHOUSES, folders_per_tier=2)
    expected = {}
    store.publish(replace={live_table.name: []})
    for batch_id, name in enumerate(["z", None, "a", "m", "b"]):
        rows = {key: (key, None, name) for key in (0, batch_id % 3 + 1)}
        live_table.upsert(store, make_df(spark, tables.WAREHOUSES, *rows.values()))
        expected |= rows
        assert collect_tuples(live_table.read(store)) == sorted(expected.values())
    assert [
        get_partition_value(folder) for folder in store.folders(live_table.name)
    ] == ["2", "0"]


def test_hot_key_duplicates_are_reduced_before_shuffle(spark):
    log_df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS log_id"
    )
    reduced_df = records._drop_nearby_duplicates(log_df)
    assert (
        reduced_df.filter("log_id = 0").count() < 10
        and reduced_df.distinct().count() == 60_001
    )
