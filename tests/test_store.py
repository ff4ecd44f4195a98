"""Tests for table publishing, backups and log retention."""

from itertools import batched

import pytest
from stockweave.session import session_settings
from stockweave.sources import scratch
from stockweave.sources.store import (
    LEDGER_PAGE_SIZE,
    MissingTable,
    StaleStoreError,
    TableStore,
)
from stockweave.tables import PRODUCT_FLAGS, STOCK_LOG, WAREHOUSE_PRICES
from tests.helpers import make_df, publish, collect_tuples


def reopen_store(store):
    return TableStore(store.spark, store.root)


def make_log_rows(*timestamps):
    return [
        {"log_id": log_id, "logged_at": timestamp}
        for log_id, timestamp in enumerate(timestamps)
    ]


def test_writes_are_not_visible_until_published(spark, store):
    publish(store, PRODUCT_FLAGS, ("a", 1))
    staged_folders = store.write(PRODUCT_FLAGS, make_df(spark, PRODUCT_FLAGS, ("b", 0)))
    reader = reopen_store(store)
    assert collect_tuples(reader.read(PRODUCT_FLAGS)) == [("a", 1)]
    assert reader.unused_folders() == staged_folders

    store.publish(replace={PRODUCT_FLAGS.name: staged_folders})
    assert collect_tuples(reader.read(PRODUCT_FLAGS)) == [("a", 1)]
    assert collect_tuples(reopen_store(store).read(PRODUCT_FLAGS)) == [("b", 0)]


def test_store_opens_at_latest_version(store):
    for version in range(1, 10):
        store.publish(handled={"flags": [version]})
        assert reopen_store(store).handled("flags") == list(range(1, version + 1))


def test_ledger_retains_all_deliveries_with_bounded_manifest_size(store, tmp_path):
    delivery_ids = list(range(10**12, 10**12 + 20 * LEDGER_PAGE_SIZE, 2))
    store.publish(handled={"flags": [104], "stock": [105]})
    for batch in batched(delivery_ids, 300):
        store.publish(handled={"flags": batch})

    lookup_ids = [
        104,
        105,
        delivery_ids[0],
        delivery_ids[0] + 1,
        delivery_ids[5000],
        delivery_ids[-1],
        delivery_ids[-1] + 1,
    ]
    assert reopen_store(store).unhandled("flags", lookup_ids) == [
        105,
        delivery_ids[0] + 1,
        delivery_ids[-1] + 1,
    ]
    assert reopen_store(store).handled("flags") == [104, *delivery_ids]
    assert collect_tuples(store.at(1).publications(), "source", "delivery_id") == [
        ("flags", 104),
        ("stock", 105),
    ]
    assert (
        max(path.stat().st_size for path in tmp_path.glob("store/manifests/*"))
        < 25 * LEDGER_PAGE_SIZE
    )


def test_stale_writer_cannot_overwrite_published_version(store):
    stale_writer = reopen_store(store)
    publish(store, PRODUCT_FLAGS, ("a", 1))
    with pytest.raises(StaleStoreError):
        publish(stale_writer, PRODUCT_FLAGS, ("b", 1))
    assert collect_tuples(reopen_store(store).read(PRODUCT_FLAGS)) == [("a", 1)]


def test_reading_missing_table_raises(store):
    with pytest.raises(MissingTable):
        store.read(PRODUCT_FLAGS)


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_folder(spark):
    shared_folder = scratch.get_shared_folder(spark)
    assert shared_folder == spark.conf.get("spark.checkpoint.dir")
    retained_df = scratch.materialize(spark.range(3))
    with scratch.temporary_folder(spark, "trial") as folder:
        assert folder.startswith(shared_folder)
        scratch.materialize(spark.range(3), folder)
    assert not scratch.FileSystem(spark, folder).exists(folder)
    assert retained_df.count() == 3


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "stockweave.trial": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("stockweave.trial", None) is None
