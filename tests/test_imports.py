"""End-to-end tests for imports from an inbox folder. All feeds, including malformed ones, are synthetic."""

import json
import os
from contextlib import ExitStack
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from stockweave import cli, tables
from stockweave.feeds import FLAG_FEED, STOCK_FEED, WAREHOUSE_FEED
from stockweave.plans import imports
from stockweave.plans.imports import import_new_entries, import_inbox
from stockweave.plans.syncs import RunOptions
from stockweave.queries.stock_log import product_stock_card
from stockweave.session import run_concurrently, session_settings
from stockweave.sources.inbox import open_inbox
from stockweave.sources.store import MissingTable, TableStore
from tests.helpers import collect_dicts, make_df, publish, collect_tuples

RUN_OPTIONS = RunOptions(run_time=datetime(2025, 2, 1))
NINE = Decimal(9)
STOCK_XML_TEMPLATE = """<data><Reset>{reset}</Reset>
  <line product_id_1c="p1"><price>100</price><total_quantity>8</total_quantity><stocks>
    <stock stock_id_1c="s1" Quantity="5"/><stock stock_id_1c="s2" Quantity="0"/>
    <stock stock_id_1c="s3"/><stock stock_id_1c="sx" Quantity="2"/></stocks></line>
  <line product_id_1c="p2"><price/></line>
  <line product_id_1c="p3"><price>50</price><stocks>
    <stock stock_id_1c="s2" Quantity="1"/><stock stock_id_1c="s1" Quantity="oops"/>
    <stock stock_id_1c="s3" Quantity="4"/></stocks></line>
  <line product_id_1c="v4"><price>20</price><total_quantity>1</total_quantity></line>
</data>"""


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box+1"
    folder.mkdir()
    return folder


@pytest.fixture
def shop(store):
    external_ids = ["p1", "p2", "p3", None]
    publish(
        store,
        tables.PRODUCTS,
        *((n, i, 10 * n, *[NINE] * 5) for n, i in enumerate(external_ids, 1)),
    )
    skus = [
        (10 * n, n, i or "v4", NINE, NINE, NINE, 0)
        for n, i in enumerate(external_ids, 1)
    ]
    publish(store, tables.SKUS, *skus)
    publish(
        store,
        tables.WAREHOUSES,
        (1, "s1", "Main"),
        (2, "s2", "North"),
        (3, "s3", "South"),
    )
    stock_rows = [
        (10, 1, 1, 2),
        (10, 3, 1, 4),
        (10, 99, 1, 1),
        (20, 1, 2, 6),
        (30, 1, 3, 8),
    ]
    publish(store, tables.STOCK_ROWS, *stock_rows)
    publish(
        store,
        tables.STOCK_LOG,
        {"log_id": 1, "logged_at": datetime(2024, 1, 31)},
        {"log_id": 2},
    )
    return store


def drop(inbox, relative_path, text):
    path = inbox / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return path


def build_flags_xml(delete=False, **flags):
    lines = "".join(
        f'<line id_1c="{product_id}" it_ya="{value}"/>'
        for product_id, value in flags.items()
    )
    return f'<data><info_update date="today"/><delete>{delete}</delete>{lines}</data>'


def read_report_statuses(store):
    return collect_tuples(
        store.read(tables.REPORTS), "delivery_id", "status", "fatal_error.error_type"
    )


def test_full_sync_treats_rejects_as_missing_and_preserves_stored_id_case(store, inbox):
    publish(store, tables.PRODUCT_FLAGS, ("a", 1), ("b", 1), ("c", 0), ("d", 1))
    drop(
        inbox,
        "1/prod_dop.xml",
        build_flags_xml(delete=True, a="true", B=" FALSE ", c="yes", e="true"),
    )
    import_inbox(store, str(inbox), RUN_OPTIONS, [FLAG_FEED])

    assert collect_tuples(store.read(tables.PRODUCT_FLAGS)) == [
        ("a", 1),
        ("b", 0),
        ("e", 1),
    ]
    (report,) = collect_dicts(store.read(tables.REPORTS))
    assert (report["status"], report["products_parsed"]) == ("completed_with_errors", 3)
    assert (report["info_update_date"], report["started_at"]) == (
        "today",
        "2025-02-01T00:00:00+03:00",
    )
    assert [report["metrics"][name] for name in tables.TABLE_COUNTERS] == [1, 1, 2]
    message = "Record 8: 'it_ya' is neither true nor false, got 'yes'"
    rejects = collect_tuples(
        store.read(tables.REJECTS), "record_no", "error_code", "message"
    )
    assert (report["rejected"], rejects) == (1, [(8, "invalid_boolean", message)])


def test_upsert_compares_rounded_prices_and_preserves_columns_not_in_feed(store, inbox):
    def build_stored_row(stock_id, price, change_rrc_date=None):
        return ("p1", stock_id, None, Decimal(price), 0, None, None, 0, change_rrc_date)

    def build_line_xml(stock_id, price, extra_attrs=""):
        id_attrs = f'product_id_1c="P1" stock_id_1c="{stock_id}"'
        return f'<line {id_attrs} price="{price}" it_rrc="false" arch="false" {extra_attrs}/>'

    change_rrc_date = date(2023, 6, 1)
    publish(
        store,
        tables.WAREHOUSE_PRICES,
        build_stored_row("s1", 10),
        build_stored_row("s2", 5, change_rrc_date),
        build_stored_row("s9", 7),
    )
    date_attr = 'edit_date="2024-01-05T23:30:00-05:00"'
    drop(
        inbox,
        "1/1/warehouses.xml",
        f"<d>{build_line_xml('s1', '10.004')}{build_line_xml('s2', 5, date_attr)}</d>",
    )
    drop(inbox, "1/2/warehouses.xml", f"<d>{build_line_xml('s3', '1.005')}</d>")
    import_inbox(store, str(inbox), RUN_OPTIONS, [WAREHOUSE_FEED])

    columns = "stock_id_1c", "product_id_1c", "price", "edit_date", "change_rrc_date"
    assert collect_tuples(store.read(tables.WAREHOUSE_PRICES), *columns) == [
        ("s1", "p1", 10, None, None),
        ("s2", "p1", 5, date(2024, 1, 5), change_rrc_date),
        ("s3", "P1", Decimal("1.01"), None, None),
        ("s9", "p1", 7, None, None),
    ]
    metric_columns = (f"metrics.{name}" for name in tables.TABLE_COUNTERS)
    assert collect_tuples(store.read(tables.REPORTS), *metric_columns) == [(1, 1, 0)]


@pytest.mark.parametrize(
    "reset, products, skus, more_stock, counters",
    [
        (True, [100, 0, 0, 0], [100, 0, 0, 0], [], (2, 3, 4, 2, 2, 2)),
        (
            False,
            [100, 0, 9, 9],
            [100, 0, 9, 20],
            [(30, 1, 3, 8), (30, 2, 3, 1)],
            (2, 3, 4, 0, 0, 0),
        ),
    ],
)
def test_stock_feed_updates_catalog_and_logs_changes(
    shop, inbox, reset, products, skus, more_stock, counters
):
    drop(inbox, "1/stock_prices.xml", STOCK_XML_TEMPLATE.format(reset=reset))
    import_inbox(shop, str(inbox), replace(RUN_OPTIONS, log_changes=True), [STOCK_FEED])

    assert [
        p
        for _, p in collect_tuples(
            shop.read(tables.PRODUCTS), "product_id", "max_price"
        )
    ] == products
    assert [
        p for _, p in collect_tuples(shop.read(tables.SKUS), "sku_id", "primary_price")
    ] == skus
    expected_stock = [(10, 1, 1, 5), (10, 2, 1, 0), (10, 99, 1, 1), *more_stock]
    assert collect_tuples(shop.read(tables.STOCK_ROWS)) == expected_stock
    metric_columns = (f"metrics.{name}" for name in tables.CATALOG_COUNTERS)
    assert collect_tuples(shop.read(tables.REPORTS), *metric_columns) == [counters]
    assert collect_tuples(shop.read(tables.STOCK_LOG), "log_id") == [(2,), (3,), (4,)]
    stock_card = collect_tuples(
        product_stock_card(shop.spark, shop.root),
        "log_id",
        "product_id",
        "running_change",
    )
    assert stock_card == [(3, 1, 3), (4, 3, 1)]
    changes = collect_tuples(
        shop.read(tables.STOCK_CHANGES), "sku_id", "stock_name", "diff_count"
    )
    assert changes == [(10, "Main", 3), (30, "North", 1)]


def test_invalid_feeds_are_not_applied_and_do_not_block_later_deliveries(store, inbox):
    publish(store, tables.PRODUCT_FLAGS, ("a", 1))
    drop(inbox, "1/prod_dop.xml", build_flags_xml(delete=True, b="true")[:-7])
    drop(inbox, "2/1/prod_dop.xml", build_flags_xml(delete=True, b="true", c="maybe"))
    drop(inbox, "2/2/prod_dop.xml", "")
    drop(inbox, "3/prod_dop.xml", build_flags_xml(delete=True, b="true", B="true"))
    drop(inbox, "4/prod_dop.xml", build_flags_xml(delete=True, **{"b" * 37: "true"}))
    drop(inbox, "5/prod_dop.xml", build_flags_xml(delete=True))
    drop(inbox, "6/prod_dop.xml", build_flags_xml(delete=True, b="maybe"))
    drop(inbox, "10/prod_dop.xml", build_flags_xml(z="false"))
    drop(inbox, "10/other (1).xml", "not even XML")
    drop(inbox, "10/prod_dop.xml.tmp", build_flags_xml(delete=True, y="true"))
    import_inbox(
        store, str(inbox), replace(RUN_OPTIONS, deliveries_per_pass=4), [FLAG_FEED]
    )

    assert collect_tuples(store.read(tables.PRODUCT_FLAGS)) == [("a", 1), ("z", 0)]
    assert read_report_statuses(store) == [
        (1, "failed", "malformed"),
        (2, "failed", "malformed"),
        (3, "failed", "duplicate_key"),
        (4, "failed", "misfit"),
        (5, "success", None),
        (6, "completed_with_errors", None),
        (10, "success", None),
    ]
    assert collect_tuples(store.read(tables.REJECTS), "delivery_id") == [(6,)]
    assert collect_tuples(
        store.read(tables.DISPOSITIONS), "delivery_id", "disposition"
    ) == [
        *((delivery_id, "failed") for delivery_id in (1, 2, 2, 3, 4)),
        *((5, "consumed"), (6, "failed"), (10, "consumed"), (10, "unknown")),
    ]


def test_every_xml_file_including_part_files_gets_one_disposition(store, inbox):
    publish(store, tables.PRODUCT_FLAGS, *((product_id, 1) for product_id in "abcde"))
    drop(
        inbox, "2/prod_dop.xml/1.xml", build_flags_xml(delete=True, a="true", b="true")
    )
    drop(inbox, "2/prod_dop.xml/part-2.xml", build_flags_xml(c="true"))
    drop(inbox, "2/prod_dop.xml/more/REST.XML", build_flags_xml(d="true"))
    drop(inbox, "2025-01-31/prod_dop.xml", build_flags_xml(delete=True, x="true"))
    import_inbox(store, str(inbox), RUN_OPTIONS)
    drop(inbox, "2/prod_dop.xml/3.xml", build_flags_xml(y="true"))
    drop(inbox, "2/late.xml", "")
    for _ in range(2):
        import_inbox(store, str(inbox), RUN_OPTIONS)

    assert collect_tuples(store.read(tables.PRODUCT_FLAGS)) == [
        (product_id, 1) for product_id in "abcd"
    ]
    assert collect_tuples(
        store.read(tables.DISPOSITIONS), "location", "disposition"
    ) == [
        ("2/late.xml", "unknown"),
        ("2/prod_dop.xml/1.xml", "consumed"),
        ("2/prod_dop.xml/3.xml", "failed"),
        ("2/prod_dop.xml/more/REST.XML", "consumed"),
        ("2/prod_dop.xml/part-2.xml", "consumed"),
        ("2025-01-31/prod_dop.xml", "unknown"),
    ]


def test_imports_out_of_order_delivery_after_many_higher_ids(store, inbox):
    for start_id in range(10**12, 10**12 + 1500, 500):
        store.publish(handled={"flags": range(start_id, start_id + 500)})
    drop(inbox, "105/prod_dop.xml", build_flags_xml(a="true"))
    drop(inbox, f"{10**12}/prod_dop.xml", build_flags_xml(b="true"))
    import_inbox(store, str(inbox), RUN_OPTIONS)
    assert collect_tuples(store.read(tables.PRODUCT_FLAGS)) == [("a", 1)]


def test_processed_delivery_folders_are_rescanned_only_when_touched(store, inbox):
    drop(inbox, "1/prod_dop.xml", build_flags_xml(a="true"))
    import_new_entries(store, str(inbox), RUN_OPTIONS)
    drop(inbox, "1/late.xml", "<a/>")
    version = store.version
    import_new_entries(store, str(inbox), RUN_OPTIONS)
    assert store.version == version
    drop(inbox, "odd [name].xml", "<a/>")
    import_new_entries(store, str(inbox), RUN_OPTIONS, touched=["1"])
    locations = collect_tuples(store.read(tables.DISPOSITIONS), "location")
    assert locations == [("1/late.xml",), ("1/prod_dop.xml",), ("odd [name].xml",)]


def test_numeric_overflow_fails_only_the_affected_feed(shop, inbox):
    for delivery_id, fragment in enumerate(
        ("<price>100", "<total_quantity>8", 'Quantity="5'), 1
    ):
        xml = STOCK_XML_TEMPLATE.format(reset=False).replace(
            fragment, f"{fragment}e2147483647"
        )
        drop(inbox, f"{delivery_id}/stock_prices.xml", xml)
    drop(inbox, "4/stock_prices.xml", STOCK_XML_TEMPLATE.format(reset=False))
    import_inbox(shop, str(inbox), RUN_OPTIONS)
    expected_failures = [(delivery_id, "failed", "misfit") for delivery_id in (1, 2, 3)]
    assert read_report_statuses(shop) == [
        *expected_failures,
        (4, "completed_with_errors", None),
    ]


def test_partial_delivery_reads_and_rewrites_only_affected_buckets(
    spark, store, inbox, monkeypatch
):
    def import_delivery(delivery_id, **flags):
        drop(inbox, f"{delivery_id}/prod_dop.xml", build_flags_xml(**flags))
        scanned_folders.clear()
        import_inbox(
            store, str(inbox), replace(RUN_OPTIONS, bucket_bytes=1000), [FLAG_FEED]
        )
        return set(store.folders(tables.PRODUCT_FLAGS.name))

    def spy_read(table, folders=None, original_read=store.read):
        if table is tables.PRODUCT_FLAGS:
            scanned_folders.update(
                store.folders(table.name) if folders is None else folders
            )
        return original_read(table, folders)

    scanned_folders = set()
    monkeypatch.setattr(store, "read", spy_read)
    initial_folders = import_delivery(
        1, **{f"p{number}": "true" for number in range(500)}
    )
    unused_folders = store.unused_folders()
    assert (
        len(initial_folders) > 3
        and spark.read.parquet(*initial_folders).columns == tables.PRODUCT_FLAGS.columns
    )
    assert (
        import_delivery(2, p7="true", P8="true") == initial_folders
        and store.unused_folders() == unused_folders
    )
    replaced_folders = initial_folders - import_delivery(3, P7="false")
    assert len(replaced_folders) == 1 and scanned_folders == replaced_folders
    import_delivery(4, new="true", p9="false")
    expected = {f"p{number}": int(number not in (7, 9)) for number in range(500)} | {
        "new": 1
    }
    assert collect_tuples(store.read(tables.PRODUCT_FLAGS)) == sorted(expected.items())


def test_unexpected_error_is_reported_and_feed_is_retried_on_next_run(
    store, inbox, request
):
    drop(inbox, "1/stock_prices.xml", STOCK_XML_TEMPLATE.format(reset=True))
    drop(inbox, "1/prod_dop.xml", build_flags_xml(a="true"))
    with pytest.raises(MissingTable):
        import_inbox(store, str(inbox), RUN_OPTIONS)
    assert (store.handled("flags"), store.handled("stock")) == ([1], [])
    assert cli.main(["trim-log", "--tables", store.root]) == 1
    ((error,),) = collect_tuples(
        store.read(tables.REPORTS).filter("status = 'failed'"), "fatal_error"
    )
    assert error["error_type"] == "MissingTable" and error["traceback"].startswith(
        "Traceback"
    )

    import_inbox(request.getfixturevalue("shop"), str(inbox), RUN_OPTIONS)
    assert store.handled("stock") == [1]


def test_failed_publish_rewrites_only_dependent_outputs(shop, inbox, monkeypatch):
    def failing_publish(*args, handled=None, original_publish=shop.publish, **kwargs):
        if handled == {"stock": [1]}:
            raise OSError("no storage")
        original_publish(*args, handled=handled, **kwargs)

    def spy_write_parts(table, *args, original_write_parts=shop.write_parts):
        written_tables.append(table)
        return original_write_parts(table, *args)

    written_tables = []
    monkeypatch.setattr(shop, "publish", failing_publish)
    monkeypatch.setattr(shop, "write_parts", spy_write_parts)
    for delivery_id in (1, 2):
        drop(
            inbox,
            f"{delivery_id}/stock_prices.xml",
            STOCK_XML_TEMPLATE.format(reset=False),
        )
    with pytest.raises(OSError, match="no storage"):
        import_inbox(shop, str(inbox), RUN_OPTIONS)

    assert list(
        map(
            written_tables.count,
            (tables.STOCK_LOG, tables.REJECTS, tables.DISPOSITIONS),
        )
    ) == [1, 1, 1]
    assert collect_tuples(shop.read(tables.STOCK_LOG), "log_id") == [(2,)]
    assert collect_tuples(shop.read(tables.REJECTS), "delivery_id") == [(2,)]
    assert collect_tuples(shop.read(tables.DISPOSITIONS), "delivery_id") == [(1,), (2,)]


def test_crash_before_publish_commits_nothing_and_restart_recovers(spark, shop, inbox):
    class CrashingStore(TableStore):
        def publish(self, *_, **__):
            raise InterruptedError

    drop(inbox, "1/stock_prices.xml", STOCK_XML_TEMPLATE.format(reset=True))
    with pytest.raises(InterruptedError):
        import_inbox(
            CrashingStore(spark, shop.root), str(inbox), RUN_OPTIONS, [STOCK_FEED]
        )
    restarted_store = TableStore(spark, shop.root)
    assert restarted_store.version == shop.version and restarted_store.unused_folders()

    for _ in range(2):
        import_inbox(restarted_store, str(inbox), RUN_OPTIONS, [STOCK_FEED])
        assert restarted_store.version == shop.version + 1
    assert restarted_store.read(tables.STOCK_ROWS).count() == 3
    assert read_report_statuses(restarted_store) == [(1, "completed_with_errors", None)]


def test_overwritten_top_level_file_is_a_new_delivery(store, inbox):
    for mtime, xml in (
        (1_000, build_flags_xml(a="true")),
        (2_000, build_flags_xml(a="false")),
    ):
        os.utime(drop(inbox, "prod_dop.xml", xml), (mtime, mtime))
        import_inbox(store, str(inbox), RUN_OPTIONS, [FLAG_FEED])
    assert collect_tuples(store.read(tables.PRODUCT_FLAGS)) == [("a", 0)]
    assert store.handled("flags") == [1_000_000, 2_000_000]


def test_inbox_includes_empty_files_and_uses_local_modification_times(spark, inbox):
    for relative_path, text in {
        "7/3/a b%20+.xml": "<a/>",
        "7/é.xml": "",
        "-8/many.xml/5.xml": "<b/>",
        "notes/x.xml": "<a/>",
        "notes/readme.txt": "no XML",
        "prod_dop.xml": "",
        "warehouses.xml/1.xml": "<c/>",
    }.items():
        os.utime(drop(inbox, relative_path, text), (60, 60))
    local_mtime = datetime(1970, 1, 1, 3, 1)
    files_df = open_inbox(spark, str(inbox)).read()
    assert collect_tuples(
        files_df, "delivery_id", "file_id", "file_name", "modified_at", "xml_bytes"
    ) == [
        (-8, 5, "many.xml", local_mtime, b"<b/>"),
        (7, 0, "é.xml", local_mtime, b""),
        (7, 3, "a b%20+.xml", local_mtime, b"<a/>"),
        (60_000, 0, "notes/x.xml", local_mtime, b"<a/>"),
        (60_000, 0, "prod_dop.xml", local_mtime, b""),
        (60_000, 0, "warehouses.xml/1.xml", local_mtime, b"<c/>"),
    ]


def test_small_files_are_packed_into_few_tasks(spark, inbox, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for number in range(50 * parallelism):
        drop(
            inbox,
            f"1/prod_dop.xml/{number}.xml",
            build_flags_xml(**{f"p{number}": "true"}),
        )
    source = open_inbox(spark, str(inbox))
    tracker = spark.sparkContext.statusTracker()

    def list_deliveries():
        spark.sparkContext.setJobGroup(str(inbox), "a look at the inbox")
        return source.deliveries()

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        assert run_concurrently(spark, list_deliveries) == [{"flags": [1]}]
        staged = imports.stage_feed(source.read(), FLAG_FEED, str(tmp_path))
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(inbox)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) <= 8
    assert (
        staged.records.count() == 50 * parallelism
        and len(staged.records.inputFiles()) <= parallelism + 1
    )


def test_overlapping_session_settings_restore_original_value_after_last_exit(spark):
    key = "spark.sql.files.openCostInBytes"
    original_value = spark.conf.get(key)
    with ExitStack() as stack:
        with session_settings(spark, {key: "64k"}):
            stack.enter_context(session_settings(spark, {key: "64k"}))
        assert spark.conf.get(key) == "64k"
    assert spark.conf.get(key) == original_value


def test_arrivals_stream_detects_files_without_extra_listing_job(
    spark, inbox, tmp_path
):
    for number in range(100):
        drop(inbox, f"7/prod_dop.xml/{number}.xml", build_flags_xml(a="true"))
    writer = (
        open_inbox(spark, str(inbox)).arrivals().writeStream.trigger(availableNow=True)
    )
    query = writer.start(
        str(tmp_path / "seen"), "parquet", checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert collect_tuples(spark.read.parquet(str(tmp_path / "seen"))) == [("7",)] * 100
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 1
    )


def test_run_analytics_include_import_reports(store, inbox, tmp_path):
    def run_cli_query(name, run_time, *columns):
        output_path = str(tmp_path / f"{name}-{run_time[:10]}")
        cli.main(
            [
                "query",
                "--tables",
                store.root,
                name,
                "--run-time",
                run_time,
                "--output",
                output_path,
            ]
        )
        return collect_tuples(store.spark.read.parquet(output_path), *columns)

    assert cli.main(["query", "--tables", store.root, "import_health_daily"]) == 1
    for delivery_id in (1, 2):
        drop(
            inbox,
            f"{delivery_id}/prod_dop.xml",
            build_flags_xml(a="true", b="1", c="2"),
        )
    cli.main(
        [
            "import",
            "--tables",
            store.root,
            "--inbox",
            str(inbox),
            "--run-time",
            "2020-05-05T12:00",
        ]
    )
    health_rows = run_cli_query(
        "import_health_daily", "2020-05-06", "run_date", "runs", "row_error_count"
    )
    assert health_rows == [(date(2020, 5, 5), 2, 4)]
    assert run_cli_query(
        "row_error_patterns", "2020-05-06", "error_count", "report_count"
    ) == [(4, 2)]
    assert [
        len(run_cli_query("report_retention", day))
        for day in ("2020-05-06", "2020-05-07")
    ] == [2, 0]


def test_cli_dry_run_does_not_write_target_table(spark, store, inbox, capsys):
    drop(inbox, "1/prod_dop.xml", build_flags_xml(twice="true", TWICE="false"))
    drop(inbox, "2/prod_dop.xml", build_flags_xml(again="true", AGAIN="false"))
    delivery_args = ["--tables", store.root, "--inbox", str(inbox), "--delivery", "1"]
    cli.main(["unpack", *delivery_args])
    for command in (
        ["faults", *delivery_args],
        ["query", "--tables", store.root, "duplicate_key_check"],
    ):
        cli.main(command)
        stdout = capsys.readouterr().out
        assert "twice" in stdout and "again" not in stdout
    assert tables.PRODUCT_FLAGS.name not in TableStore(spark, store.root)


def test_cli_end_to_end(spark, inbox, tmp_path, capsys):
    root, reports_dir, source_dir = (
        str(tmp_path / name) for name in ("tables", "reports", "given")
    )
    import_args = [
        "import",
        "--tables",
        root,
        "--inbox",
        str(inbox),
        "--reports",
        reports_dir,
    ]
    import_args += ["--run-time", "2025-01-31T21:00:00Z", "--site-id", "4"]
    assert cli.main(import_args) == 0
    assert not os.path.exists(root) and not os.path.exists(reports_dir)

    make_df(spark, tables.PRODUCT_FLAGS, ("old", 1)).write.parquet(source_dir)
    cli.main(["attach", "--tables", root, tables.PRODUCT_FLAGS.name, source_dir])
    cli.main(["init", "--tables", root, "--backup"])
    assert "product_flags backed_up" in capsys.readouterr().out

    drop(inbox, "1/prod_dop.xml", build_flags_xml(a="true", b="да"))
    cli.main(import_args)
    cli.main(["compact", "--tables", root])
    cli.main(["folders", "--tables", root, tables.PRODUCT_FLAGS.name])
    published_df = spark.read.parquet(*capsys.readouterr().out.splitlines())
    assert collect_tuples(published_df, "id_1c", "it_ya") == [("a", 1)]

    cli.main(["query", "--tables", root])
    assert "inventory_valuation" in capsys.readouterr().out
    cli.main(
        ["query", "--tables", root, "init_tables", "--output", str(tmp_path / "answer")]
    )
    result_df = spark.read.parquet(str(tmp_path / "answer")).filter(
        "table_name = 'product_flags'"
    )
    assert collect_tuples(result_df, "outcome", "table_rows", "backup_rows")[0] == (
        "backed_up",
        0,
        1,
    )
    assert collect_tuples(TableStore(spark, root).read(tables.PRODUCT_FLAGS)) == [
        ("a", 1)
    ]

    manifest = json.loads((tmp_path / "reports" / "current.json").read_text())
    contents = {
        kind: (tmp_path / "reports" / name).read_text("utf-8")
        for kind, (name,) in manifest.items()
    }
    (report,) = json.loads(contents["reports"])
    assert "да" in contents["row_errors"]
    assert (report["site_id"], report["fatal_error"]) == (4, None)
    assert report["started_at"] == "2025-02-01T00:00:00+03:00"
