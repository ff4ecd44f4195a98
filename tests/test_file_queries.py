"""Compare the XML file queries with a reference that parses each document in memory."""

from collections import Counter, defaultdict

from stockweave.feeds import FEEDS, STOCK_FEED, WAREHOUSE_FEED
from stockweave.plans.unpack import publish_lines
from stockweave.queries import files
from stockweave.queries.snapshot import Snapshot
from stockweave.tables import FEED_FILES
from tests.brute_force import (
    inbox_batches,
    is_misfit,
    key_of,
    parse_xml,
    is_true_element,
    read_xml_records,
)
from tests.helpers import assert_query, assert_rows, load

FEED_FILE_NAMES = {feed.file_name for feed in FEEDS}
READ_FIELDS = {
    "prod_dop.xml": "@id_1c @it_ya",
    "warehouses.xml": "@product_id_1c @stock_id_1c @price @edit_date @load_price_date "
    "@change_price_date @it_rrc @arch",
    "stock_prices.xml": "@product_id_1c price total_quantity stocks",
}


def documents(data_dir):
    parsed = (
        (file, parse_xml(file["xml_bytes"])) for file in load(data_dir, FEED_FILES)
    )
    return [(file, root) for file, root in parsed if root is not None]


def records(data_dir, feed):
    feed_files = (
        file
        for file in load(data_dir, FEED_FILES)
        if file["file_name"] == feed.file_name
    )
    return [record for file in feed_files for record in read_xml_records(file, feed)]


def test_xml_integrity_check(spark, data_dir):
    result_df = files.xml_integrity_check(spark, data_dir)
    expected = [
        {**file, "well_formed": parse_xml(file["xml_bytes"]) is not None}
        for file in load(data_dir, FEED_FILES)
    ]
    assert_rows(
        result_df.drop("problem"),
        expected,
        ["file_id", "delivery_id", "file_name", "well_formed"],
    )
    assert all(bool(row.problem) != row.well_formed for row in result_df.collect())


def test_feed_headers(spark, data_dir):
    expected = [
        {
            "file_id": file["file_id"],
            "delete_flag": is_true_element(root.find(".//delete")),
            "reset_flag": is_true_element(root.find(".//Reset")),
            "info_update_date": next(root.iter("info_update"), {}).get("date") or None,
        }
        for file, root in documents(data_dir)
    ]
    assert_query(files.feed_headers, spark, data_dir, expected)


def test_xml_record_scan(spark, data_dir):
    assert_query(
        files.xml_record_scan, spark, data_dir, records(data_dir, WAREHOUSE_FEED)
    )


def test_xml_nested_scan(spark, data_dir):
    placeholder_entries = [(0, {"stock_id_1c": None, "quantity": None})]
    expected = [
        {**record, **entry, "entry_no": entry_no}
        for record in records(data_dir, STOCK_FEED)
        for entry_no, entry in list(enumerate(record["stocks"], 1))
        or placeholder_entries
    ]
    assert_query(files.xml_nested_scan, spark, data_dir, expected)


def test_feed_field_drift(spark, data_dir):
    field_counts = Counter(
        (file["delivery_id"], file["file_name"], name)
        for file, root in documents(data_dir)
        if file["file_name"] in FEED_FILE_NAMES
        for line in root.iter("line")
        for name in {f"@{name}" for name in line.attrib} | {child.tag for child in line}
    )
    expected = [
        {"delivery_id": delivery_id, "file_name": file_name, "field_name": name}
        | {"record_count": count, "expected": name in READ_FIELDS[file_name].split()}
        for (delivery_id, file_name, name), count in field_counts.items()
    ]
    assert_query(files.feed_field_drift, spark, data_dir, expected)


def test_file_disposition(spark, data_dir):
    expected = [
        {
            **file,
            "disposition": "unknown",
            "destination": f"unknown/{file['file_name']}",
        }
        for file in load(data_dir, FEED_FILES)
        if file["file_name"].endswith(".xml")
        and file["file_name"] not in FEED_FILE_NAMES
    ]
    for batch in inbox_batches(data_dir):
        consumed = batch.status == "success"
        for file in batch.files:
            failed_path = f"failed/{file['file_name'][:-4]}_{file['modified_at']:%Y%m%d_%H%M%S}.xml"
            outcome = ("consumed", None) if consumed else ("failed", failed_path)
            expected.append(
                {**file, "disposition": outcome[0], "destination": outcome[1]}
            )
    assert_query(files.file_disposition, spark, data_dir, expected)


def test_parsed_counts_per_file(spark, data_dir):
    expected = []
    for batch in inbox_batches(data_dir):
        rejects_by_file = Counter(reject["file_id"] for reject in batch.rejects)
        for file in batch.files:
            if record_count := len(list(read_xml_records(file, batch.feed))):
                reject_count = rejects_by_file[file["file_id"]]
                expected.append(
                    {
                        **file,
                        "products_parsed": record_count - reject_count,
                        "rejected": reject_count,
                    }
                )
    assert_query(files.parsed_counts, spark, data_dir, expected)


def test_empty_feed_guard(spark, data_dir):
    expected = [
        {**batch.report(), "verdict": batch.verdict, "claims_complete": batch.complete}
        for batch in inbox_batches(data_dir)
        if batch.verdict != "accepted"
    ]
    assert_query(files.empty_feed_guard, spark, data_dir, expected)


def test_fatal_feed_faults(spark, data_dir):
    faults_df = files.fatal_feed_faults(spark, data_dir).drop("problem")
    expected = []
    for batch in inbox_batches(data_dir):
        base_row = dict.fromkeys(faults_df.columns) | batch.report()
        occurrences_by_key = defaultdict(list)
        for file in batch.files:
            if parse_xml(file["xml_bytes"]) is None:
                expected.append({**base_row, **file, "fault": "malformed"})
        for row, record in batch.origins:
            occurrences_by_key[key_of(row)].append(
                (not is_misfit(row), record["file_id"], record["record_no"])
            )
        for key, occurrences in occurrences_by_key.items():
            fits_schema, file_id, record_no = min(occurrences)
            if not fits_schema or len(occurrences) > 1:
                fault = {
                    "fault": "duplicate_key" if fits_schema else "misfit",
                    "occurrences": len(occurrences),
                }
                fault |= dict(zip(("product_key", "warehouse_key"), (*key, "")))
                expected.append(
                    {**base_row, **fault, "file_id": file_id, "record_no": record_no}
                )
    location_columns = ["file_name", "delivery_id", "file_id", "record_no"]
    assert_rows(
        faults_df,
        expected,
        [*location_columns, "fault", "product_key", "warehouse_key", "occurrences"],
    )


def test_line_ids_are_sequential_across_well_formed_deliveries(spark, store, data_dir):
    publish_lines(store, Snapshot(spark, data_dir).read(FEED_FILES))
    for feed in FEEDS:
        well_formed = [
            batch
            for batch in inbox_batches(data_dir)
            if batch.feed is feed and not batch.malformed
        ]
        lines = [
            {**file, **line}
            for b in well_formed
            for file in b.files
            for line in read_xml_records(file, feed)
        ]
        expected = [{**line, "line_id": n} for n, line in enumerate(lines, 1)]
        assert_rows(store.read(feed.lines), expected, feed.lines.columns)


def test_import_report(spark, data_dir):
    def get_export_date(batch):
        roots = (parse_xml(file["xml_bytes"]) for file in batch.files)
        tags = (
            tag
            for root in roots
            if root is not None
            for tag in root.iter("info_update")
        )
        return next(tags, {}).get("date") or None

    expected = [
        {
            **batch.report(),
            "info_update_date": get_export_date(batch),
            "first_rejected_record": (
                batch.rejects[0]["record_no"] if batch.report()["rejected"] else None
            ),
            "error_type": batch.verdict if batch.status == "failed" else None,
        }
        for batch in inbox_batches(data_dir)
    ]
    assert_query(files.import_report, spark, data_dir, expected)
