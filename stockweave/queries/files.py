"""Queries over the XML files in an inbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    posexplode_outer,
    struct,
)

from stockweave.analytics import inbox_audit
from stockweave.feeds import STOCK_FEED, WAREHOUSE_FEED, Feed
from stockweave.plans import triage
from stockweave.queries.snapshot import Snapshot
from stockweave.sources import xml_scan
from stockweave.sources.inbox import route_files
from stockweave.tables import DISPOSITIONS, FEED_FILES


def feed_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each XML file to a feed by file name, or to ``unknown``."""
    size_bytes = octet_length("xml_bytes").cast("bigint").alias("size_bytes")
    routed_df = route_files(_files(spark, data_dir))
    return routed_df.select(
        "file_id", "delivery_id", "file_name", "feed", size_bytes, "modified_at"
    )


def xml_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file is well-formed, to catch truncated files before they cause deletions."""
    return xml_scan.check_integrity(_files(spark, data_dir).drop("modified_at"))


def feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delete flag, Reset flag and export date of each well-formed file."""
    return xml_scan.scan_headers(_files(spark, data_dir).select("file_id", "xml_bytes"))


def xml_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, numbered records from well-formed warehouse files."""
    return _scan_feed_records(spark, data_dir, WAREHOUSE_FEED)


def xml_nested_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode raw records from well-formed stock files to one row per entry (``entry_no`` 0 if none)."""
    records_df = _scan_feed_records(spark, data_dir, STOCK_FEED)
    return records_df.select(
        "*", posexplode_outer("stocks").alias("index", "entry")
    ).select(
        "file_id",
        "record_no",
        coalesce(col("index") + 1, lit(0)).alias("entry_no"),
        "product_id_1c",
        "price",
        "total_quantity",
        "entry.*",
    )


def file_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each XML file's disposition: consumed, retained for inspection or set aside as unknown."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.store()
    triage.publish_dispositions(store, snapshot.read(FEED_FILES))
    return store.read(DISPOSITIONS).drop("location", "modified_at")


def import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each feed's report: status, export date, counts, first rejected record and fatal error."""
    reports_df, row_errors_df = triage.build_arrival_reports(_files(spark, data_dir))
    first_rejected = F.min(struct("file_id", "line_no")).line_no.alias(
        "first_rejected_record"
    )
    join_keys = ["delivery_id", "file_name"]
    return reports_df.join(
        row_errors_df.groupBy(join_keys).agg(first_rejected), join_keys, "left"
    ).select(
        "delivery_id",
        "file_name",
        "status",
        "info_update_date",
        "products_parsed",
        "rejected",
        "first_rejected_record",
        "fatal_error.error_type",
    )


def parsed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and rejected records in each feed file."""
    return triage.count_records_per_file(_files(spark, data_dir))


def empty_feed_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return empty and failed feeds, which are skipped even if their delete or Reset flag is set."""
    return triage.find_withheld_feeds(_files(spark, data_dir))


def fatal_feed_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed files, overflows and duplicate keys that fail feeds, by file and record."""
    return triage.find_fatal_errors(_files(spark, data_dir))


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields present in each delivery and whether the import reads them."""
    return inbox_audit.field_drift(_files(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that are byte-identical to a previously delivered file."""
    return inbox_audit.resent_files(_files(spark, data_dir))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read(FEED_FILES)


def _scan_feed_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    files_df = _files(spark, data_dir).filter(col("file_name") == feed.file_name)
    return xml_scan.scan_records(files_df.select("file_id", "xml_bytes"), feed)
