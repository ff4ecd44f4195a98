"""Unpack an inbox into raw record tables for dry runs and profiling."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from stockweave.feeds import FEEDS, FIRST_RECORD_NO, Feed
from stockweave.operators.joins import join_summary
from stockweave.operators.ordered import OrderedGroups
from stockweave.session import run_concurrently, session_settings
from stockweave.sources.scratch import materialize, temporary_folder
from stockweave.sources.store import TableStore
from stockweave.sources.xml_scan import SCAN_SETTINGS, scan_inbox

_DOCUMENT_KEY = ["delivery_id", "file_id", "part_no"]


def publish_lines(store: TableStore, files_df: DataFrame) -> None:
    """Publish the :func:`unpack_lines` output of all feeds in one commit, replacing existing data."""

    def write_lines(feed: Feed) -> list[str]:
        with temporary_folder(store.spark, feed.name) as scratch:
            return store.write(feed.lines, unpack_lines(files_df, feed, scratch))

    feed_paths = run_concurrently(
        store.spark, *(partial(write_lines, feed) for feed in FEEDS)
    )
    store.publish(
        replace={feed.lines.name: paths for feed, paths in zip(FEEDS, feed_paths)}
    )


def unpack_lines(
    files_df: DataFrame, feed: Feed, scratch: str | None = None
) -> DataFrame:
    """Return a feed's raw records with a 1-based ``line_id`` that is sequential across deliveries.

    A delivery with a malformed file is dropped, as its other files could be mistaken for a full export.
    """
    part_no = coalesce("part.number", lit(0))
    with session_settings(files_df.sparkSession, SCAN_SETTINGS):
        scanned_df = materialize(
            scan_inbox(files_df, feed).withColumn("part_no", part_no), scratch
        )
    malformed_df = (
        scanned_df.filter(col("header.problem").isNotNull())
        .select("delivery_id")
        .distinct()
    )
    counts_df = scanned_df.groupBy("file_name", *_DOCUMENT_KEY).agg(
        count("record_no").alias("records")
    )
    valid_counts_df = materialize(
        counts_df.join(malformed_df, "delivery_id", "left_anti"), scratch
    )
    ordered = OrderedGroups(valid_counts_df, ["file_name"], _DOCUMENT_KEY, copies=False)
    offsets_df = ordered.preceding(sums={"offset": col("records")}).select(
        *_DOCUMENT_KEY, "offset"
    )
    line_id = coalesce("offset", lit(0)) + col("record_no") - FIRST_RECORD_NO + 1
    records_df = join_summary(
        scanned_df.filter(col("record_no").isNotNull()),
        offsets_df,
        _DOCUMENT_KEY,
        "inner",
    )
    return feed.lines.conform(records_df.withColumn("line_id", line_id))
