"""Validate an inbox without importing it. No shop tables are read or modified."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from stockweave.feeds import FEEDS
from stockweave.operators import reports
from stockweave.operators.validation import is_valid
from stockweave.operators.verdicts import ACCEPTED, MALFORMED, SUCCESS, find_fatal_keys
from stockweave.plans.imports import StagedFeed, stage_feed
from stockweave.session import run_concurrently
from stockweave.sources.inbox import filter_unknown_files
from stockweave.sources.scratch import temporary_folder
from stockweave.sources.store import TableStore
from stockweave.sources.xml_scan import renumber_by_file
from stockweave.tables import DISPOSITIONS, REJECTS


def publish_dispositions(store: TableStore, files_df: DataFrame) -> None:
    """Publish the disposition an import would assign to each XML file."""

    def build_dispositions(staged: StagedFeed) -> DataFrame:
        file_status_df = staged.files().join(
            staged.outcomes().select("delivery_id", "status"), "delivery_id"
        )
        return reports.build_feed_dispositions(file_status_df, col("status") == SUCCESS)

    unknown_df = reports.build_unprocessed_dispositions(filter_unknown_files(files_df))
    with temporary_folder(store.spark, "triage") as scratch:
        paths = store.write(
            DISPOSITIONS,
            _union_staged_feeds(files_df, build_dispositions, scratch).unionByName(
                unknown_df
            ),
        )
    store.publish(replace={DISPOSITIONS.name: paths})


def build_arrival_reports(
    files_df: DataFrame, scratch: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return one report per feed (no counters, timestamped by its last file) and all their row errors."""
    staged_feeds = _stage_feeds(files_df, scratch)
    timestamp_columns = dict.fromkeys(("started_at", "finished_at"), col("modified_at"))
    outcomes_df = reduce(DataFrame.unionByName, map(StagedFeed.outcomes, staged_feeds))
    rejects_df = reduce(
        DataFrame.union,
        (feed.rejects().select(REJECTS.columns) for feed in staged_feeds),
    )
    reports_df = reports.build_feed_reports(outcomes_df.withColumns(timestamp_columns))
    return reports_df, reports.get_handled_row_errors(reports_df, rejects_df)


def find_withheld_feeds(files_df: DataFrame, scratch: str | None = None) -> DataFrame:
    """Return the feeds that would not be applied, each with a ``claims_complete`` flag.

    Applying one as a full export would wipe any data missing from it. Empty feeds are easy to
    overlook because their report status may still be ``success``.
    """
    return (
        _union_staged_feeds(files_df, StagedFeed.outcomes, scratch)
        .filter(col("verdict") != ACCEPTED)
        .select(
            "delivery_id",
            "file_name",
            "verdict",
            "status",
            col("complete").alias("claims_complete"),
        )
    )


def find_fatal_errors(files_df: DataFrame, scratch: str | None = None) -> DataFrame:
    """Return every error that blocks a feed from being imported, with its location.

    There is one row per malformed document, with its ``problem``, and one per key with an overflow
    or a duplicate. A report only includes the type of its feed's first fatal error.
    """

    def find_feed_errors(staged: StagedFeed) -> DataFrame:
        malformed_df = staged.documents.filter(
            col("header.problem").isNotNull()
        ).select(
            "delivery_id", lit(MALFORMED).alias("fault"), "file_id", "header.problem"
        )
        records_df = renumber_by_file(staged.records, staged.documents)
        errors_df = find_fatal_keys(records_df, staged.feed).unionByName(
            malformed_df, allowMissingColumns=True
        )
        return errors_df.select(lit(staged.feed.file_name).alias("file_name"), "*")

    return _union_staged_feeds(files_df, find_feed_errors, scratch)


def count_records_per_file(
    files_df: DataFrame, scratch: str | None = None
) -> DataFrame:
    """Count valid and rejected records in each file that has records, to locate a feed's bad files."""

    def count_records(staged: StagedFeed) -> DataFrame:
        return staged.records.groupBy("file_id", "delivery_id", "file_name").agg(
            count_if(is_valid()).alias("products_parsed"),
            count_if(~is_valid()).alias("rejected"),
        )

    return _union_staged_feeds(files_df, count_records, scratch)


def _union_staged_feeds(
    files_df: DataFrame,
    build_df: Callable[[StagedFeed], DataFrame],
    scratch: str | None,
) -> DataFrame:
    return reduce(DataFrame.unionByName, map(build_df, _stage_feeds(files_df, scratch)))


def _stage_feeds(files_df: DataFrame, scratch: str | None) -> list[StagedFeed]:
    """Stage all feed types concurrently under ``scratch``."""
    return run_concurrently(
        files_df.sparkSession,
        *(partial(stage_feed, files_df, feed, scratch) for feed in FEEDS)
    )
