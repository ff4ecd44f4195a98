"""Inbox import pipeline: scan, validate, sync, report and publish.

Each file is read once. For each delivery and feed, a single manifest commits the changed tables,
rejects, report, file dispositions and the ledger entry marking the feed as handled, so a run can be
interrupted and restarted at any point. Only one summary row per delivery is collected to the driver.
"""

import logging
import time
import traceback
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from stockweave import tables
from stockweave.feeds import FEEDS, UNKNOWN, Feed
from stockweave.functions.times import local_timestamp
from stockweave.operators import reports, validation
from stockweave.operators.backlog import Delivery
from stockweave.operators.verdicts import ACCEPTED, FAILED, SUCCESS, evaluate_feeds
from stockweave.plans.audit import broken_off_source
from stockweave.plans.maintenance import create_missing_tables
from stockweave.plans.publishing import Drafts
from stockweave.plans.syncs import RunOptions, compute_changes, sum_report_counters
from stockweave.session import run_concurrently, create_literal_df, session_settings
from stockweave.sources.inbox import (
    InboxFolder,
    PackedInbox,
    parse_delivery_id,
    open_inbox,
)
from stockweave.sources.report_files import ReportHistory
from stockweave.sources.scratch import materialize, temporary_folder
from stockweave.sources.store import TableStore
from stockweave.sources.xml_scan import SCAN_SETTINGS, renumber_by_file, scan_inbox

_LOG = logging.getLogger(__name__)
# Ledger key for delivery folders whose files have all been processed.
_FINISHED_FOLDERS = "inbox_folders"
_OUTCOME_SCHEMA = (
    "report_id bigint, delivery_id bigint, file_name string, verdict string, status string, problem string, "
    "traceback string, info_update_date string, products_parsed bigint, rejected bigint, site_id bigint"
)


@dataclass(frozen=True)
class StagedFeed:
    """A feed's documents and validated records, parsed once and materialized in the shared folder."""

    feed: Feed
    documents: DataFrame
    records: DataFrame

    def files(self) -> DataFrame:
        return self.documents.filter(coalesce("part.number", lit(0)) == 0)

    def outcomes(self) -> DataFrame:
        return evaluate_feeds(self.documents, self.records, self.feed)

    def rejects(self) -> DataFrame:
        records = renumber_by_file(self.records, self.documents)
        return validation.rejects(records).withColumn("feed", lit(self.feed.name))


def stage_feed(files: DataFrame, feed: Feed, folder: str | None = None) -> StagedFeed:
    """Parse and validate the files, or file splits, that match the feed's file name."""
    with session_settings(files.sparkSession, SCAN_SETTINGS):
        staged = materialize(
            validation.validate_records(scan_inbox(files, feed), feed).drop("raw"),
            folder,
        )
    is_record = col("record_no").isNotNull()
    return StagedFeed(feed, staged.filter(~is_record), staged.filter(is_record))


def import_inbox(
    store: TableStore,
    inbox_path: str,
    options: RunOptions,
    feeds: Sequence[Feed] = FEEDS,
    history: ReportHistory | None = None,
) -> None:
    """Import every unhandled feed at ``inbox_path``, then update the report history.

    Any other new XML file (an unknown feed, or a late arrival for a handled feed) is quarantined.
    Feed types share no tables, so they run concurrently. Invalid data fails only its own feed.
    Any other error, such as a storage outage, is reported with its traceback and leaves only that feed
    pending. The next run retries it against the table state at that time. The first such error is
    raised after all other feeds have finished.
    """
    import_files(store, open_inbox(store.spark, inbox_path), options, feeds, history)


def import_new_entries(
    store: TableStore,
    folder: str,
    options: RunOptions,
    history: ReportHistory | None = None,
    touched: Collection[str] = (),
) -> None:
    """Import incrementally: like :func:`import_inbox`, but skip delivery folders finished by earlier calls.

    This keeps the cost from growing with the total number of delivered files. A late-arriving file
    in a finished folder is detected only if the folder's name is in ``touched``.
    """
    id_by_entry = {
        entry: parse_delivery_id(entry)
        for entry in InboxFolder(store.spark, folder).entries()
    }
    unfinished_ids = set(
        store.unhandled(_FINISHED_FOLDERS, set(id_by_entry.values()) - {None})
    )
    entries = [
        entry
        for entry, d in id_by_entry.items()
        if d is None or d in unfinished_ids or entry in touched
    ]
    import_files(
        store, InboxFolder(store.spark, folder, entries), options, FEEDS, history
    )
    if unfinished_ids:
        store.publish(handled={_FINISHED_FOLDERS: unfinished_ids})


def export_reports(
    store: TableStore, history: ReportHistory, options: RunOptions
) -> None:
    """Append published reports that are missing from the JSON history, and drop expired ones.

    Comparing against the history also backfills reports from runs that stopped before this step.
    If there is nothing to append, the history is left unchanged.
    """
    join_key = struct(*tables.REPORT_KEY, "status").alias("key")
    published = reports.filter_recent_reports(
        store.read_or_empty(tables.REPORTS), options.run_time
    )
    new_reports = (
        published.select("*", join_key)
        .join(history.load().select(join_key), "key", "left_anti")
        .drop("key")
    )
    if not new_reports.isEmpty():
        row_errors = reports.get_handled_row_errors(
            new_reports, store.read_or_empty(tables.REJECTS)
        )
        aborted_row_errors = store.read_or_empty(tables.ROW_ERRORS).join(
            new_reports, "report_id", "left_semi"
        )
        update_history(
            history, new_reports, row_errors.unionByName(aborted_row_errors), options
        )


def update_history(
    history: ReportHistory,
    new_reports: DataFrame,
    row_errors: DataFrame,
    options: RunOptions,
) -> None:
    """Append reports and row errors to the history without deduplicating, retaining the last 24 hours."""
    history.save(
        reports.filter_recent_reports(
            history.load().unionByName(new_reports), options.run_time
        ),
        reports.filter_recent_reports(
            history.separate_row_errors().unionByName(row_errors), options.run_time
        ),
    )


def import_files(
    store: TableStore,
    inbox: InboxFolder | PackedInbox,
    options: RunOptions,
    feeds: Sequence[Feed],
    history: ReportHistory | None,
) -> None:
    """Import from an inbox that is already open. See :func:`import_inbox`."""
    try:
        available = inbox.deliveries()
        pending = {
            feed: store.unhandled(feed.name, available.get(feed.name, []))
            for feed in FEEDS
        }
        to_import = {feed: pending[feed] for feed in feeds if pending[feed]}
        tasks = [
            partial(_FeedRun(store, feed, options).run, inbox, ids)
            for feed, ids in to_import.items()
        ]
        if UNKNOWN in available or sum(map(len, available.values())) > sum(
            map(len, pending.values())
        ):
            tasks.append(
                lambda: _publish_missing_dispositions(
                    store, inbox.files().filter(~_in_deliveries(pending))
                )
            )
        run_concurrently(store.spark, *tasks)
    finally:
        if history:
            export_reports(store, history, options)


def _in_deliveries(ids_by_feed: Mapping[Feed, Sequence[int]]) -> Column:
    # Build the predicate as a SQL string because ``isin`` makes several JVM calls per id.
    predicates = (
        f"file_name = '{feed.file_name}' AND delivery_id IN ({', '.join(map(str, ids))})"
        for feed, ids in ids_by_feed.items()
        if ids
    )
    return expr(" OR ".join(predicates) or "false")


def _publish_missing_dispositions(store: TableStore, files: DataFrame) -> None:
    """Publish a disposition for each file in ``files`` that does not have one yet."""
    join_key = struct("delivery_id", "file_id", "file_name", "location").alias("key")
    existing_keys = store.read_or_empty(tables.DISPOSITIONS).select(join_key)
    # Force a sort-merge join: paths compress so well that Spark would broadcast the entire file history.
    unmatched_files = files.select("*", join_key).join(
        existing_keys.hint("merge"), "key", "left_anti"
    )
    if not unmatched_files.isEmpty():
        folders = store.write(
            tables.DISPOSITIONS, reports.build_unprocessed_dispositions(unmatched_files)
        )
        store.publish(append={tables.DISPOSITIONS.name: folders})


class _FeedRun:
    """A single import run over the pending deliveries of one feed type."""

    def __init__(self, store: TableStore, feed: Feed, options: RunOptions):
        self._store = store
        self._feed = feed
        self._options = options
        self._began = time.monotonic()
        self._errors: list[Exception] = []

    def run(self, inbox: InboxFolder | PackedInbox, ids: Sequence[int]) -> None:
        self._import(inbox, ids)
        if self._errors:
            raise self._errors[0]

    def _import(self, inbox: InboxFolder | PackedInbox, ids: Sequence[int]) -> None:
        """Read deliveries together and apply them. If reading fails, retry each to isolate the failure."""
        delivery_filter = _in_deliveries({self._feed: ids})
        with temporary_folder(self._store.spark, self._feed.name) as scratch_dir:
            try:
                staged = stage_feed(
                    inbox.read(delivery_filter, scratch_dir), self._feed, scratch_dir
                )
                outcomes = sorted(
                    staged.outcomes().collect(), key=lambda outcome: outcome.delivery_id
                )
            except Exception as error:
                if len(ids) == 1:
                    failed_outcome = {
                        "delivery_id": ids[0],
                        "file_name": self._feed.file_name,
                        "products_parsed": 0,
                    }
                    self._break_off(
                        error, failed_outcome, inbox.files().filter(delivery_filter)
                    )
                else:
                    for delivery_id in ids:
                        self._import(inbox, [delivery_id])
                return
            for batch in batched(outcomes, self._options.deliveries_per_pass):
                self._apply(staged, batch, scratch_dir)

    def _apply(
        self,
        staged: StagedFeed,
        outcomes: Sequence[Row],
        scratch_dir: str,
        existing_drafts: Drafts | None = None,
    ) -> None:
        """Sync deliveries as a batch, retrying individually on error, and publish them in order."""

        def abort_delivery(error: Exception, outcome: Row) -> None:
            delivery_filter = col("delivery_id") == outcome.delivery_id
            rejects = (
                staged.rejects().filter(delivery_filter) if outcome.rejected else None
            )
            self._break_off(
                error, outcome.asDict(), staged.files().filter(delivery_filter), rejects
            )

        drafts = existing_drafts or Drafts(
            self._store, [o.delivery_id for o in outcomes], self._options.bucket_bytes
        )
        try:
            self._draft(drafts, staged, outcomes, scratch_dir)
        except Exception as error:
            if len(outcomes) == 1:
                abort_delivery(error, outcomes[0])
            else:
                for outcome in outcomes:
                    self._apply(staged, [outcome], scratch_dir)
            return
        for next_index, o in enumerate(outcomes, 1):
            try:
                drafts.publish_delivery(self._feed.name, o.delivery_id)
            except Exception as error:
                abort_delivery(error, o)
                # Later snapshots and counters include this delivery's changes, so recompute them.
                if outcomes[next_index:]:
                    remaining_drafts = drafts.after(
                        o.delivery_id, kept=(tables.REJECTS, tables.DISPOSITIONS)
                    )
                    self._apply(
                        staged, outcomes[next_index:], scratch_dir, remaining_drafts
                    )
                return
            _LOG.info(
                "delivery %d, %s: %s (%s)",
                o.delivery_id,
                o.file_name,
                o.status,
                o.verdict,
            )

    def _draft(
        self,
        drafts: Drafts,
        staged: StagedFeed,
        outcomes: Sequence[Row],
        scratch_dir: str,
    ) -> None:
        spark = self._store.spark
        feed = self._feed
        delivery_id = col("delivery_id")
        create_missing_tables(self._store, feed.owned_tables)

        def write_tables_and_reports() -> None:
            accepted = [
                Delivery(o.delivery_id, o.complete)
                for o in outcomes
                if o.verdict == ACCEPTED
            ]
            changes = compute_changes(
                drafts, feed, staged.records, accepted, self._options, scratch_dir
            )
            counters = {
                delivery.id: sum_report_counters(feed, changes, delivery.id)
                for delivery in accepted
            }
            results = [o.asDict() | counters.get(o.delivery_id, {}) for o in outcomes]
            run_concurrently(
                spark,
                *(partial(drafts.write_snapshots, table) for table in changes),
                lambda: drafts.write_appends(
                    tables.REPORTS, self._reports(results), gather=False
                ),
            )

        def write_rejects() -> None:
            ids = [o.delivery_id for o in outcomes if o.rejected]
            rejects = staged.rejects().filter(delivery_id.isin(ids)) if ids else None
            drafts.write_appends(tables.REJECTS, rejects)

        def write_dispositions() -> None:
            files = staged.files().filter(delivery_id.isin(drafts.ids))
            succeeded = delivery_id.isin(
                [o.delivery_id for o in outcomes if o.status == SUCCESS]
            )
            drafts.write_appends(
                tables.DISPOSITIONS, reports.build_feed_dispositions(files, succeeded)
            )

        append_writers = (tables.REJECTS, write_rejects), (
            tables.DISPOSITIONS,
            write_dispositions,
        )
        pending_writers = (
            writer for table, writer in append_writers if not drafts.has_appends(table)
        )
        run_concurrently(spark, write_tables_and_reports, *pending_writers)

    def _reports(self, results: Iterable[dict]) -> DataFrame:
        started_at = self._options.run_time
        finished_at = started_at + timedelta(seconds=time.monotonic() - self._began)
        schema = ", ".join(
            [_OUTCOME_SCHEMA, *(f"{name} bigint" for name in self._feed.counters)]
        )
        site = {"site_id": self._options.site_id}
        outcomes = create_literal_df(
            self._store.spark, [result | site for result in results], schema
        )
        timestamps = {
            "started_at": local_timestamp(started_at),
            "finished_at": local_timestamp(finished_at),
        }
        return reports.build_feed_reports(outcomes.withColumns(timestamps))

    def _break_off(
        self,
        error: Exception,
        outcome: dict,
        files: DataFrame,
        rejects: DataFrame | None = None,
    ) -> None:
        """Publish a failure report with its row errors and dispositions, leaving the delivery unhandled.

        A delivery can be aborted any number of times, so each such report gets a unique id.
        """
        _LOG.error(
            "delivery %d, %s: broke off: %s",
            outcome["delivery_id"],
            outcome["file_name"],
            error,
        )
        self._errors.append(error)
        report_id = ~(uuid.uuid4().int >> 65)
        failure = {
            "report_id": report_id,
            "status": FAILED,
            "verdict": type(error).__name__,
            "problem": str(error),
            "traceback": "".join(traceback.format_exception(error)),
        }
        store = self._store
        report = self._reports([outcome | failure])
        failed_files = reports.build_feed_dispositions(files, succeeded=lit(False))
        outputs = [(tables.REPORTS, report), (tables.DISPOSITIONS, failed_files)]
        if rejects is not None:
            outputs.append(
                (tables.ROW_ERRORS, reports.build_row_errors(report, rejects))
            )
        output_folders = run_concurrently(
            store.spark, *(partial(store.write, table, df) for table, df in outputs)
        )
        folders_by_table = {
            table.name: folders for (table, _), folders in zip(outputs, output_folders)
        }
        store.publish(
            append=folders_by_table,
            handled={broken_off_source(self._feed): [report_id]},
        )
