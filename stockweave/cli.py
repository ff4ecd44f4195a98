"""The command line: set up a table store, import into it, look after it and query it."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockweave import tables
from stockweave.feeds import FEEDS
from stockweave.functions.times import LOCAL_ZONE
from stockweave.plans import maintenance, mirror, triage
from stockweave.plans.cleanup import merge_duplicates
from stockweave.plans.imports import import_new_entries, import_inbox
from stockweave.plans.migration import migrate_histories
from stockweave.plans.syncs import RunOptions, sync_lines
from stockweave.plans.unpack import publish_lines
from stockweave.plans.write_back import write_back
from stockweave.queries.registry import QUERIES
from stockweave.queries.snapshot import RUN_TIME_SETTING
from stockweave.session import build_session, session_settings
from stockweave.sources.database import Database, IncompleteLoad
from stockweave.sources.drop_folder import QUIET_SECONDS
from stockweave.sources.inbox import open_inbox
from stockweave.sources.report_files import ReportHistory
from stockweave.sources.scratch import temporary_folder
from stockweave.sources.store import MissingTable, StaleStoreError, TableStore
from stockweave.streaming import records
from stockweave.streaming.inbox import watch_drop_folder, watch_inbox
from stockweave.streaming.upserts import AVAILABLE_NOW_TRIGGER, Trigger

_LOG = logging.getLogger("stockweave")
_RUN_RECORD_TABLES = (
    tables.REPORTS,
    tables.REJECTS,
    tables.ROW_ERRORS,
    tables.DISPOSITIONS,
    tables.STOCK_CHANGES,
)
# Maps each streaming sink table to its source table and the function that starts its queries.
_STREAMS = {
    records.LATEST_PRICES.name: (tables.STOCK_LINES, records.follow_latest_prices),
    records.REJECT_SHARES.name: (tables.WAREHOUSE_LINES, records.follow_reject_shares),
    records.STOCK_LEVELS.name: (tables.STOCK_LOG, records.follow_stock_levels),
    records.DAILY_MOVEMENTS.name: (tables.STOCK_LOG, records.follow_daily_movements),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Feed failures are reported but don't cause a non-zero exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _LOG.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        arguments.command(TableStore(spark, arguments.tables), arguments)
    except (
        MissingTable,
        StaleStoreError,
        IncompleteLoad,
        mirror.NeverExtracted,
    ) as error:
        _LOG.error("%s", error)
        return 1
    return 0


def _init(store: TableStore, arguments: argparse.Namespace) -> None:
    """create the two owned tables empty, if absent"""
    if arguments.backup:
        for name, outcome in maintenance.initialize_tables(store).items():
            print(name, outcome)
    else:
        maintenance.create_missing_tables(store)


def _attach(store: TableStore, arguments: argparse.Namespace) -> None:
    """publish existing Parquet data as one of the shop's tables, or as its archive of reports"""
    maintenance.attach_tables(store, {arguments.name: arguments.location})


def _import(store: TableStore, arguments: argparse.Namespace) -> None:
    """import the deliveries that are new in an inbox"""
    options = _options(arguments)
    history = _get_report_history(store, arguments)
    if arguments.new_only:
        import_new_entries(store, arguments.inbox, options, history)
    else:
        feeds = [
            feed for feed in FEEDS if not arguments.feed or feed.name in arguments.feed
        ]
        import_inbox(store, arguments.inbox, options, feeds, history)


def _watch(store: TableStore, arguments: argparse.Namespace) -> None:
    """import deliveries as they arrive in an inbox folder"""
    options_factory = partial(_options, arguments)
    history = _get_report_history(store, arguments)
    drop_folder_watch_fn = partial(watch_drop_folder, quiet_seconds=arguments.quiet)
    watch_fn = drop_folder_watch_fn if arguments.overwritten else watch_inbox
    retry_delays = [
        arguments.every * factor for factor in (1, 2, 4, 8, 16) if arguments.every
    ]
    watcher = watch_fn(
        store,
        arguments.inbox,
        options_factory,
        history,
        _get_trigger(arguments),
        retry_pauses=retry_delays,
    )
    watcher.awaitTermination()


def _faults(store: TableStore, arguments: argparse.Namespace) -> None:
    """find the files and records that make an inbox's feeds fail, without importing"""
    with temporary_folder(store.spark, "faults") as temp_dir:
        _write_or_show(
            triage.find_fatal_errors(
                _read_selected_files(store, arguments, temp_dir), temp_dir
            ),
            arguments,
        )


def _unpack(store: TableStore, arguments: argparse.Namespace) -> None:
    """publish an inbox's raw records as tables, for dry runs and profiles"""
    with temporary_folder(store.spark, "unpack") as temp_dir:
        publish_lines(store, _read_selected_files(store, arguments, temp_dir))


def _sync_lines(store: TableStore, arguments: argparse.Namespace) -> None:
    """apply a feed's records that were unpacked into Parquet elsewhere"""
    (feed,) = [feed for feed in FEEDS if feed.name == arguments.feed]
    lines_df = store.read(feed.lines, [arguments.source])
    options = RunOptions(_get_run_time(arguments), log_changes=arguments.log_changes)
    sync_lines(store, feed, lines_df, options, complete=arguments.complete).show()


def _follow(store: TableStore, arguments: argparse.Namespace) -> None:
    """keep a table up to date from Parquet files of single records or log entries"""
    source_table, start_queries = _STREAMS[arguments.name]
    if start_queries is records.follow_latest_prices:
        start_queries = partial(
            start_queries, quarantine=f"{store.root}/unusable_stock_lines"
        )
    stream_df = records.read_parquet_stream(store.spark, source_table, arguments.source)
    for query in start_queries(stream_df, store, trigger=_get_trigger(arguments)):
        query.awaitTermination()


def _extract(store: TableStore, arguments: argparse.Namespace) -> None:
    """copy the shop's tables out of its database"""
    mirror.extract_tables(store, _get_database(arguments))


def _push(store: TableStore, arguments: argparse.Namespace) -> None:
    """write the rows that changed since the last extract or push back to the database"""
    mirror.push_changes(store, _get_database(arguments), _get_run_time(arguments))


def _write_back(store: TableStore, arguments: argparse.Namespace) -> None:
    """apply unpacked stock records straight to the database, in one transaction per delivery"""
    lines_df = store.read(tables.STOCK_LINES, [arguments.source])
    write_back(
        store, _get_database(arguments), lines_df, complete=arguments.complete
    ).show()


def _migrate_reports(store: TableStore, arguments: argparse.Namespace) -> None:
    """add shops' JSON report histories to the archive of reports"""
    migrate_histories(store, arguments.source)


def _query(store: TableStore, arguments: argparse.Namespace) -> None:
    """run a ready-made query or, without a name, list them; the tables are never changed"""
    if not arguments.name:
        for name, query in sorted(QUERIES.items()):
            print(f"{name:32}{query.__doc__}")
        return
    with session_settings(
        store.spark, {RUN_TIME_SETTING: _get_run_time(arguments).isoformat()}
    ):
        _write_or_show(QUERIES[arguments.name](store.spark, store.root), arguments)


def _trim_log(store: TableStore, arguments: argparse.Namespace) -> None:
    """drop stock log rows that are over one calendar year old"""
    maintenance.trim_stock_log(store, _get_run_time(arguments))


def _merge_duplicates(store: TableStore, _: argparse.Namespace) -> None:
    """merge catalog rows that share an external id"""
    merge_duplicates(store)


def _compact(store: TableStore, _: argparse.Namespace) -> None:
    """merge the many small files of reports, rejects and other run records"""
    for table in _RUN_RECORD_TABLES:
        if table.name in store:
            maintenance.compact_table(store, table)


def _folders(store: TableStore, arguments: argparse.Namespace) -> None:
    """list a table's Parquet folders or, without a name, those that no table uses any more"""
    for folder in (
        store.folders(arguments.name) if arguments.name else store.unused_folders()
    ):
        print(folder)


def _read_selected_files(
    store: TableStore, arguments: argparse.Namespace, temp_dir: str
) -> DataFrame:
    delivery_filter = (
        col("delivery_id").isin(arguments.delivery) if arguments.delivery else True
    )
    return open_inbox(store.spark, arguments.inbox).read(delivery_filter, temp_dir)


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(truncate=60)


def _get_run_time(arguments: argparse.Namespace) -> datetime:
    return arguments.run_time or datetime.now(LOCAL_ZONE)


def _get_trigger(arguments: argparse.Namespace) -> Trigger:
    return (
        {"processingTime": f"{arguments.every} seconds"}
        if arguments.every
        else AVAILABLE_NOW_TRIGGER
    )


def _options(arguments: argparse.Namespace) -> RunOptions:
    return RunOptions(
        _get_run_time(arguments), arguments.site_id, arguments.log_changes
    )


def _get_database(arguments: argparse.Namespace) -> Database:
    lines = (
        arguments.properties.read_text().splitlines() if arguments.properties else []
    )
    properties = dict(line.split("=", 1) for line in lines if "=" in line)
    return Database(arguments.url, properties, arguments.connections)


def _get_report_history(
    store: TableStore, arguments: argparse.Namespace
) -> ReportHistory | None:
    return ReportHistory(store.spark, arguments.reports) if arguments.reports else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="the folder of the table store"
        )
        subparser.set_defaults(command=handler)
        return subparser

    init_parser = add_command("init", _init)
    init_parser.add_argument(
        "--backup", action="store_true", help="keep existing ones as backups first"
    )

    attach_parser = add_command("attach", _attach)
    attachable_tables = *tables.SHOP_TABLES, tables.REPORT_ARCHIVE
    attach_parser.add_argument(
        "name", choices=[table.name for table in attachable_tables]
    )
    attach_parser.add_argument("location")

    import_parser = add_command("import", _import)
    watch_parser = add_command("watch", _watch)
    for command_parser in (import_parser, watch_parser):
        command_parser.add_argument(
            "--inbox", required=True, help="where the XML files arrive"
        )
        command_parser.add_argument(
            "--reports", help="the folder of the JSON report history"
        )
        command_parser.add_argument(
            "--site-id", type=int, help="the shop to name in reports"
        )
    watch_parser.add_argument(
        "--overwritten", action="store_true", help="exports overwrite the same paths"
    )
    watch_parser.add_argument(
        "--quiet",
        type=float,
        default=QUIET_SECONDS,
        help="seconds that end such an export",
    )
    scope_group = import_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--feed", action="append", choices=[feed.name for feed in FEEDS]
    )
    scope_group.add_argument(
        "--new-only",
        action="store_true",
        help="don't look into finished delivery folders",
    )

    sync_parser = add_command("sync-lines", _sync_lines)
    sync_parser.add_argument("feed", choices=[feed.name for feed in FEEDS])
    write_back_parser = add_command("write-back", _write_back)
    for command_parser in (sync_parser, write_back_parser):
        command_parser.add_argument("source", help="the Parquet table of raw records")
        command_parser.add_argument(
            "--complete", action="store_true", help="remove what a delivery lacks"
        )
    for command_parser in (import_parser, watch_parser, sync_parser):
        command_parser.add_argument(
            "--log-changes", action="store_true", help="audit stock changes"
        )

    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument("name", choices=list(_STREAMS))
    follow_parser.add_argument(
        "source", help="the folder where the Parquet files arrive"
    )
    for command_parser in (watch_parser, follow_parser):
        command_parser.add_argument(
            "--every", type=int, default=60, help="seconds between looks; 0 looks once"
        )

    extract_parser = add_command("extract", _extract)
    push_parser = add_command("push", _push)
    for command_parser in (extract_parser, push_parser, write_back_parser):
        command_parser.add_argument(
            "--url", required=True, help="the database's JDBC URL"
        )
        command_parser.add_argument(
            "--properties", type=Path, help="a file of lines such as user=shop"
        )
        command_parser.add_argument(
            "--connections", type=int, default=Database.connections
        )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", nargs="?", choices=sorted(QUERIES), metavar="name"
    )
    faults_parser = add_command("faults", _faults)
    for command_parser in (faults_parser, add_command("unpack", _unpack)):
        command_parser.add_argument(
            "--inbox", required=True, help="where the XML files are"
        )
        command_parser.add_argument(
            "--delivery", type=int, action="append", help="default: all"
        )
    for command_parser in (query_parser, faults_parser):
        command_parser.add_argument(
            "--output", help="a new Parquet folder; without it, show the first rows"
        )

    for command_parser in (
        import_parser,
        watch_parser,
        sync_parser,
        push_parser,
        query_parser,
        add_command("trim-log", _trim_log),
    ):
        command_parser.add_argument(
            "--run-time", type=datetime.fromisoformat, help="ISO time; default now"
        )

    add_command("migrate-reports", _migrate_reports).add_argument(
        "source", help="holds a folder per site id"
    )
    add_command("merge-duplicates", _merge_duplicates)
    add_command("compact", _compact)
    add_command("folders", _folders).add_argument("name", nargs="?")
    return parser
