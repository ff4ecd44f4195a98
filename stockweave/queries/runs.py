"""Queries over run reports, both collected from multiple shops and produced by the store's imports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stockweave.analytics import run_history
from stockweave.functions.times import (
    instant_micros,
    micros_to_local_timestamp,
    format_report_time,
)
from stockweave.operators.reports import (
    explode_row_errors,
    filter_recent_reports,
    get_handled_row_errors,
    with_report_ids,
)
from stockweave.queries.snapshot import Snapshot, get_run_options
from stockweave.sources.store import MissingTable
from stockweave.tables import REJECTS, REPORT_ARCHIVE, REPORTS


def report_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports within the 24-hour retention window."""
    recent_df = filter_recent_reports(
        _reports(spark, data_dir), get_run_options(spark).run_time
    )
    return recent_df.select(
        "report_id", "site_id", "file_name", "status", "finished_at", "products_parsed"
    )


def report_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize report timestamps to local time at second precision. Unparseable values become null."""
    timestamp_columns = (
        format_report_time(micros_to_local_timestamp(instant_micros(name))).alias(name)
        for name in ("started_at", "finished_at")
    )
    return _reports(spark, data_dir).select("report_id", *timestamp_columns)


def import_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes, record counts, rejects and duration per day and feed."""
    return run_history.daily_health(_reports(spark, data_dir))


def import_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of consecutive failures per shop and feed."""
    return run_history.outages(_reports(spark, data_dir))


def stale_feed_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that imported an export older than one already imported."""
    return run_history.stale_imports(_reports(spark, data_dir))


def row_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row error patterns and their prevalence."""
    snapshot = Snapshot(spark, data_dir)
    reports_df = _reports(spark, data_dir)
    row_errors_df = explode_row_errors(reports_df)
    if REJECTS in snapshot:
        row_errors_df = row_errors_df.union(
            get_handled_row_errors(reports_df, snapshot.read(REJECTS))
        )
    return run_history.error_patterns(row_errors_df)


def import_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each feed's import duration as a function of its record count."""
    return run_history.duration_model(_reports(spark, data_dir))


def suspicious_import_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs whose record, deletion or reset counts are anomalous for their shop."""
    return run_history.suspicious_runs(_reports(spark, data_dir))


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    sources = (REPORT_ARCHIVE, REPORTS.conform), (REPORTS, with_report_ids)
    report_dfs = [
        normalize(snapshot.read(table))
        for table, normalize in sources
        if table in snapshot
    ]
    if not report_dfs:
        raise MissingTable(
            f"{data_dir} has neither {REPORT_ARCHIVE.name} nor {REPORTS.name}"
        )
    return reduce(DataFrame.union, report_dfs)
