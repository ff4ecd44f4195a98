"""Build run reports, apply report retention, and assign inbox file dispositions."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stockweave.feeds import FEEDS, UNKNOWN
from stockweave.functions.conditions import case_when
from stockweave.functions.times import (
    epoch_micros,
    format_file_timestamp,
    instant_micros,
    format_report_time,
)
from stockweave.operators import verdicts
from stockweave.tables import (
    CATALOG_COUNTERS,
    DISPOSITIONS,
    REPORT_KEY,
    REPORTS,
    ROW_ERRORS,
    TABLE_COUNTERS,
)

HISTORY_WINDOW = timedelta(hours=24)

_FATAL_MESSAGES = {
    verdicts.COLUMN_OVERFLOW: "a staged id is too long, or a staged number overflows its column",
    verdicts.DUPLICATE_KEY: "the feed stages a key more than once",
}


def build_feed_reports(outcomes: DataFrame) -> DataFrame:
    """Build one report per evaluated feed delivery. See :func:`get_handled_row_errors` for row errors.

    ``outcomes`` is the output of :func:`verdicts.evaluate_feeds`, plus ``started_at`` and
    ``finished_at`` in local time and, optionally, ``site_id``, ``traceback`` and the sync counters.
    """
    available_columns = set(outcomes.columns)
    traceback, *counters = (
        name if name in available_columns else "NULL"
        for name in ("traceback", *TABLE_COUNTERS, *CATALOG_COUNTERS)
    )
    verdict = col("verdict")
    error_message = coalesce(
        "problem", *(when(verdict == v, m) for v, m in _FATAL_MESSAGES.items())
    )
    fatal_error = struct(verdict, error_message, expr(traceback))
    reports = outcomes.withColumns(
        {
            "started_at": format_report_time(col("started_at")),
            "finished_at": format_report_time(col("finished_at")),
            "metrics": expr(f"struct({', '.join(counters)})"),
            "fatal_error": when(col("status") == verdicts.FAILED, fatal_error),
        }
    )
    return REPORTS.conform(reports)


def get_handled_row_errors(reports: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return ``ROW_ERRORS`` for reports of handled feeds. Aborted attempts store theirs separately."""
    return build_row_errors(reports.filter(~was_aborted()), rejects)


def build_row_errors(reports: DataFrame, rejects: DataFrame) -> DataFrame:
    """Build ``ROW_ERRORS`` for import reports, with one row per matching record in ``rejects``."""
    file_name = case_when((feed.file_name, col("feed") == feed.name) for feed in FEEDS)
    position_columns = dict.fromkeys(("position", "line_no"), col("record_no"))
    report_keys = reports.filter(col("rejected") > 0).select(*REPORT_KEY)
    errors = rejects.withColumns({"file_name": file_name, **position_columns})
    return ROW_ERRORS.conform(errors.join(report_keys, ["delivery_id", "file_name"]))


def explode_row_errors(reports: DataFrame) -> DataFrame:
    """Explode the ``row_errors`` array of external reports into ``ROW_ERRORS`` rows."""
    errors = reports.select(
        *REPORT_KEY, posexplode("row_errors").alias("position", "error")
    )
    return ROW_ERRORS.conform(errors.select("*", "error.*"))


def with_report_ids(reports: DataFrame) -> DataFrame:
    """Add a negative ``report_id`` and default ``site_id`` to 0, so import reports match archived ones."""
    report_id = xxhash64(*REPORT_KEY, "status").bitwiseOR(lit(-(2**63)))
    return reports.withColumns(
        {"report_id": report_id, "site_id": coalesce("site_id", lit(0))}
    )


def was_applied() -> Column:
    """Return whether a report's feed was applied to the tables."""
    return (col("status") != verdicts.FAILED) & (col("products_parsed") > 0)


def was_aborted() -> Column:
    """Return whether an import report records an unexpected error, meaning its feed can be retried."""
    return col("fatal_error.traceback").isNotNull()


def sum_counters() -> Column:
    """Return the sum of a report's counters, or null if they are all null."""
    counters = [col("metrics")[name] for name in TABLE_COUNTERS + CATALOG_COUNTERS]
    return when(coalesce(*counters).isNotNull(), sum(map(zeroifnull, counters)))


def filter_recent_reports(
    reports: DataFrame, run_time: datetime, window: timedelta = HISTORY_WINDOW
) -> DataFrame:
    """Keep reports that finished strictly after ``run_time - window``.

    Reports with a missing or unparseable timestamp are dropped, as they would otherwise never expire.
    """
    finished_micros = instant_micros(col("finished_at"))
    return reports.filter(finished_micros > epoch_micros(run_time - window))


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten reports for a spreadsheet or BI tool, summarizing their nested fields."""
    return reports.select(
        "report_id",
        "site_id",
        "file_name",
        "status",
        "finished_at",
        "products_parsed",
        "metrics.db_updated",
        "metrics.stocks_upserted",
        "fatal_error.error_type",
        coalesce(array_size("row_errors"), lit(0))
        .cast("bigint")
        .alias("row_error_count"),
        get("row_errors", 0).message.alias("first_message"),
    )


def explode_reports(reports: DataFrame) -> DataFrame:
    """Explode reports into one flat row per row error, or one row with ``error_no`` 0 if there are none."""
    return reports.select(
        "*", posexplode_outer("row_errors").alias("position", "error")
    ).select(
        "site_id",
        "file_name",
        "status",
        "info_update_date",
        "started_at",
        "finished_at",
        "products_parsed",
        "metrics.*",
        "fatal_error.error_type",
        col("fatal_error.message").alias("error_message"),
        "fatal_error.traceback",
        zeroifnull(col("position") + 1).alias("error_no"),
        "error.*",
    )


def summarize_run(reports: DataFrame) -> DataFrame:
    """Select each feed's status and counters from the reports published by an import."""
    return reports.select(
        "delivery_id", "file_name", "status", "products_parsed", "rejected", "metrics.*"
    )


def build_feed_dispositions(files: DataFrame, succeeded: Column) -> DataFrame:
    """Mark files as consumed if their feed ``succeeded``, otherwise as failed and kept for inspection."""
    disposition = when(succeeded, "consumed").otherwise("failed")
    destination = when(~succeeded, _failed_file_path())
    return DISPOSITIONS.conform(
        files.withColumns({"disposition": disposition, "destination": destination})
    )


def build_unprocessed_dispositions(files: DataFrame) -> DataFrame:
    """Build dispositions for routed files that no import reads.

    Files that match no feed are assigned to ``unknown/`` under their original name. The rest arrived
    after their feed was published, and are marked as failed and kept for inspection.
    """
    is_unknown = col("feed") == UNKNOWN
    disposition = when(is_unknown, "unknown").otherwise("failed")
    destination = when(is_unknown, concat(lit("unknown/"), "file_name")).otherwise(
        _failed_file_path()
    )
    return DISPOSITIONS.conform(
        files.withColumns({"disposition": disposition, "destination": destination})
    )


def _failed_file_path() -> Column:
    stem = regexp_replace("file_name", r"\.xml\z", "")
    return format_string(
        "failed/%s.xml", concat_ws("_", stem, format_file_timestamp(col("modified_at")))
    )
