"""Import health metrics computed from historical run reports across shops.

Rows with the same ``report_id`` are duplicates and count once. Reports are projected to the
required columns before deduplication, so their long error lists are never shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    exp,
    explode,
    expm1,
    get,
    greatest,
    lit,
    log1p,
    percentile_approx,
    regexp_replace,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    trim,
    when,
    zip_with,
)

from stockweave.functions.conditions import where_computed
from stockweave.functions.text import WHITE_SPACE
from stockweave.functions.times import (
    MICROS_PER_SECOND,
    instant_micros,
    micros_to_local_date,
    micros_to_seconds,
)
from stockweave.operators.joins import join_summary
from stockweave.operators.ordered import OrderedGroups
from stockweave.operators.reports import was_applied
from stockweave.operators.verdicts import FAILED, SUCCESS, WITH_ERRORS
from stockweave.sources.scratch import materialize

_SHOP_FEED_KEYS = ["site_id", "file_name"]
_ORDER_COLUMNS = ["finished", "report_id"]
# A change by this factor counts as normal even for a series with very low variance.
_MIN_SPREAD = 1.5
# With this many other runs, a shop's own baseline has the same weight as the pooled baseline.
_MIN_BASELINE_RUNS = 5


def daily_health(reports: DataFrame) -> DataFrame:
    """Aggregate run outcomes, record counts, rejects and maximum duration per local day and feed."""
    status = col("status")
    row_error_count = coalesce(array_size("row_errors.line_no"), "rejected", lit(0))
    return (
        _with_run_timing(reports.withColumn("row_error_count", row_error_count))
        .select(
            "report_id",
            micros_to_local_date(col("finished")).alias("run_date"),
            "file_name",
            status,
            coalesce("products_parsed", lit(0)).alias("products_parsed"),
            "row_error_count",
            "duration",
        )
        .distinct()
        .groupBy("run_date", "file_name")
        .agg(
            count("run_date").alias("runs"),
            count_if(status == SUCCESS).alias("succeeded"),
            count_if(status == WITH_ERRORS).alias("with_errors"),
            count_if(status == FAILED).alias("failed"),
            F.sum("products_parsed").alias("products_parsed"),
            F.sum("row_error_count").alias("row_error_count"),
            micros_to_seconds(F.max("duration")).alias("longest_seconds"),
        )
        .filter(col("runs") > 0)
    )


def outages(reports: DataFrame) -> DataFrame:
    """Find periods of consecutive failed runs per shop and feed, with the time to recovery."""
    runs = (
        _with_run_timing(reports)
        .transform(where_computed, col("finished").isNotNull())
        .select(*_SHOP_FEED_KEYS, *_ORDER_COLUMNS, "status", "fatal_error.error_type")
    )
    first_failure = col("first")
    recovery = col("closer")
    return (
        OrderedGroups(materialize(runs), _SHOP_FEED_KEYS, _ORDER_COLUMNS)
        .runs(col("status") == FAILED, "error_type")
        .select(
            first_failure.report_id.alias("first_report_id"),
            *_SHOP_FEED_KEYS,
            col("length").alias("failures"),
            first_failure.error_type.alias("first_error_type"),
            recovery.report_id.alias("recovery_report_id"),
            micros_to_seconds(recovery.finished - first_failure.finished).alias(
                "outage_seconds"
            ),
        )
    )


def stale_imports(reports: DataFrame) -> DataFrame:
    """Find runs that applied an export older than one already applied for the same shop and feed."""
    export_time = col("exported")
    max_prior_export_time = col("newest")
    runs = (
        _with_run_timing(reports.filter(was_applied()))
        .withColumn("exported", instant_micros("info_update_date"))
        .transform(
            where_computed, col("finished").isNotNull() & export_time.isNotNull()
        )
        .select(*_SHOP_FEED_KEYS, *_ORDER_COLUMNS, "info_update_date", export_time)
    )
    lag_seconds = micros_to_seconds(max_prior_export_time - export_time).alias(
        "seconds_behind"
    )
    return (
        OrderedGroups(materialize(runs), _SHOP_FEED_KEYS, _ORDER_COLUMNS)
        .preceding(maxima={"newest": export_time})
        .filter(export_time < max_prior_export_time)
        .select("report_id", *_SHOP_FEED_KEYS, "info_update_date", lag_seconds)
    )


def error_patterns(row_errors: DataFrame) -> DataFrame:
    """Group ``ROW_ERRORS`` rows by message after masking numbers and normalizing whitespace."""
    masked = regexp_replace("message", "[0-9]+", "#")
    pattern = trim(regexp_replace(masked, f"[{WHITE_SPACE}]+", " ")).alias(
        "error_pattern"
    )
    return (
        row_errors.filter(col("message").isNotNull())
        .groupBy(*_SHOP_FEED_KEYS, "report_id", pattern)
        .agg(count_distinct(struct("file_id", "position")).alias("errors"))
        .groupBy("file_name", "error_pattern")
        .agg(
            F.sum("errors").alias("error_count"),
            count("*").alias("report_count"),
            count_distinct("site_id").alias("site_count"),
        )
    )


def duration_model(reports: DataFrame) -> DataFrame:
    """Fit a linear regression of run duration on record count per feed, for capacity planning."""
    seconds = col("duration") / MICROS_PER_SECOND
    record_count = col("products_parsed")
    runs = (
        _with_run_timing(reports.filter(was_applied()))
        .transform(where_computed, col("duration").isNotNull())
        .select("report_id", "file_name", record_count, "duration")
        .distinct()
    )
    has_variance = F.min(record_count) < F.max(record_count)
    models = runs.groupBy("file_name").agg(
        count("*").alias("report_count"),
        when(has_variance, regr_intercept(seconds, record_count)).alias("base_seconds"),
        when(has_variance, regr_slope(seconds, record_count)).alias(
            "seconds_per_record"
        ),
    )
    # Compute residuals directly: deriving the error from moments is numerically unstable for a close fit.
    residual = seconds - col("base_seconds") - col("seconds_per_record") * record_count
    return (
        join_summary(runs, models, ["file_name"], "inner")
        # Group by a struct to avoid skew: grouping by the join key would keep each feed's runs in one task.
        .groupBy(struct(models.columns).alias("line"))
        .agg(sqrt(avg(residual * residual)).alias("rmse_seconds"))
        .select("line.*", "rmse_seconds")
    )


def suspicious_runs(reports: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Detect runs with anomalous record, deletion or reset counts for their shop and feed.

    Every non-failed run is scored on ``log1p`` of each count, so zeros are included. A signal's
    baseline range spans its 10th to 90th percentile; the fewer runs a shop has, the more that range
    is shrunk toward the feed's pooled range across all shops. ``score`` is the distance beyond a bound,
    scaled by that bound's distance from the median; each side has its own scale because shops mix full
    exports with small ones. Returns one row per run and signal that scores above ``threshold``.
    Deletions and resets are flagged only when they are high.
    """
    metrics = col("metrics")
    signals = create_map(
        *(lit("records"), col("products_parsed")),
        *(lit("deletions"), coalesce(metrics.db_deleted, metrics.stocks_deleted)),
        *(lit("resets"), metrics.products_reset),
    )
    series_keys = [*_SHOP_FEED_KEYS, "signal"]
    pooled_keys = ["file_name", "signal"]
    observations = (
        reports.filter(col("status") != FAILED)
        .select(
            "report_id", *_SHOP_FEED_KEYS, explode(signals).alias("signal", "observed")
        )
        .filter(col("observed").isNotNull())
        .distinct()
    )
    log_count = log1p(greatest("observed", lit(0)))
    percentiles = percentile_approx(log_count, [0.1, 0.5, 0.9])
    shop_stats = observations.groupBy(series_keys).agg(
        (count("*") - 1).alias("other_runs"), percentiles.alias("own")
    )
    shop_weight = 1 - 1 / (1 + F.pow(col("other_runs") / _MIN_BASELINE_RUNS, 2))
    baseline = zip_with(
        "own",
        "pooled",
        lambda shop, pooled: shop_weight * shop + (1 - shop_weight) * pooled,
    )
    profiles = join_summary(
        shop_stats,
        observations.groupBy(pooled_keys).agg(percentiles.alias("pooled")),
        pooled_keys,
    )

    def compute_spread(bound: Column) -> Column:
        """Return the bound's distance from the median, with a minimum that grows for small counts.

        Like Poisson counts, small counts vary by more than a fixed factor.
        """
        return greatest(
            F.abs(bound - median), math.log(_MIN_SPREAD) + 2 * exp(-bound / 2)
        )

    low, median, high = (get("usual", index) for index in range(3))
    lower_tail_score = when(
        col("signal") == "records", (low - log_count) / compute_spread(low)
    )
    score = greatest((log_count - high) / compute_spread(high), lower_tail_score)
    baseline_columns = {"usual_low": low, "typical": median, "usual_high": high}
    return (
        join_summary(
            observations,
            profiles.select(*series_keys, baseline.alias("usual")),
            series_keys,
            "inner",
        )
        .filter(score > threshold)
        .select(
            "report_id",
            *series_keys,
            "observed",
            *(
                F.round(expm1(value)).try_cast("bigint").alias(name)
                for name, value in baseline_columns.items()
            ),
            score.alias("score"),
        )
    )


def _with_run_timing(reports: DataFrame) -> DataFrame:
    """Add ``started``, ``finished`` and ``duration`` in microseconds; negative durations become null."""
    duration = col("finished") - col("started")
    with_timestamps = reports.withColumns(
        {n: instant_micros(f"{n}_at") for n in ("started", "finished")}
    )
    return with_timestamps.withColumn("duration", when(duration >= 0, duration))
