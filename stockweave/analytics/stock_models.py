"""Outflow and stockout models. Both train only on stock log entries before a cutoff date."""

from datetime import date

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    floor,
    greatest,
    lag,
    lit,
    log1p,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from stockweave.analytics.stock_history import (
    ORDER_COLUMNS,
    SKU_WAREHOUSE_KEYS,
    daily_movements,
    filter_stock_level_entries,
)
from stockweave.operators.joins import join_summary
from stockweave.sources.scratch import materialize

HORIZON_DAYS = 28
# Half-life of the exponential recency weighting, measured back from the cutoff.
_HALF_LIFE_DAYS = 180
# Ridge penalty: the slope is halved when the training days have this standard deviation.
_TREND_RIDGE_DAYS = 20
# Lower bound on the trend, as a fraction of the mean.
_TREND_FLOOR = 0.1
_RISK_FEATURES = (
    "log_quantity",
    "log_outflow",
    "log_recent_outflow",
    "log_entries",
    "out_share",
    "short",
)


def outflow_forecast(
    log: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each warehouse's ``forecast`` and ``actual`` daily outflow, starting at ``cutoff``.

    A single warehouse's daily sales are too sparse to model. The trend and weekly seasonality are
    therefore fitted to the total across warehouses, and each warehouse's share of that total is
    estimated from its own history since it opened.
    """
    day = datediff("log_date", lit(cutoff))
    daily_df = materialize(
        daily_movements(log).select("stock_id", "log_date", "outflow")
    )
    history_df = daily_df.filter(day < 0).select(
        "stock_id", day.alias("day"), col("outflow").cast("double")
    )
    weighted_outflow = F.sum(col("outflow") * _recency_weight()).alias("weighted")
    # An unpartitioned window is safe here: there is only one row per calendar day.
    day_desc_window = Window.orderBy(desc("day"))
    daily_totals_df = (
        history_df.groupBy("day")
        .agg(weighted_outflow)
        .withColumns(
            {
                "days_covered": lag("day", default=0).over(day_desc_window)
                - col("day"),
                "weighted_since": F.sum("weighted").over(day_desc_window),
            }
        )
    )
    total_forecast = _forecast_total_outflow(daily_totals_df, horizon)

    warehouse_totals_df = history_df.groupBy("stock_id").agg(
        weighted_outflow, F.min("day").alias("day")
    )
    forecast = F.round(coalesce("share", lit(0.0)) * col("expected"), 4)
    return (
        join_summary(
            warehouse_totals_df,
            daily_totals_df.select("day", "weighted_since"),
            ["day"],
        )
        .select("stock_id", try_divide("weighted", "weighted_since").alias("share"))
        .select("*", posexplode(lit(total_forecast)).alias("day", "expected"))
        .withColumn("log_date", date_add(lit(cutoff), "day"))
        .join(daily_df.filter(day >= 0), ["stock_id", "log_date"], "left")
        .withColumns({"actual": coalesce("outflow", lit(0)), "forecast": forecast})
        .select("stock_id", "log_date", "actual", "forecast")
    )


def stockout_risk(
    log: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS, periods: int = 8
) -> DataFrame:
    """Predict the stockout ``risk`` for each SKU-warehouse pair in stock at ``cutoff``.

    The risk is the probability of a stockout within ``horizon`` days. A logistic regression is
    trained on snapshots at the start of each of the last ``periods`` intervals of that length.
    ``ran_out`` is the outcome observed in the log.
    """
    examples_df = materialize(_build_risk_examples(log, cutoff, horizon, periods))
    intercept, weights = _fit_logistic(examples_df.filter(col("period") < 0))
    log_odds = sum(
        (col(name) * w for name, w in zip(_RISK_FEATURES, weights)), lit(intercept)
    )
    risk = 1 / (1 + exp(-log_odds))
    return examples_df.filter(col("period") == 0).select(
        *SKU_WAREHOUSE_KEYS, "quantity", "ran_out", risk.alias("risk")
    )


def _recency_weight() -> Column:
    return F.pow(0.5, -col("day") / _HALF_LIFE_DAYS)


def _forecast_total_outflow(daily_totals_df: DataFrame, horizon: int) -> np.ndarray:
    """Forecast total daily outflow as a ridge-regularised trend times a weekday factor.

    Both are fitted to every past ``day`` with entries, using one row of sufficient statistics per
    weekday. Each day's weight also covers the days without entries that follow it.
    """
    day = col("day").cast("double")
    weight = _recency_weight() * col("days_covered")
    terms = (
        weight,
        weight * day,
        weight * day * day,
        col("weighted"),
        col("weighted") * day,
    )
    sums = np.zeros((7, len(terms)))
    for weekday, *values in (
        daily_totals_df.groupBy(pmod("day", 7)).agg(*map(F.sum, terms)).collect()
    ):
        sums[weekday] = values
    if not sums[:, 3].any():
        return np.zeros(horizon)
    _, mean_x, mean_xx, mean_y, mean_xy = sums.sum(axis=0) / sums[:, 0].sum()
    slope = (mean_xy - mean_x * mean_y) / (mean_xx - mean_x**2 + _TREND_RIDGE_DAYS**2)
    forecast_days = np.arange(horizon)
    trend = np.maximum(mean_y + slope * (forecast_days - mean_x), _TREND_FLOOR * mean_y)
    # Additive smoothing: one extra average day per weekday dampens seasonality for short histories.
    seasonality = sums[:, 3] + mean_y
    return trend * seasonality[forecast_days % 7] / seasonality.mean()


def _build_risk_examples(
    log: DataFrame, cutoff: date, horizon: int, periods: int
) -> DataFrame:
    """Build features and a label for each SKU-warehouse pair in stock at the start of a ``period``.

    Period 0 starts at the cutoff. The log is pre-aggregated by pair and period, with all older
    entries in one bucket, so each pair has at most ``periods`` + 2 rows regardless of skew.
    """
    day = datediff(col("logged_at").cast("date"), lit(cutoff))
    period_stats_df = (
        filter_stock_level_entries(log)
        .filter(day < horizon)
        .select(*SKU_WAREHOUSE_KEYS, *ORDER_COLUMNS, "after_count", "diff_count")
        .distinct()
        .groupBy(
            *SKU_WAREHOUSE_KEYS,
            greatest(floor(day / horizon), lit(-periods - 1)).alias("logged_in")
        )
        .agg(
            F.max(struct(*ORDER_COLUMNS, "after_count")).after_count.alias("level"),
            F.sum(greatest(-col("diff_count"), lit(0))).alias("outflow"),
            count("*").alias("entries"),
            count_if(col("after_count") <= 0).alias("outs"),
            F.min(day).alias("first_day"),
        )
    )
    period = col("period")
    entry_period = col("logged_in")

    def lookback_value(column: str, lookback: int = periods + 1) -> Column:
        return when(entry_period.between(period - lookback, period - 1), col(column))

    quantity = max_by("level", lookback_value("logged_in"))
    age_in_periods = (period * horizon - F.min("first_day")) / horizon + 1
    avg_outflow = F.sum(lookback_value("outflow")).cast("double") / age_in_periods
    target_periods = sequence(greatest(entry_period, lit(-periods)), lit(0))
    return (
        period_stats_df.withColumn("period", explode(target_periods))
        .groupBy(*SKU_WAREHOUSE_KEYS, period)
        .agg(
            quantity.alias("quantity"),
            F.max((entry_period == period) & (col("outs") > 0)).alias("ran_out"),
            log1p(quantity).alias("log_quantity"),
            log1p(avg_outflow).alias("log_outflow"),
            log1p(coalesce(F.sum(lookback_value("outflow", 3)), lit(0))).alias(
                "log_recent_outflow"
            ),
            F.log(F.sum(lookback_value("entries")) / age_in_periods).alias(
                "log_entries"
            ),
            (
                F.sum(lookback_value("outs")) / (F.sum(lookback_value("entries")) + 1)
            ).alias("out_share"),
            (avg_outflow / (avg_outflow + F.abs(quantity) + 1)).alias("short"),
        )
        .filter(col("quantity") > 0)
    )


def _fit_logistic(training_df: DataFrame) -> tuple[float, list[float]]:
    """Return the intercept and feature weights, or only smoothed base log-odds if a class is absent."""
    num_examples, num_positives = training_df.agg(
        count("*"), count_if("ran_out")
    ).first()
    if num_positives in (0, num_examples):
        return (
            float(np.log((num_positives + 1) / (num_examples - num_positives + 1))),
            [],
        )
    labelled_df = training_df.withColumn("label", col("ran_out").cast("double"))
    features_df = VectorAssembler(
        inputCols=list(_RISK_FEATURES), outputCol="features"
    ).transform(labelled_df)
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3).fit(
        features_df
    )
    # Round for reproducible scores, since floating-point summation order varies between runs.
    return round(model.intercept, 4), [
        round(float(weight), 4) for weight in model.coefficients
    ]
