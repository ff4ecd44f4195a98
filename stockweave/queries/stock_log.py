"""Queries over the stock log."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stockweave.analytics import stock_history, stock_models
from stockweave.feeds import STOCK_FEED
from stockweave.plans.maintenance import trim_stock_log
from stockweave.plans.syncs import sync_lines
from stockweave.queries.snapshot import Snapshot, get_run_options
from stockweave.tables import CATALOG_TABLES, STOCK_LOG, STOCK_ROWS


def stock_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a retention period of one calendar year and return the published stock log."""
    store = Snapshot(spark, data_dir).store(STOCK_LOG)
    trim_stock_log(store, get_run_options(spark).run_time)
    return store.read(STOCK_LOG)


def stock_log_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published log after each stock delivery appends its changes and applies retention."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.store(*CATALOG_TABLES, STOCK_LOG)
    options = replace(get_run_options(spark), log_changes=True)
    sync_lines(store, STOCK_FEED, snapshot.lines(STOCK_FEED), options, complete=False)
    return store.read(STOCK_LOG)


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end stock levels for each warehouse."""
    return stock_history.month_end_stock(_read_stock_log(spark, data_dir))


def product_stock_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock movements in chronological order, with the cumulative net change."""
    return stock_history.stock_card(_read_stock_log(spark, data_dir))


def stock_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock rows that were changed without a log entry."""
    snapshot = Snapshot(spark, data_dir)
    return stock_history.unlogged_changes(
        snapshot.read(STOCK_LOG), snapshot.read(STOCK_ROWS)
    )


def stock_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing entries and incorrect quantity deltas in the stock log."""
    return stock_history.log_gaps(_read_stock_log(spark, data_dir))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout periods and their durations for each SKU and warehouse."""
    return stock_history.stockout_periods(_read_stock_log(spark, data_dir))


def busiest_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for roughly 1% or more of a warehouse's log entries."""
    return stock_history.busiest_products(_read_stock_log(spark, data_dir))


def stock_outflow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily outflow for each warehouse."""
    return stock_models.outflow_forecast(
        _read_stock_log(spark, data_dir), _get_holdout_cutoff(spark)
    )


def stockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted four-week stockout risk and actual outcome for each SKU and warehouse."""
    return stock_models.stockout_risk(
        _read_stock_log(spark, data_dir), _get_holdout_cutoff(spark)
    )


def _get_holdout_cutoff(spark: SparkSession) -> date:
    """Return the training cutoff date. The last four weeks are held out for evaluation."""
    return get_run_options(spark).run_time.date() - timedelta(
        days=stock_models.HORIZON_DAYS
    )


def _read_stock_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read(STOCK_LOG)
