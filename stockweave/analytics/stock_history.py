"""Stock log analytics: historical levels, movements, stockouts and missing entries.

Rows with the same ``log_id`` are duplicates. Entries are ordered by event time, then by id, so
late-arriving entries are processed in the correct order.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    trunc,
)

from stockweave.operators.ordered import OrderedGroups
from stockweave.tables import QUANTITY_CHANGE

SKU_WAREHOUSE_KEYS = ["sku_id", "stock_id"]
ORDER_COLUMNS = ["logged_at", "log_id"]


def filter_stock_level_entries(log: DataFrame) -> DataFrame:
    """Keep rows with a non-null SKU, warehouse, timestamp and stock level."""
    return _drop_null_rows(log, *SKU_WAREHOUSE_KEYS, "logged_at", "after_count")


def latest_entry_agg() -> Column:
    """Return an aggregate for each group's latest entry. The input needs no deduplication."""
    return F.max(struct(*ORDER_COLUMNS, "after_count"))


def latest_levels(log: DataFrame) -> DataFrame:
    """Return the latest logged quantity per SKU and warehouse. Supports streaming input."""
    return (
        filter_stock_level_entries(log)
        .groupBy(SKU_WAREHOUSE_KEYS)
        .agg(latest_entry_agg().alias("last"))
        .select(
            *SKU_WAREHOUSE_KEYS,
            col("last.after_count").alias("quantity"),
            col("last.log_id").alias("last_log_id"),
            col("last.logged_at").alias("last_logged_at"),
        )
    )


def daily_movements(log: DataFrame) -> DataFrame:
    """Aggregate entry count, inflow and outflow per warehouse and day. Supports streaming input."""
    change, zero = col("diff_count"), lit(0)
    return (
        _drop_null_rows(log, "stock_id", "logged_at")
        .select(
            "log_id",
            "stock_id",
            col("logged_at").cast("date").alias("log_date"),
            change,
        )
        .dropDuplicates(["log_id"])
        .groupBy("stock_id", "log_date")
        .agg(
            count("*").alias("entry_count"),
            F.sum(greatest(change, zero)).alias("inflow"),
            F.sum(greatest(-change, zero)).alias("outflow"),
        )
    )


def unlogged_changes(log: DataFrame, stock_df: DataFrame) -> DataFrame:
    """Return SKU-warehouse pairs whose stored quantity differs from the latest logged quantity."""
    logged_df = latest_levels(log).withColumnRenamed("quantity", "logged_quantity")
    stored_quantity = coalesce("quantity", lit(0)).alias("stored_quantity")
    return (
        logged_df.join(stock_df, SKU_WAREHOUSE_KEYS, "left")
        .select(*SKU_WAREHOUSE_KEYS, "last_log_id", "logged_quantity", stored_quantity)
        .withColumn("difference", col("stored_quantity") - col("logged_quantity"))
        .filter(col("difference") != 0)
    )


def month_end_stock(log: DataFrame) -> DataFrame:
    """Return each warehouse's month-end stock, through the last month in the log.

    Instead of forward-filling levels per SKU, this computes the deltas between each SKU's monthly
    closing levels and takes their running sums per warehouse. All windows operate on monthly
    aggregates rather than individual entries.
    """
    month = col("month_start")
    entries_df = filter_stock_level_entries(log).withColumn(
        "month_start", trunc(col("logged_at").cast("date"), "month")
    )
    level = col("level")
    prev_level = lag(level).over(Window.partitionBy(SKU_WAREHOUSE_KEYS).orderBy(month))
    deltas = {
        "skus_known": prev_level.isNull().cast("int"),
        "skus_in_stock": (level > 0).cast("int")
        - (prev_level > 0).eqNullSafe(True).cast("int"),
        "closing_quantity": level - coalesce(prev_level, lit(0)),
    }
    warehouse_window = Window.partitionBy("stock_id").orderBy(month)
    fill_end_month = add_months(lead(month).over(warehouse_window), -1)
    totals_df = (
        entries_df.groupBy(*SKU_WAREHOUSE_KEYS, month)
        .agg(latest_entry_agg().after_count.alias("level"))
        .withColumns(deltas)
        .groupBy("stock_id", month)
        .agg(*(F.sum(name).alias(name) for name in deltas))
        .withColumns({name: F.sum(name).over(warehouse_window) for name in deltas})
        .withColumn("through", fill_end_month)
    )
    last_month = entries_df.agg(F.max(month)).scalar()
    months = sequence(month, coalesce("through", last_month), expr("INTERVAL 1 MONTH"))
    return totals_df.select(
        "stock_id",
        explode(months).alias("month_start"),
        "skus_known",
        "skus_in_stock",
        col("closing_quantity").cast("decimal(25,3)"),
    )


def stock_card(log: DataFrame) -> DataFrame:
    """Return each product's entries with a sequence number and the running net change."""
    change = coalesce("diff_count", lit(0))
    entries_df = _drop_null_rows(log, "product_id", "logged_at").select(
        "product_id", *ORDER_COLUMNS, "diff_count"
    )
    preceding_sums = {"earlier_entries": lit(1), "earlier_change": change}
    return (
        OrderedGroups(entries_df, ["product_id"], ORDER_COLUMNS)
        .preceding(sums=preceding_sums)
        .fillna(0, list(preceding_sums))
        .select(
            "log_id",
            "product_id",
            "logged_at",
            (col("earlier_entries") + 1).alias("entry_no"),
            "diff_count",
            (col("earlier_change") + change)
            .cast("decimal(26,3)")
            .alias("running_change"),
        )
    )


def log_gaps(log: DataFrame) -> DataFrame:
    """Find entries that don't start at the previous ``after_count`` or have a wrong ``diff_count``."""

    def build_check(problem: str, expected: Column, actual: Column) -> Column:
        return struct(
            lit(problem).alias("problem"),
            expected.cast(QUANTITY_CHANGE).alias("expected"),
            actual.cast(QUANTITY_CHANGE).alias("found"),
        )

    before_count = coalesce("before_count", lit(0))
    checks = array(
        build_check("gap", col("previous.after_count"), before_count),
        build_check("wrong_diff", col("after_count") - before_count, col("diff_count")),
    )
    entries_df = filter_stock_level_entries(log).select(
        *SKU_WAREHOUSE_KEYS, *ORDER_COLUMNS, "before_count", "after_count", "diff_count"
    )
    expected = col("expected")
    return (
        OrderedGroups(entries_df, SKU_WAREHOUSE_KEYS, ORDER_COLUMNS)
        .preceding(maxima={"previous": struct(*ORDER_COLUMNS, "after_count")})
        .select("log_id", *SKU_WAREHOUSE_KEYS, inline(checks))
        .filter(expected.isNotNull() & ~expected.eqNullSafe(col("found")))
        .select("log_id", "problem", *SKU_WAREHOUSE_KEYS, "expected", "found")
    )


def stockout_periods(log: DataFrame) -> DataFrame:
    """Return periods with stock <= 0 per SKU and warehouse. Ongoing periods have a null end."""
    is_out = (col("after_count") <= 0).alias("is_out")
    entries_df = filter_stock_level_entries(log).select(
        *SKU_WAREHOUSE_KEYS, *ORDER_COLUMNS, is_out
    )
    started_at = col("first.logged_at")
    ended_at = col("closer.logged_at")
    return (
        OrderedGroups(entries_df, SKU_WAREHOUSE_KEYS, ORDER_COLUMNS)
        .runs(col("is_out"))
        .select(
            col("first.log_id").alias("first_log_id"),
            *SKU_WAREHOUSE_KEYS,
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            call_function(
                "div", ended_at - started_at, expr("INTERVAL 1 SECOND")
            ).alias("out_seconds"),
            col("length").alias("entry_count"),
        )
    )


def busiest_products(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return each warehouse's most frequent products and estimated row counts, including duplicates.

    The result has every product with at least ``min_share`` of the rows, and none with less than
    half of that. Only one frequent-items sketch per task and warehouse is shuffled. The sketch is
    sized for an error below a quarter of ``min_share``, and the filter threshold is midway between
    the two bounds.
    """
    top_k = call_function(
        "approx_top_k",
        "product_id",
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(14 / min_share)),
    )
    return (
        _drop_null_rows(log, "stock_id", "product_id")
        .groupBy("stock_id")
        .agg(count("*").alias("warehouse_rows"), top_k.alias("top"))
        .select(
            "stock_id",
            "warehouse_rows",
            inline("top").alias("product_id", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= 0.75 * min_share * col("warehouse_rows"))
        .select("stock_id", "product_id", "warehouse_rows", "estimated_rows")
    )


def _drop_null_rows(log: DataFrame, *columns: str) -> DataFrame:
    # Unlike dropna, isNotNull predicates are pushed down to the Parquet scan.
    return log.filter(reduce(and_, (col(name).isNotNull() for name in columns)))
