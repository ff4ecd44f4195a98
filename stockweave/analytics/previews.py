"""Dry runs that preview how each accepted delivery, applied independently, would change the stored tables.

``delivery_ids`` lists the accepted deliveries, and ``validated`` holds their validation results.
The stored tables are joined once, regardless of the number of deliveries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    datediff,
    lit,
    struct,
    when,
)

from stockweave.feeds import STOCK_FEED, WAREHOUSE_FEED, Feed
from stockweave.functions.conditions import is_distinct_from
from stockweave.functions.text import fold_id, is_missing
from stockweave.operators.backlog import (
    collect_by_delivery,
    explode_deliveries,
    get_staged_value,
)
from stockweave.operators.catalog_sync import Catalog
from stockweave.operators.joins import join_summary
from stockweave.operators.validation import is_valid, get_staged_rows
from stockweave.tables import WAREHOUSE_PRICES

_KEY_COLUMNS = WAREHOUSE_FEED.keys
_ID_COLUMNS = [external_id.name for external_id in WAREHOUSE_FEED.ids]
_VALUE_COLUMNS = [
    name for name in WAREHOUSE_PRICES.columns if name in WAREHOUSE_FEED.values
]


def warehouse_changes(
    delivery_ids: Sequence[int], validated: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return each delivery's inserts, updates and missing rows, listing the changed columns for updates."""
    row = struct(*_ID_COLUMNS, *_VALUE_COLUMNS)
    updates = collect_by_delivery(
        get_staged_rows(validated), delivery_ids, _KEY_COLUMNS, row, "staged"
    )
    joined = (
        _with_join_keys(prices)
        .select(*_KEY_COLUMNS, row.alias("old"))
        .join(updates, _KEY_COLUMNS, "full")
    )
    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",", *(when(is_distinct_from(old[c], new[c]), c) for c in _VALUE_COLUMNS)
    )
    change_type = (
        when(new.isNull(), when(old.isNotNull(), "missing"))
        .when(old.isNull(), "insert")
        .when(changed_columns != "", "update")
    )
    return (
        explode_deliveries(joined, delivery_ids)
        .withColumn("new", get_staged_value("staged", "delivery_id"))
        .filter(change_type.isNotNull())
        .select(
            "delivery_id",
            *(coalesce(old[name], new[name]).alias(name) for name in _ID_COLUMNS),
            change_type.alias("change_type"),
            when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
            old.price.alias("old_price"),
            new.price.alias("new_price"),
        )
    )


def delete_impact(
    delivery_ids: Sequence[int], validated: DataFrame, prices: DataFrame
) -> DataFrame:
    """Count rows the delete flag would remove per warehouse, and how many are due only to rejected records."""
    joined = join_summary(
        _with_join_keys(prices),
        _collect_deliveries_by_key(validated, WAREHOUSE_FEED),
        _KEY_COLUMNS,
    )
    return (
        explode_deliveries(joined, delivery_ids)
        .groupBy("delivery_id", "warehouse_key")
        .agg(
            count("*").alias("stored_rows"),
            count_if(~_is_key_staged().eqNullSafe(True)).alias("deleted_rows"),
            count_if(~_is_key_staged()).alias("deleted_by_reject"),
        )
        .withColumn("deleted_share", col("deleted_rows") / col("stored_rows"))
    )


def reset_impact(
    delivery_ids: Sequence[int], validated: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the products that Reset would zero, with the reason and affected SKU and stock totals."""
    null_quantity = lit(None).alias("quantity")
    product_totals = (
        catalog.stock_rows.select("product_id", "quantity", lit(False).alias("is_sku"))
        .unionByName(
            catalog.skus.select("product_id", null_quantity, lit(True).alias("is_sku"))
        )
        .groupBy("product_id")
        .agg(
            count_if("is_sku").alias("sku_count"),
            count_if(~col("is_sku")).alias("stock_rows"),
            F.sum("quantity").alias("stock_quantity"),
        )
    )
    products = join_summary(
        catalog.product_keys(),
        _collect_deliveries_by_key(validated, STOCK_FEED),
        STOCK_FEED.keys,
    )
    reason = when(is_missing(col("product_key")), "no_id").when(
        ~_is_key_staged(), "rejected"
    )
    total_columns = ["sku_count", "stock_rows", "stock_quantity"]
    return (
        explode_deliveries(products, delivery_ids)
        .filter(~_is_key_staged().eqNullSafe(True))
        .join(product_totals, "product_id", "left")
        .select(
            "delivery_id",
            "product_id",
            reason.otherwise("absent").alias("reason"),
            *total_columns,
        )
        .fillna(0, total_columns)
    )


def stale_overwrites(validated: DataFrame, prices: DataFrame) -> DataFrame:
    """Find staged rows with an older edit date than a stored or previously delivered row for the same key.

    The sync applies them regardless, so they would overwrite newer data.
    """
    stored = (
        _with_join_keys(prices)
        .groupBy(_KEY_COLUMNS)
        .agg(F.max("edit_date").alias("edit_date"))
    )
    columns = ["line_id", "delivery_id", *_ID_COLUMNS, "price", "edit_date"]
    staged = get_staged_rows(validated).select(*_KEY_COLUMNS, *columns)
    # Each key has at most one row per accepted delivery. The stored row's null delivery_id sorts first.
    delivery_window = Window.partitionBy(_KEY_COLUMNS).orderBy(
        asc_nulls_first("delivery_id")
    )
    return (
        staged.unionByName(stored, allowMissingColumns=True)
        .withColumn("newest_known", F.max("edit_date").over(delivery_window))
        .filter(col("edit_date") < col("newest_known"))
        .select(*columns, "newest_known")
        .withColumn("days_behind", datediff("newest_known", "edit_date"))
    )


def _with_join_keys(prices: DataFrame) -> DataFrame:
    return prices.withColumns(
        {field.key: fold_id(field.name) for field in WAREHOUSE_FEED.ids}
    )


def _collect_deliveries_by_key(validated: DataFrame, feed: Feed) -> DataFrame:
    """For each key, collect the deliveries with a valid record and the deliveries with any record.

    An empty id is excluded as having no key, even though it normalizes to the same value as a single space.
    """
    for external_id in feed.ids:
        validated = validated.filter(col(external_id.name) != "")
    return validated.groupBy(feed.keys).agg(
        collect_set(when(is_valid(), col("delivery_id"))).alias("listed_in"),
        collect_set("delivery_id").alias("mentioned_in"),
    )


def _is_key_staged() -> Column:
    """Return true if the delivery stages the key, false if all its records are rejected, null if absent."""
    delivery_id = col("delivery_id")
    return when(
        array_contains("mentioned_in", delivery_id),
        array_contains("listed_in", delivery_id),
    )
