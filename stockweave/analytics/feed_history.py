"""Change history across successive full exports, which the sync loses by overwriting rows.

``delivery_ids`` lists the accepted deliveries in order, and ``validated`` holds their validation results.
A key occurs at most once per delivery, so group size is bounded by the number of deliveries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, row_number, when

from stockweave.functions.conditions import is_distinct_from
from stockweave.operators.backlog import (
    collect_by_delivery,
    explode_deliveries,
    get_staged_value,
)
from stockweave.operators.validation import explode_staged_entries, get_staged_rows

_KEY_COLUMNS = ["product_key", "warehouse_key"]


def price_history(delivery_ids: Sequence[int], validated: DataFrame) -> DataFrame:
    """Return one row per key and run of consecutive warehouse exports with the same price and flags.

    ``to_delivery`` is the export in which the values changed or the key was absent; null if still current.
    """
    value_columns = ["price", "it_rrc", "arch"]
    position = _delivery_index(delivery_ids)
    # Gaps and islands: a delivery's position minus its rank among equal values is constant within a run.
    rank = row_number().over(
        Window.partitionBy(*_KEY_COLUMNS, *value_columns).orderBy("delivery_id")
    )
    return (
        get_staged_rows(validated)
        .withColumn("run", position - rank)
        .groupBy(*_KEY_COLUMNS, *value_columns, "run")
        .agg(
            F.min("delivery_id").alias("from_delivery"),
            get(_delivery_ids_array(delivery_ids), F.max(position) + 1).alias(
                "to_delivery"
            ),
        )
        .select(*_KEY_COLUMNS, "from_delivery", "to_delivery", *value_columns)
    )


def stock_delta(delivery_ids: Sequence[int], validated: DataFrame) -> DataFrame:
    """Return the quantities added, changed or removed since the previous stock export."""
    quantities = collect_by_delivery(
        explode_staged_entries(validated),
        delivery_ids,
        _KEY_COLUMNS,
        col("quantity"),
        "quantities",
    )
    old = get_staged_value("quantities", "previous_delivery")
    new = get_staged_value("quantities", "delivery_id")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        explode_deliveries(quantities, delivery_ids[1:])
        .withColumn(
            "previous_delivery",
            get(_delivery_ids_array(delivery_ids), _delivery_index(delivery_ids) - 1),
        )
        .filter(is_distinct_from(old, new))
        .select(
            "delivery_id",
            *_KEY_COLUMNS,
            "previous_delivery",
            change_type.alias("change_type"),
            old.alias("old_quantity"),
            new.alias("new_quantity"),
        )
    )


def _delivery_ids_array(delivery_ids: Sequence[int]) -> Column:
    return lit(list(delivery_ids)).cast("array<bigint>")


def _delivery_index(delivery_ids: Sequence[int]) -> Column:
    return (
        array_position(_delivery_ids_array(delivery_ids), col("delivery_id")).cast(
            "int"
        )
        - 1
    )
