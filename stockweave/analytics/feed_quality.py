"""Profile raw feed records to find data quality issues at the source."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
    struct,
    when,
    xxhash64,
)

from stockweave.feeds import ENTRY_QUANTITY, WAREHOUSE_FEED, Feed
from stockweave.functions.conditions import case_when, where_computed
from stockweave.functions.fields import ExternalId, Field
from stockweave.functions.text import fold_id, is_blank, is_missing
from stockweave.operators.validation import (
    validate_records,
    is_complete_entry,
    get_staged_rows,
)

_VALUE_CATEGORIES = ("null", "empty", "blank", "good", "bad")
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# Limits a quantile's rank error to 1/1000 of the group size.
_QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14


def field_profile(records: DataFrame, feed: Feed) -> DataFrame:
    """Count null, empty, blank, valid and invalid values per delivery and field.

    The import reports only a record's first error; this validates each field independently and also
    returns its most frequent invalid value.
    """

    def classify_field(field: Field) -> Column:
        raw = col(field.name)
        error = field.misfit(raw) if isinstance(field, ExternalId) else field.error(raw)
        conditions = (raw.isNull(), raw == "", is_blank(raw), error.isNull(), lit(True))
        category = case_when(enumerate(conditions))
        return struct(
            lit(field.name).alias("field_name"),
            category.alias("kind"),
            raw.alias("raw"),
        )

    category, count = col("kind"), col("count")
    is_invalid = category == _VALUE_CATEGORIES.index("bad")
    category_counts = [
        F.sum(when(category == index, count).otherwise(0)).alias(f"{name}_count")
        for index, name in enumerate(_VALUE_CATEGORIES)
    ]
    most_frequent = F.min(when(is_invalid, struct(-count, "bad_value"))).bad_value
    return (
        records.select("delivery_id", inline(array(*map(classify_field, feed.fields))))
        .groupBy(
            "delivery_id",
            "field_name",
            category,
            when(is_invalid, col("raw")).alias("bad_value"),
        )
        .count()
        .groupBy("delivery_id", "field_name")
        .agg(*category_counts, most_frequent.alias("top_bad_value"))
    )


def total_mismatches(validated: DataFrame) -> DataFrame:
    """Return valid stock records whose reported total differs from the sum of their entries."""
    total_type = "decimal(25,3)"
    entry_sum = aggregate(
        "counted",
        lit(0).cast(total_type),
        lambda total, entry: (total + ENTRY_QUANTITY.value(entry.quantity)).cast(
            total_type
        ),
    )
    return (
        get_staged_rows(validated)
        .withColumn("counted", F.filter("entries", is_complete_entry))
        .select(
            "line_id",
            "delivery_id",
            "product_id_1c",
            "total_quantity",
            size("counted").cast("bigint").alias("entry_count"),
            entry_sum.alias("entry_sum"),
        )
        .withColumn("difference", col("total_quantity") - col("entry_sum"))
        .transform(where_computed, col("difference") != 0)
    )


def key_counts(warehouse_records: DataFrame) -> DataFrame:
    """Estimate distinct products and keys per delivery, plus cumulative distinct keys.

    This is a cheap check for incomplete exports: only fixed-size per-delivery sketches are shuffled.
    """
    product = col("product_id_1c")
    warehouse = col("stock_id_1c")
    sketches = (
        warehouse_records.filter(~is_missing(product) & ~is_missing(warehouse))
        .select(
            "delivery_id",
            xxhash64(fold_id(product)).alias("product"),
            xxhash64(fold_id(product), fold_id(warehouse)).alias("pair"),
        )
        .groupBy("delivery_id")
        .agg(
            F.count("*").alias("record_count"),
            hll_sketch_agg("product", _SKETCH_BITS).alias("products"),
            hll_sketch_agg("pair", _SKETCH_BITS).alias("pairs"),
        )
    )
    # The unpartitioned window is safe because there is only one row per delivery.
    cumulative_sketch = hll_union_agg("pairs").over(Window.orderBy("delivery_id"))
    return sketches.select(
        "delivery_id",
        "record_count",
        hll_sketch_estimate("products").alias("product_count"),
        hll_sketch_estimate("pairs").alias("pair_count"),
        hll_sketch_estimate(cumulative_sketch).alias("pairs_so_far"),
    )


def price_quantiles(warehouse_records: DataFrame) -> DataFrame:
    """Estimate price quantiles per delivery and warehouse; unit errors appear as a distribution shift."""
    quantiles = percentile_approx(
        "price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_staged_rows(validate_records(warehouse_records, WAREHOUSE_FEED))
        .groupBy("delivery_id", "warehouse_key")
        .agg(F.count("price").alias("price_count"), quantiles.alias("quantiles"))
        .filter(col("price_count") > 0)
        .withColumns(
            {name: get("quantiles", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )
