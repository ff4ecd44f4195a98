"""Match feed ids against the shop's ids. The import silently drops data for unmatched ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stockweave.functions.text import fold_id, is_missing
from stockweave.operators.catalog_sync import Catalog
from stockweave.operators.near_match import find_one_edit_pairs
from stockweave.operators.validation import explode_staged_entries, get_staged_rows
from stockweave.sources.scratch import materialize


def flag_id_matches(validated: DataFrame, flags: DataFrame) -> DataFrame:
    """Join valid flag records to stored ids on the normalized key and mark spelling differences."""
    stored = flags.select(
        fold_id("id_1c").alias("product_key"), col("id_1c").alias("stored_id")
    )
    return (
        get_staged_rows(validated)
        .join(stored, "product_key")
        .select("delivery_id", "line_id", col("id_1c").alias("feed_id"), "stored_id")
        .withColumn("spelled_differently", col("feed_id") != col("stored_id"))
    )


def unmatched_ids(validated: DataFrame, catalog: Catalog) -> DataFrame:
    """Return staged ids that fail the product, SKU or warehouse lookup, with occurrence counts."""

    def count_occurrences(staged: DataFrame, key: str) -> DataFrame:
        return staged.groupBy(key).agg(
            count("*").alias("occurrences"),
            F.min("delivery_id").alias("first_delivery"),
            F.max("delivery_id").alias("last_delivery"),
        )

    def find_unmatched(
        problem: str, feed_keys: DataFrame, catalog_keys: DataFrame, key: str
    ) -> DataFrame:
        unmatched = feed_keys.join(
            catalog_keys.select(key).distinct(), key, "left_anti"
        )
        return unmatched.select(lit(problem).alias("problem"), "*").withColumnRenamed(
            key, "id_key"
        )

    products = materialize(count_occurrences(get_staged_rows(validated), "product_key"))
    warehouses = materialize(
        count_occurrences(explode_staged_entries(validated), "warehouse_key")
    )
    return (
        find_unmatched("no_product", products, catalog.product_keys(), "product_key")
        .unionByName(
            find_unmatched("no_sku", products, catalog.sku_keys(), "product_key")
        )
        .unionByName(
            find_unmatched(
                "no_warehouse", warehouses, catalog.warehouse_keys(), "warehouse_key"
            )
        )
    )


def id_suggestions(stock_records: DataFrame, products: DataFrame) -> DataFrame:
    """Pair each unmatched feed id with products absent from the feed whose ids are one edit away."""
    catalog_keys = products.select("product_id", fold_id("id_1c").alias("catalog_key"))
    feed_keys = stock_records.select(
        fold_id("product_id_1c").alias("key"), lit(True).alias("in_feed")
    )
    unmatched_keys = materialize(
        feed_keys.union(catalog_keys.select("catalog_key", lit(False)))
        .groupBy("key")
        .agg(F.min("in_feed").alias("only_in_feed"), F.max("in_feed").alias("in_feed"))
        .filter((col("only_in_feed") == col("in_feed")) & ~is_missing(col("key")))
    )
    pairs = find_one_edit_pairs(
        unmatched_keys.filter(col("in_feed")).select(col("key").alias("feed_key")),
        unmatched_keys.filter(~col("in_feed")).select(col("key").alias("catalog_key")),
    )
    return pairs.join(catalog_keys, "catalog_key").select(
        "feed_key", "product_id", "catalog_key"
    )
