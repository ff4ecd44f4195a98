"""Catalog integrity checks for issues that cause a sync to update too many or too few rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    rtrim,
    when,
)

from stockweave import tables
from stockweave.functions.text import fold_id, is_missing
from stockweave.operators.catalog_sync import Catalog
from stockweave.operators.components import connected_components
from stockweave.operators.joins import join_summary


def duplicate_ids(catalog: Catalog) -> DataFrame:
    """Find external ids shared by multiple products, SKUs or warehouses; one feed record updates them all."""

    def select_ids(table: tables.Table, df: DataFrame, primary_key: str) -> DataFrame:
        table_name = lit(table.name).alias("table_name")
        return df.select(table_name, "id_1c", col(primary_key).alias("own_key"))

    return (
        select_ids(tables.PRODUCTS, catalog.products, "product_id")
        .unionByName(select_ids(tables.SKUS, catalog.skus, "sku_id"))
        .unionByName(select_ids(tables.WAREHOUSES, catalog.warehouses, "stock_id"))
        .filter(~is_missing(rtrim("id_1c")))
        .groupBy("table_name", fold_id("id_1c").alias("id_key"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("id_1c").alias("spellings"),
            F.min("own_key").alias("lowest_id"),
            F.max("own_key").alias("highest_id"),
        )
        .filter(col("row_count") > 1)
    )


def broken_links(catalog: Catalog) -> DataFrame:
    """Return one row per null, dangling or inconsistent foreign key.

    The sync either skips the affected rows or never prunes them.
    """

    def build_lookup(df: DataFrame, key: str, *extra_columns: Column) -> DataFrame:
        return df.select(key, lit(True).alias(f"{key}_known"), *extra_columns)

    def is_unmatched(key: str) -> Column:
        return col(f"{key}_known").isNull()

    def find_violations(df: DataFrame, **checks: Column) -> DataFrame:
        problem = explode(
            array(*(when(condition, name) for name, condition in checks.items()))
        )
        stock_id = (
            col("stock_id") if "stock_id" in df.columns else lit(None).cast("bigint")
        )
        violations = df.select(
            problem.alias("problem"), "product_id", "sku_id", stock_id.alias("stock_id")
        )
        return violations.filter(col("problem").isNotNull())

    products = build_lookup(catalog.products, "product_id")
    skus = build_lookup(catalog.skus, "sku_id", col("product_id").alias("parent_id"))
    stock_rows = (
        catalog.stock_rows.join(
            build_lookup(catalog.warehouses, "stock_id"), "stock_id", "left"
        )
        .join(skus, "sku_id", "left")
        .join(products, "product_id", "left")
    )
    violations = [
        find_violations(
            catalog.products.join(skus, "sku_id", "left"),
            product_without_default_sku=is_unmatched("sku_id"),
        ),
        find_violations(
            catalog.skus.join(products, "product_id", "left"),
            sku_without_product=is_unmatched("product_id"),
        ),
        find_violations(
            stock_rows,
            stock_without_sku=is_unmatched("sku_id"),
            stock_without_product=is_unmatched("product_id"),
            stock_without_warehouse=is_unmatched("stock_id"),
            stock_product_differs=col("product_id") != col("parent_id"),
        ),
    ]
    return reduce(DataFrame.unionByName, violations)


def identity_clusters(products: DataFrame, skus: DataFrame) -> DataFrame:
    """Cluster products that share a product or SKU external id, directly or transitively.

    Each product is linked only to the lowest product id per external id, so the edge count stays linear.
    """
    matched_skus = skus.join(products, "product_id", "left_semi")
    product_keys = (
        products.select("product_id", "id_1c")
        .unionByName(matched_skus.select("product_id", "id_1c"))
        .filter(~is_missing(rtrim("id_1c")))
        .select(col("product_id").alias("left"), fold_id("id_1c").alias("key"))
    )
    shared_keys = (
        product_keys.groupBy("key")
        .agg(F.min("left").alias("right"), F.max("left").alias("highest"))
        .filter(col("right") < col("highest"))
    )
    clusters = connected_components(
        join_summary(product_keys, shared_keys, ["key"], "inner")
    )
    return products.join(clusters, col("product_id") == col("node"), "left").select(
        "product_id",
        coalesce("component", "product_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def sku_total_mismatches(skus: DataFrame, stock_rows: DataFrame) -> DataFrame:
    """Return SKUs whose stored total differs from the sum of their stock rows."""
    totals = stock_rows.groupBy("sku_id").agg(
        count("*").alias("stock_rows"), F.sum("quantity").alias("stock_sum")
    )
    return (
        skus.select("sku_id", "product_id", "quantity")
        .join(totals, "sku_id", "left")
        .fillna(0, ["stock_rows", "stock_sum"])
        .withColumn("difference", coalesce("quantity", lit(0)) - col("stock_sum"))
        .filter(col("difference") != 0)
    )
