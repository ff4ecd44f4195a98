"""Price and on-hand inventory reports built from the synced tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, when

from stockweave import tables
from stockweave.functions.text import fold_id
from stockweave.operators.catalog_sync import Catalog
from stockweave.operators.joins import join_summary
from stockweave.operators.ordered import OrderedGroups
from stockweave.sources.scratch import materialize

_JOIN_KEYS = ["product_key"]
_CATALOG_ROWS = tables.Table(
    "catalog_rows",
    {
        "kind": "string",
        "product_id": "bigint",
        "sku_id": "bigint",
        "stock_id": "bigint",
        "price": tables.CATALOG_PRICE,
        "quantity": tables.QUANTITY,
        "available": "tinyint",
    },
)


def catalog_rows(
    products: DataFrame, skus: DataFrame, stock_rows: DataFrame
) -> DataFrame:
    """Union the prices and quantities of three catalog tables, with ``kind`` identifying the source."""
    dfs_by_kind = {"product": products, "sku": skus, "stock": stock_rows}
    labelled = (df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items())
    return reduce(DataFrame.union, map(_CATALOG_ROWS.conform, labelled))


def product_offers(catalog: Catalog, flags: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per product with the results of all three feeds: flag, price range and stock."""
    offers = prices.filter((col("arch") == 0) & (col("price") > 0)).select(
        fold_id("product_id_1c").alias("product_key"), col("price").alias("offer")
    )
    feed_summary = (
        flags.select(fold_id("id_1c").alias("product_key"), "it_ya")
        .unionByName(offers, allowMissingColumns=True)
        .groupBy(_JOIN_KEYS)
        .agg(
            F.max("it_ya").alias("it_ya"),
            count("offer").alias("offer_count"),
            F.min("offer").alias("lowest_offer"),
            F.max("offer").alias("highest_offer"),
        )
    )
    stock_summary = (
        catalog.stock_rows.filter(col("quantity") > 0)
        .groupBy("product_id", "stock_id")
        .agg(F.sum("quantity").alias("quantity"))
        .join(catalog.warehouses, "stock_id", "left_semi")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").cast("decimal(25,3)").alias("on_hand"),
            count("*").alias("warehouses_in_stock"),
        )
    )
    products = catalog.products.select(
        "product_id", "price", fold_id("id_1c").alias("product_key")
    )
    return (
        join_summary(products, feed_summary, _JOIN_KEYS)
        .join(stock_summary, "product_id", "left")
        .drop(*_JOIN_KEYS)
        .fillna(0, ["offer_count", "on_hand", "warehouses_in_stock"])
    )


def valuation(catalog: Catalog) -> DataFrame:
    """Value each warehouse's positive stock at current SKU prices, as an exact control total."""
    # Mask non-positive quantities instead of filtering, so their warehouses still appear in the result.
    on_hand = when(col("quantity") > 0, col("quantity"))
    totals = (
        catalog.stock_rows.join(
            catalog.skus.select("sku_id", "price"), "sku_id", "left"
        )
        .groupBy("stock_id")
        .agg(
            count(on_hand).alias("stock_rows"),
            F.sum(on_hand).alias("on_hand"),
            F.sum(on_hand * col("price")).alias("stock_value"),
            count(when(col("price").isNull(), on_hand)).alias("unpriced_rows"),
        )
    )
    warehouse_names = catalog.warehouses.select("stock_id", "stock_name")
    return warehouse_names.join(totals, "stock_id", "full").fillna(
        0, totals.columns[1:]
    )


def price_outliers(prices: DataFrame, factor: int = 5, min_peers: int = 3) -> DataFrame:
    """Find active warehouse prices more than ``factor`` times above or below their product's lower median.

    A misplaced decimal point passes validation, but is an outlier relative to other warehouses.
    """
    price = col("price")
    median = col("median_price")
    peer_count = col("peer_rows")
    active_prices = prices.filter(col("arch") == 0).withColumn(
        "product_key", fold_id("product_id_1c")
    )
    # Prefilter: only the few products whose max price exceeds factor * min price can have an outlier.
    candidate_products = (
        active_prices.groupBy(_JOIN_KEYS)
        .agg(
            count("*").alias("peer_rows"),
            (F.max(price) > F.min(price) * factor).alias("wide"),
        )
        .filter(col("wide") & (peer_count >= min_peers))
    )
    candidate_prices = materialize(
        join_summary(active_prices, candidate_products, _JOIN_KEYS, "inner").select(
            *_JOIN_KEYS, "product_id_1c", "stock_id_1c", price, peer_count
        )
    )
    by_price = OrderedGroups(
        candidate_prices,
        _JOIN_KEYS,
        ["price", "stock_id_1c", "product_id_1c"],
        copies=False,
    )
    medians = (
        by_price.numbered("position")
        .filter((col("position") == shiftright(peer_count + 1, 1)) & (price > 0))
        .select(*_JOIN_KEYS, price.alias("median_price"))
    )
    return (
        join_summary(candidate_prices, medians, _JOIN_KEYS, "inner")
        .filter((price > median * factor) | (price * factor < median))
        .select("product_id_1c", "stock_id_1c", price, median, peer_count)
    )
