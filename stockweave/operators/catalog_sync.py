"""Sync the price and stock feed to the shop's products, SKUs and stock rows.

A product is *listed* in a delivery if a valid record has its external id. Each delivery

1. updates the price and total quantity of listed products and of SKUs listed under their own id;
2. upserts each entry's quantity for every SKU and warehouse that its ids match;
3. prunes the stock rows of listed products in known warehouses that they no longer report;
4. if it is complete, zeroes unlisted products and their SKUs and deletes their stock rows.

The sync never changes an id or a foreign key, so the three tables can be computed independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    map_keys,
    struct,
    when,
)

from stockweave import tables
from stockweave.functions.conditions import where_computed
from stockweave.functions.text import fold_id
from stockweave.functions.times import local_timestamp
from stockweave.operators.backlog import (
    Delivery,
    Replay,
    SyncStep,
    has_complete_delivery,
    collect_by_delivery,
    get_staged_value,
    get_state_before,
)
from stockweave.operators.joins import join_summary
from stockweave.operators.validation import explode_staged_entries, get_staged_rows

# Step names used in a replay's change log.
PRODUCT_UPDATE = "product_update"
SKU_UPDATE = "sku_update"
STOCK_UPDATE = "stock_update"
STOCK_INSERT = "stock_insert"
STOCK_PRUNE = "stock_prune"
PRODUCT_RESET = "product_reset"
SKU_RESET = "sku_reset"
STOCK_RESET = "stock_reset"

# Stock log metadata for changes made by an import.
LOG_ENTRY_TYPE = "import"
LOG_DESCRIPTION = "Update from XML"

_PRODUCT_PRICE_COLUMNS = ("price", "base_price", "min_price", "max_price")
_SKU_PRICE_COLUMNS = ("price", "primary_price")
_PRODUCT_JOIN_KEYS = ["product_key"]
_ENTRY_JOIN_KEYS = ["product_key", "warehouse_key"]


@dataclass(frozen=True)
class Catalog:
    """The shop's tables, in the order of ``tables.CATALOG_TABLES``."""

    products: DataFrame
    skus: DataFrame
    warehouses: DataFrame
    stock_rows: DataFrame

    def product_keys(self) -> DataFrame:
        return self.products.select("product_id", fold_id("id_1c").alias("product_key"))

    def sku_keys(self) -> DataFrame:
        return self.skus.select("sku_id", fold_id("id_1c").alias("product_key"))

    def warehouse_keys(self) -> DataFrame:
        return self.warehouses.select(
            "stock_id", fold_id("id_1c").alias("warehouse_key")
        )

    def within_reach(self, backlog: "StockBacklog") -> "Catalog":
        """Filter out the SKUs and stock rows that the backlog cannot affect.

        Syncing the filtered catalog produces the same changes without joining the excluded rows.
        """
        if has_complete_delivery(backlog.deliveries):
            return self
        feed_keys_df = (
            backlog.listings.select(_PRODUCT_JOIN_KEYS)
            .union(backlog.quantities.select(_PRODUCT_JOIN_KEYS))
            .distinct()
        )
        skus_df = self.skus.join(
            feed_keys_df, fold_id("id_1c") == col("product_key"), "left_semi"
        )
        listed_df = self.product_keys().join(
            backlog.listings, _PRODUCT_JOIN_KEYS, "left_semi"
        )
        product_stock_df = self.stock_rows.join(listed_df, "product_id", "left_semi")
        sku_stock_df = self.stock_rows.join(skus_df, "sku_id", "left_semi").join(
            listed_df, "product_id", "left_anti"
        )
        return replace(
            self, skus=skus_df, stock_rows=product_stock_df.unionByName(sku_stock_df)
        )


@dataclass(frozen=True)
class StockBacklog:
    """Accepted deliveries of the stock feed, aggregated by product and by entry."""

    deliveries: Sequence[Delivery]
    listings: DataFrame
    quantities: DataFrame

    @classmethod
    def of(
        cls, validated_df: DataFrame, deliveries: Sequence[Delivery]
    ) -> "StockBacklog":
        """Build a backlog from validated records, which must come from exactly these deliveries."""
        listing = struct("price", "total_quantity")
        return cls(
            deliveries,
            collect_by_delivery(
                get_staged_rows(validated_df),
                deliveries,
                _PRODUCT_JOIN_KEYS,
                listing,
                "listings",
            ),
            collect_by_delivery(
                explode_staged_entries(validated_df),
                deliveries,
                _ENTRY_JOIN_KEYS,
                col("quantity"),
                "quantities",
            ),
        )


def sync_products(catalog: Catalog, backlog: StockBacklog) -> Replay:
    """Update product prices and total quantities from the feed. Unmatched feed ids are ignored."""

    def is_listed(_: Column, delivery_id: Column) -> Column:
        return get_staged_value("listings", delivery_id).isNotNull()

    def is_unlisted(product: Column, delivery_id: Column) -> Column:
        return ~is_listed(product, delivery_id)

    def update_product(_: Column, delivery_id: Column) -> Column:
        return _build_price_state(
            _PRODUCT_PRICE_COLUMNS, get_staged_value("listings", delivery_id)
        )

    def reset_product(*_: Column) -> Column:
        return _build_price_state(_PRODUCT_PRICE_COLUMNS, _zero_listing())

    steps = (
        SyncStep(PRODUCT_UPDATE, is_listed, update_product, counter="products_updated"),
        SyncStep(
            PRODUCT_RESET,
            is_unlisted,
            reset_product,
            counter="products_reset",
            only_if_complete=True,
        ),
    )
    joined_df = _join_listings(catalog.products, backlog)
    initial_state = struct(*_PRODUCT_PRICE_COLUMNS, "quantity")
    return Replay(
        tables.PRODUCTS,
        joined_df,
        initial_state,
        steps,
        backlog.deliveries,
        isnotnull("listings"),
    )


def sync_skus(catalog: Catalog, backlog: StockBacklog) -> Replay:
    """Update SKUs by their own id and reset them by their parent product's id.

    One delivery may do both. SKUs without a parent never change.
    """

    def is_listed(_: Column, delivery_id: Column) -> Column:
        return (
            col("listed_in").isNotNull()
            & get_staged_value("listings", delivery_id).isNotNull()
        )

    def is_parent_unlisted(_: Column, delivery_id: Column) -> Column:
        return ~array_contains("listed_in", delivery_id)

    def update_sku(_: Column, delivery_id: Column) -> Column:
        available = lit(1).cast("tinyint").alias("available")
        return _build_price_state(
            _SKU_PRICE_COLUMNS, get_staged_value("listings", delivery_id), available
        )

    def reset_sku(sku: Column, _: Column) -> Column:
        return _build_price_state(
            _SKU_PRICE_COLUMNS, _zero_listing(), sku.available.alias("available")
        )

    steps = (
        SyncStep(SKU_UPDATE, is_listed, update_sku, counter="skus_updated"),
        SyncStep(
            SKU_RESET,
            is_parent_unlisted,
            reset_sku,
            counter="skus_reset",
            only_if_complete=True,
        ),
    )
    parents_df = _get_product_deliveries(catalog, backlog).drop("product_key")
    joined_df = _join_listings(catalog.skus, backlog).join(
        parents_df, "product_id", "left"
    )
    initial_state = struct(*_SKU_PRICE_COLUMNS, "quantity", "available")
    return Replay(
        tables.SKUS,
        joined_df,
        initial_state,
        steps,
        backlog.deliveries,
        isnotnull("listings"),
    )


def sync_stock_rows(catalog: Catalog, backlog: StockBacklog) -> Replay:
    """Upsert stock rows by SKU, and prune and reset them by parent product.

    An existing row keeps its product. A new or reinserted row is assigned the lowest product id
    matching the entry's external id. Each row therefore has two possible parents, whose feed
    data is held in the ``stored`` and ``fed`` columns.
    """
    existing, incoming = col("stored"), col("fed")

    def get_parent(row: Column) -> Column:
        return when(row.product_id == incoming.product_id, incoming).otherwise(existing)

    def is_matched(row: Column, delivery_id: Column) -> Column:
        return (
            row.isNotNull()
            & get_staged_value(incoming.quantities, delivery_id).isNotNull()
        )

    def is_new(row: Column, delivery_id: Column) -> Column:
        return (
            row.isNull()
            & get_staged_value(incoming.quantities, delivery_id).isNotNull()
        )

    def upsert_row(row: Column, delivery_id: Column) -> Column:
        product_id = when(row.isNull(), incoming.product_id).otherwise(row.product_id)
        quantity = get_staged_value(incoming.quantities, delivery_id)
        return struct(product_id.alias("product_id"), quantity.alias("quantity"))

    def is_unreported(row: Column, delivery_id: Column) -> Column:
        parent = get_parent(row)
        is_listed = array_contains(parent.listed_in, delivery_id)
        return (
            get_staged_value(parent.quantities, delivery_id).isNull()
            & is_listed
            & parent.warehouse_known
        )

    def is_parent_unlisted(row: Column, delivery_id: Column) -> Column:
        return ~array_contains(get_parent(row).listed_in, delivery_id)

    # Follow the SQL affected-rows convention for upserts: 1 per insert and 2 per update.
    steps = (
        SyncStep(
            STOCK_UPDATE, is_matched, upsert_row, counter="stocks_upserted", weight=2
        ),
        SyncStep(STOCK_INSERT, is_new, upsert_row, counter="stocks_upserted"),
        SyncStep(STOCK_PRUNE, is_unreported),
        SyncStep(
            STOCK_RESET,
            is_parent_unlisted,
            counter="stocks_deleted",
            only_if_complete=True,
        ),
    )
    joined_df = _enrich_stored_stock(catalog, backlog).join(
        _build_stock_upserts(catalog, backlog), ["sku_id", "stock_id"], "full"
    )
    return Replay(
        tables.STOCK_ROWS, joined_df, col("initial"), steps, backlog.deliveries
    )


CATALOG_SYNCS = (sync_products, sync_skus, sync_stock_rows)


def resolve_entries(entries_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Join each entry to every matching ``product_id``, ``sku_id`` and ``stock_id``.

    Products and SKUs match independently. Duplicate ids fan out, and unmatched entries are dropped.
    """
    return (
        entries_df.join(catalog.warehouse_keys(), "warehouse_key")
        .join(catalog.sku_keys(), _PRODUCT_JOIN_KEYS)
        .join(catalog.product_keys(), _PRODUCT_JOIN_KEYS)
    )


def build_stock_changes(
    catalog: Catalog, backlog: StockBacklog, run_time: datetime
) -> DataFrame:
    """Build an audit entry for each quantity that a delivery changes on a product's default SKU."""
    join_key = fold_id("id_1c")
    products_df = catalog.products.select(
        "product_id", "sku_id", join_key.alias("product_key")
    )
    warehouses_df = catalog.warehouses.withColumn("warehouse_key", join_key)
    incoming_df = backlog.quantities.join(warehouses_df, "warehouse_key").join(
        products_df, _PRODUCT_JOIN_KEYS
    )
    history_df = sync_stock_rows(catalog, backlog).histories.select(
        "sku_id", "stock_id", "history"
    )
    before = col("before")
    previous_quantity = when(before.product_id == col("product_id"), before.quantity)
    return (
        incoming_df.join(history_df, ["sku_id", "stock_id"], "left")
        .select("*", explode("quantities").alias("delivery_id", "after_count"))
        .withColumn("before", get_state_before(col("history"), col("delivery_id")))
        .withColumn(
            "before_count", coalesce(previous_quantity, lit(0).cast(tables.QUANTITY))
        )
        .transform(where_computed, col("before_count") != col("after_count"))
        .withColumns(
            {
                "diff_count": col("after_count") - col("before_count"),
                "entry_type": lit(LOG_ENTRY_TYPE),
                "description": lit(LOG_DESCRIPTION),
                "logged_at": local_timestamp(run_time),
            }
        )
        .select(tables.STOCK_CHANGES.columns)
    )


def _build_price_state(
    price_cols: Sequence[str], listing: Column, *extra_cols: Column
) -> Column:
    quantity = listing.total_quantity.alias("quantity")
    return struct(
        *(listing.price.alias(name) for name in price_cols), quantity, *extra_cols
    )


def _zero_listing() -> Column:
    listing_type = (
        f"struct<price:{tables.CATALOG_PRICE},total_quantity:{tables.QUANTITY}>"
    )
    return struct(lit(0), lit(0)).cast(listing_type)


def _join_listings(df: DataFrame, backlog: StockBacklog) -> DataFrame:
    return join_summary(
        df.withColumn("product_key", fold_id("id_1c")),
        backlog.listings,
        _PRODUCT_JOIN_KEYS,
    )


def _listing_delivery_ids() -> Column:
    """Return the ids of deliveries listing a product. After an outer join, null means no product matched."""
    return coalesce(map_keys("listings"), array()).alias("listed_in")


def _get_product_deliveries(catalog: Catalog, backlog: StockBacklog) -> DataFrame:
    products_df = _join_listings(catalog.products, backlog)
    return products_df.select("product_id", "product_key", _listing_delivery_ids())


def _enrich_stored_stock(catalog: Catalog, backlog: StockBacklog) -> DataFrame:
    warehouses_df = catalog.warehouse_keys().withColumn("warehouse_known", lit(True))
    return (
        catalog.stock_rows.join(
            _get_product_deliveries(catalog, backlog), "product_id", "left"
        )
        .join(warehouses_df, "stock_id", "left")
        .join(backlog.quantities, _ENTRY_JOIN_KEYS, "left")
        .select(
            "sku_id",
            "stock_id",
            struct("product_id", "quantity").alias("initial"),
            struct("product_id", "listed_in", "quantities", "warehouse_known").alias(
                "stored"
            ),
        )
    )


def _build_stock_upserts(catalog: Catalog, backlog: StockBacklog) -> DataFrame:
    """Build the stock rows to upsert from the feed.

    Product-level data is joined first, so the entries are shuffled only once and products that
    share an external id are deduplicated before any fan-out.
    """
    deduped_df = (
        catalog.product_keys()
        .groupBy(_PRODUCT_JOIN_KEYS)
        .agg(F.min("product_id").alias("product_id"))
    )
    parents_df = deduped_df.join(backlog.listings, _PRODUCT_JOIN_KEYS, "left").select(
        *deduped_df.columns, _listing_delivery_ids()
    )
    skus_df = join_summary(catalog.sku_keys(), parents_df, _PRODUCT_JOIN_KEYS, "inner")
    entries_df = backlog.quantities.join(catalog.warehouse_keys(), "warehouse_key")
    incoming = struct(
        "product_id", "listed_in", "quantities", lit(True).alias("warehouse_known")
    )
    return join_summary(entries_df, skus_df, _PRODUCT_JOIN_KEYS, "inner").select(
        "sku_id", "stock_id", incoming.alias("fed")
    )
