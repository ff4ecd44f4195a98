"""Deduplicate the catalog so that each feed record matches one product and one warehouse.

Products that share an external id are merged into the one with the lowest key, as are warehouses.
SKUs are merged only if they also end up under the same product; the same id under two products is
left for manual review. Rows with null or empty ids are never merged. Foreign keys that reference
a merged row are remapped to the surviving row.
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from stockweave.functions.text import fold_id
from stockweave.operators.catalog_sync import Catalog
from stockweave.operators.joins import join_summary
from stockweave.plans.syncs import read_catalog
from stockweave.session import run_concurrently
from stockweave.sources.scratch import materialize, temporary_folder
from stockweave.sources.store import TableStore
from stockweave.tables import CATALOG_TABLES, Table

_ID_COLUMNS = ("product_id", "sku_id", "stock_id")

MERGES = Table(
    "catalog_merges",
    {"table_name": "string", "action": "string"}
    | {id_column: "bigint" for id_column in _ID_COLUMNS}
    | {f"new_{id_column}": "bigint" for id_column in _ID_COLUMNS},
)


def merge_duplicates(store: TableStore) -> None:
    """Publish the four deduplicated catalog tables together with the ``MERGES`` audit log.

    The audit log has one entry per ``merged`` or ``relinked`` row, with its old and new keys.
    When stock rows end up with the same SKU and warehouse, only one is kept. Quantities are not
    summed, because the sync already wrote the full quantity to each duplicate.
    """
    with temporary_folder(store.spark, "cleanup") as scratch_dir:
        marked_tables = list(
            zip(CATALOG_TABLES, _mark_duplicates(read_catalog(store), scratch_dir))
        )
        audit_rows = reduce(
            DataFrame.union,
            (_build_merge_audit(table, df) for table, df in marked_tables),
        )
        *table_folders, audit_folders = run_concurrently(
            store.spark,
            *(
                partial(store.write, table, _get_surviving_rows(table, df))
                for table, df in marked_tables
            ),
            partial(store.write, MERGES, audit_rows),
        )
    replacements = {
        table.name: folders for table, folders in zip(CATALOG_TABLES, table_folders)
    }
    store.publish(replacements, append={MERGES.name: audit_folders})


def _mark_duplicates(catalog: Catalog, scratch_dir: str) -> list[DataFrame]:
    """Return the catalog tables with a ``new_<key>`` column for each key and a ``merged`` flag."""

    def build_key_mapping(df: DataFrame, key: str, *scope_columns: str) -> DataFrame:
        """Map each duplicate's key to the surviving key. The result is small, as duplicates are rare."""
        group_keys = ["id_key", *scope_columns]
        rows_with_id = df.withColumn("id_key", fold_id("id_1c")).filter(
            col("id_key") != ""
        )
        survivors = rows_with_id.groupBy(group_keys).agg(
            F.min(key).alias("survivor"), count("*").alias("rows")
        )
        duplicates = join_summary(
            rows_with_id, survivors.filter(col("rows") > 1), group_keys, "inner"
        )
        return materialize(duplicates.select(key, "survivor"), scratch_dir)

    def remap_keys(df: DataFrame, **mappings: DataFrame) -> DataFrame:
        for key, mapping in mappings.items():
            df = df.join(mapping, key, "left")
            df = df.withColumn(f"new_{key}", coalesce("survivor", key)).drop("survivor")
        return df

    product_map, warehouse_map = run_concurrently(
        catalog.products.sparkSession,
        partial(build_key_mapping, catalog.products, "product_id"),
        partial(build_key_mapping, catalog.warehouses, "stock_id"),
    )
    reparented_skus = remap_keys(catalog.skus, product_id=product_map)
    sku_map = build_key_mapping(reparented_skus, "sku_id", "new_product_id")

    stock_rows = remap_keys(
        catalog.stock_rows,
        product_id=product_map,
        sku_id=sku_map,
        stock_id=warehouse_map,
    )
    # Prefer rows with a non-null quantity, then the row of the surviving SKU and warehouse.
    priority = struct(isnull("quantity"), "sku_id", "stock_id")
    dedup_keys = ["new_sku_id", "new_stock_id"]
    collisions = (
        stock_rows.groupBy(dedup_keys)
        .agg(F.min(priority).alias("kept"), count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    stock_rows = stock_rows.join(
        materialize(collisions, scratch_dir), dedup_keys, "left"
    )
    return [
        remap_keys(catalog.products, product_id=product_map, sku_id=sku_map).withColumn(
            "merged", _is_remapped("product_id")
        ),
        remap_keys(reparented_skus, sku_id=sku_map).withColumn(
            "merged", _is_remapped("sku_id")
        ),
        remap_keys(catalog.warehouses, stock_id=warehouse_map).withColumn(
            "merged", _is_remapped("stock_id")
        ),
        stock_rows.withColumn(
            "merged", col("kept").isNotNull() & (priority != col("kept"))
        ),
    ]


def _is_remapped(key: str) -> Column:
    return col(key) != col(f"new_{key}")


def _get_surviving_rows(table: Table, marked_rows: DataFrame) -> DataFrame:
    columns = (
        col(f"new_{name}" if name in _ID_COLUMNS else name).alias(name)
        for name in table.columns
    )
    return marked_rows.filter(~col("merged")).select(*columns)


def _build_merge_audit(table: Table, marked_rows: DataFrame) -> DataFrame:
    id_columns = [id_column for id_column in _ID_COLUMNS if id_column in table.columns]
    changed_rows = marked_rows.filter(
        reduce(or_, map(_is_remapped, id_columns), col("merged"))
    )
    return MERGES.conform(
        changed_rows.withColumns(
            {
                "table_name": lit(table.name),
                "action": when(col("merged"), "merged").otherwise("relinked"),
            }
        )
    )
