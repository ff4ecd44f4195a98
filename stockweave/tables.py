"""Names and schemas of the tables that the jobs read and publish."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered columns with their Spark SQL types, and optional unique key."""

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.types if column not in self.key]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast this table's columns in order, filling any missing from ``df`` with null."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )


WAREHOUSE_PRICE = "decimal(15,2)"
CATALOG_PRICE = "decimal(15,4)"
QUANTITY = "decimal(15,3)"
QUANTITY_CHANGE = "decimal(16,3)"

# Tables that the import owns.

PRODUCT_FLAGS = Table(
    "product_flags", {"id_1c": "string", "it_ya": "tinyint"}, key=("id_1c",)
)
WAREHOUSE_PRICES = Table(
    "warehouse_prices",
    {
        "product_id_1c": "string",
        "stock_id_1c": "string",
        "edit_date": "date",
        "price": WAREHOUSE_PRICE,
        "it_rrc": "tinyint",
        "change_price_date": "date",
        "load_price_date": "date",
        "arch": "tinyint",
        "change_rrc_date": "date",
    },
    key=("product_id_1c", "stock_id_1c"),
)
OWNED_TABLES = (PRODUCT_FLAGS, WAREHOUSE_PRICES)

# The shop's catalog, which the import updates but never creates.

PRODUCTS = Table(
    "shop_product",
    {
        "product_id": "bigint",
        "id_1c": "string",
        "sku_id": "bigint",
        "price": CATALOG_PRICE,
        "base_price": CATALOG_PRICE,
        "min_price": CATALOG_PRICE,
        "max_price": CATALOG_PRICE,
        "quantity": QUANTITY,
    },
    key=("product_id",),
)
SKUS = Table(
    "shop_product_skus",
    {
        "sku_id": "bigint",
        "product_id": "bigint",
        "id_1c": "string",
        "price": CATALOG_PRICE,
        "primary_price": CATALOG_PRICE,
        "quantity": QUANTITY,
        "available": "tinyint",
    },
    key=("sku_id",),
)
WAREHOUSES = Table(
    "shop_stock",
    {"stock_id": "bigint", "id_1c": "string", "stock_name": "string"},
    key=("stock_id",),
)
STOCK_ROWS = Table(
    "shop_product_stocks",
    {
        "sku_id": "bigint",
        "stock_id": "bigint",
        "product_id": "bigint",
        "quantity": QUANTITY,
    },
    key=("sku_id", "stock_id"),
)
STOCK_LOG = Table(
    "shop_product_stocks_log",
    {
        "log_id": "bigint",
        "product_id": "bigint",
        "sku_id": "bigint",
        "stock_id": "bigint",
        "stock_name": "string",
        "before_count": QUANTITY,
        "after_count": QUANTITY,
        "diff_count": QUANTITY_CHANGE,
        "entry_type": "string",
        "description": "string",
        "logged_at": "timestamp_ntz",
    },
)
CATALOG_TABLES = (PRODUCTS, SKUS, WAREHOUSES, STOCK_ROWS)
SHOP_TABLES = (*OWNED_TABLES, *CATALOG_TABLES, STOCK_LOG)

# Inputs: inbox files packed into one table, and records already parsed upstream.

FEED_FILES = Table(
    "feed_files",
    {
        "file_id": "bigint",
        "delivery_id": "bigint",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "xml_bytes": "binary",
    },
)
# A document is a whole file or, if ``part`` is set, a self-contained split of a large file.
# ``location`` is the file's path in an inbox folder.
DOCUMENTS = Table(
    "feed_documents",
    {
        **FEED_FILES.types,
        "part": "struct<number:bigint,lines_before:bigint>",
        "location": "string",
    },
)
_LINE_COLUMNS = {"line_id": "bigint", "delivery_id": "bigint"}
FLAG_LINES = Table(
    "flag_lines", {**_LINE_COLUMNS, "id_1c": "string", "it_ya": "string"}
)
WAREHOUSE_LINES = Table(
    "warehouse_lines",
    {
        **_LINE_COLUMNS,
        "product_id_1c": "string",
        "stock_id_1c": "string",
        "price": "string",
        "edit_date": "string",
        "load_price_date": "string",
        "change_price_date": "string",
        "it_rrc": "string",
        "arch": "string",
    },
)
STOCK_LINES = Table(
    "stock_lines",
    {
        **_LINE_COLUMNS,
        "product_id_1c": "string",
        "price": "string",
        "total_quantity": "string",
        "stocks": "array<struct<stock_id_1c:string,quantity:string>>",
    },
)

# Run outputs other than the synced tables.

# Report counters for flat feeds and for the stock feed, respectively.
TABLE_COUNTERS = ("db_inserted", "db_updated", "db_deleted")
CATALOG_COUNTERS = (
    "products_updated",
    "skus_updated",
    "stocks_upserted",
    "products_reset",
    "skus_reset",
    "stocks_deleted",
)
_METRICS = ",".join(f"{name}:bigint" for name in TABLE_COUNTERS + CATALOG_COUNTERS)

REPORT_ARCHIVE = Table(
    "import_reports",
    {
        "report_id": "bigint",
        "site_id": "bigint",
        "file_name": "string",
        "status": "string",
        "info_update_date": "string",
        "started_at": "string",
        "finished_at": "string",
        "products_parsed": "bigint",
        "metrics": f"struct<{_METRICS}>",
        "row_errors": "array<struct<line_no:bigint,message:string>>",
        "fatal_error": "struct<error_type:string,message:string,traceback:string>",
    },
)
# Row errors per feed are unbounded, so an import stores each as a separate row in REJECTS and in a
# history's ROW_ERRORS. The report counts them in ``rejected`` and leaves ``row_errors`` null.
# A store's own ROW_ERRORS holds errors from aborted attempts, whose feeds have no REJECTS rows yet.
REPORTS = Table(
    "feed_reports",
    {**REPORT_ARCHIVE.types, "delivery_id": "bigint", "rejected": "bigint"},
)
# Join key from a row error to its report.
REPORT_KEY = ("report_id", "site_id", "delivery_id", "file_name", "finished_at")
ROW_ERRORS = Table(
    "row_errors",
    {name: REPORTS.types[name] for name in REPORT_KEY}
    | {
        "file_id": "bigint",
        "position": "bigint",
        "line_no": "bigint",
        "message": "string",
    },
)
REJECTS = Table(
    "feed_rejects",
    {
        "feed": "string",
        "delivery_id": "bigint",
        "file_id": "bigint",
        "record_no": "bigint",
        "error_field": "string",
        "error_code": "string",
        "raw_value": "string",
        "message": "string",
    },
)
DISPOSITIONS = Table(
    "file_dispositions",
    {
        "file_id": "bigint",
        "delivery_id": "bigint",
        "file_name": "string",
        "disposition": "string",
        "destination": "string",
        "location": "string",
        "modified_at": "timestamp_ntz",
    },
)
STOCK_CHANGES = Table(
    "stock_changes",
    {"delivery_id": "bigint"}
    | {name: dtype for name, dtype in STOCK_LOG.types.items() if name != "log_id"},
)
# Single-row high-water mark of the IDs trimmed from the stock log, so that they are never reused.
TRIMMED_LOG_ID = Table("stock_log_trimmed_id", {"log_id": "bigint"})
