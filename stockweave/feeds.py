"""Definitions of the three feeds: file names, fields and validation order."""

from dataclasses import dataclass

from stockweave import tables
from stockweave.functions.fields import Boolean, ExternalId, Field, Number, OptionalDate
from stockweave.tables import Table

# Record numbers are offset by five assumed header lines; error reports use these numbers.
FIRST_RECORD_NO = 6


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of one export type.

    ``fields`` are in validation order. ``flag`` is the header that marks an export as a full
    snapshot, so rows missing from it are deleted. ``lines`` describes the raw, unvalidated records.
    A flat feed syncs to a single ``target`` table; the nested feed updates several catalog tables.
    """

    name: str
    file_name: str
    flag: str
    lines: Table
    fields: tuple[Field, ...]
    target: Table | None = None

    @property
    def nested(self) -> bool:
        """Whether each record contains an array of per-warehouse entries."""
        return "stocks" in self.lines.types

    @property
    def owned_tables(self) -> list[Table]:
        """The tables that a sync of this feed creates if they don't exist."""
        return [self.target] if self.target else []

    @property
    def counters(self) -> tuple[str, ...]:
        """The counter names used in this feed's reports."""
        return tables.TABLE_COUNTERS if self.target else tables.CATALOG_COUNTERS

    @property
    def raw_columns(self) -> list[str]:
        return [field.name for field in self.fields] + (
            ["stocks"] if self.nested else []
        )

    @property
    def ids(self) -> list[ExternalId]:
        return [field for field in self.fields if isinstance(field, ExternalId)]

    @property
    def keys(self) -> list[str]:
        return [field.key for field in self.ids]

    @property
    def values(self) -> list[str]:
        return [field.name for field in self.fields if field not in self.ids]


PRODUCT_ID = ExternalId("product_id_1c", key="product_key")
WAREHOUSE_ID = ExternalId("stock_id_1c", key="warehouse_key")
ENTRY_QUANTITY = Number("quantity", tables.QUANTITY)
ENTRY_FIELDS = (WAREHOUSE_ID, ENTRY_QUANTITY)

FLAG_FEED = Feed(
    name="flags",
    file_name="prod_dop.xml",
    flag="delete_flag",
    lines=tables.FLAG_LINES,
    fields=(ExternalId("id_1c", key="product_key"), Boolean("it_ya")),
    target=tables.PRODUCT_FLAGS,
)
WAREHOUSE_FEED = Feed(
    name="warehouses",
    file_name="warehouses.xml",
    flag="delete_flag",
    lines=tables.WAREHOUSE_LINES,
    fields=(
        PRODUCT_ID,
        WAREHOUSE_ID,
        Number("price", tables.WAREHOUSE_PRICE),
        OptionalDate("edit_date"),
        OptionalDate("load_price_date"),
        OptionalDate("change_price_date"),
        Boolean("it_rrc"),
        Boolean("arch"),
    ),
    target=tables.WAREHOUSE_PRICES,
)
STOCK_FEED = Feed(
    name="stock",
    file_name="stock_prices.xml",
    flag="reset_flag",
    lines=tables.STOCK_LINES,
    fields=(
        PRODUCT_ID,
        Number("price", tables.CATALOG_PRICE, missing_is_zero=True),
        Number("total_quantity", tables.QUANTITY, missing_is_zero=True),
    ),
)
FEEDS = (FLAG_FEED, WAREHOUSE_FEED, STOCK_FEED)

# The route for an XML file whose name doesn't match any feed.
UNKNOWN = "unknown"
