"""Naive reference implementation of the import: one record, delivery and step at a time."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from xml.etree import ElementTree

from stockweave import tables
from stockweave.feeds import FEEDS
from tests.helpers import load

ZERO = Decimal(0)
_TIME_PATTERN = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?"


def normalize_external_id(external_id):
    return None if external_id is None else external_id.rstrip(" ").lower()


def read_id(text):
    if not text:
        raise ValueError
    return text


def read_boolean(text):
    return ["false", "true"].index((text or "").strip().lower())


def read_number(text, scale):
    """Parse a decimal rounded to ``scale`` places, or return None if it overflows 15 digits."""
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", (text or "").strip(), re.ASCII
    ):
        raise ValueError
    number = Decimal(text.strip())
    if number and number.adjusted() > 15:
        return None
    rounded = number.quantize(Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=50))
    return rounded if abs(rounded) < 10 ** (15 - scale) else None


def read_time(text):
    if not re.fullmatch(_TIME_PATTERN, (text or "").strip(), re.ASCII):
        raise ValueError
    return datetime.fromisoformat(text.strip())


def read_date(text):
    return read_time(text).date() if (text or "").strip() else None


_FIELD_READERS = {
    "flags": {"id_1c": read_id, "it_ya": read_boolean},
    "warehouses": {
        "product_id_1c": read_id,
        "stock_id_1c": read_id,
        "price": lambda text: read_number(text, 2),
        **dict.fromkeys(
            ["edit_date", "load_price_date", "change_price_date"], read_date
        ),
        **dict.fromkeys(["it_rrc", "arch"], read_boolean),
    },
    "stock": {
        "product_id_1c": read_id,
        "price": lambda text: read_number(text or "0", 4),
        "total_quantity": lambda text: read_number(text or "0", 3),
    },
}


def key_of(row):
    return tuple(
        normalize_external_id(row[name])
        for name in ("id_1c", "product_id_1c", "stock_id_1c")
        if name in row
    )


def is_misfit(row):
    numbers = [
        row[name] for name in ("price", "total_quantity", "quantity") if name in row
    ]
    return None in numbers or any(len(part) > 36 for part in key_of(row))


@dataclass
class Batch:
    """One delivery of one feed."""

    feed: object
    delivery_id: int
    complete: bool = False
    malformed: bool = False
    files: list = field(default_factory=list)
    rows: list = field(default_factory=list)
    entries: list = field(default_factory=list)
    rejects: list = field(default_factory=list)
    origins: list = field(default_factory=list)

    def add(self, record):
        row = {}
        try:
            for field_name, reader in _FIELD_READERS[self.feed.name].items():
                row[field_name] = reader(record.get(field_name))
            field_name = "quantity"
            for entry in record.get("stocks") or []:
                if entry and entry["stock_id_1c"] and entry["quantity"]:
                    parsed_entry = {
                        **entry,
                        "quantity": read_number(entry["quantity"], 3),
                    }
                    self.entries.append(
                        {"product_id_1c": row["product_id_1c"], **parsed_entry}
                    )
                    self.origins.append((self.entries[-1], record))
        except ValueError:
            self.rejects.append(
                {**record, "delivery_id": self.delivery_id, "error_field": field_name}
            )
        else:
            self.rows.append(row)
            self.origins.append((row, record))

    @property
    def verdict(self):
        staged_rows = self.rows + self.entries
        if self.malformed:
            return "malformed"
        if not self.rows:
            return "empty"
        if any(map(is_misfit, staged_rows)):
            return "misfit"
        return (
            "accepted"
            if len(set(map(key_of, staged_rows))) == len(staged_rows)
            else "duplicate_key"
        )

    @property
    def status(self):
        if self.verdict not in ("accepted", "empty"):
            return "failed"
        return "completed_with_errors" if self.rejects else "success"

    def report(self):
        return {
            "delivery_id": self.delivery_id,
            "file_name": self.feed.file_name,
            "status": self.status,
            "products_parsed": 0 if self.malformed else len(self.rows),
            "rejected": None if self.malformed else len(self.rejects),
        }


def parse_xml(content):
    try:
        return ElementTree.fromstring(content)
    except ElementTree.ParseError:
        return None


def read_xml_records(file, feed):
    root = parse_xml(file["xml_bytes"])
    for record_no, line in enumerate([] if root is None else root.iter("line"), 6):
        record = {name: line.get(name) for name in feed.raw_columns}
        if feed.nested:
            record |= {name: line.findtext(name) or None for name in feed.values}
            record["stocks"] = [
                {
                    "stock_id_1c": stock.get("stock_id_1c"),
                    "quantity": stock.get("Quantity"),
                }
                for stock in line.findall("stocks[1]/stock")
            ]
        yield {"file_id": file["file_id"], "record_no": record_no, **record}


def is_true_element(element):
    return element is not None and (element.text or "").strip().lower() == "true"


@cache
def inbox_batches(data_dir):
    """Return one batch per delivery and feed in the packed inbox, in delivery order."""
    feeds_by_file_name = {feed.file_name: feed for feed in FEEDS}
    batches = {}
    flags = defaultdict(list)
    for file in sorted(
        load(data_dir, tables.FEED_FILES), key=lambda file: file["file_id"]
    ):
        if feed := feeds_by_file_name.get(file["file_name"]):
            batch_key = file["delivery_id"], feed.name
            batch = batches.setdefault(batch_key, Batch(feed, file["delivery_id"]))
            batch.files.append(file)
            root = parse_xml(file["xml_bytes"])
            batch.malformed |= root is None
            flags[batch_key] += (
                [] if root is None else root.iter("Reset" if feed.nested else "delete")
            )
            batch.complete = is_true_element(next(iter(flags[batch_key]), None))
            for record in read_xml_records(file, feed):
                batch.add(record)
    return [batches[batch_key] for batch_key in sorted(batches)]


def read_line_batches(data_dir, feed, complete):
    """Group a feed's pre-parsed records into one batch per delivery, in delivery order."""
    batches = {}
    for line in load(data_dir, feed.lines):
        batches.setdefault(
            line["delivery_id"], Batch(feed, line["delivery_id"], complete)
        ).add(line)
    return [batches[delivery_id] for delivery_id in sorted(batches)]


class ReferenceShop:
    """In-memory model of the shop's tables as lists of dicts, with a log of every change."""

    def __init__(self, data_dir, batches=()):
        self.tables = {
            table.name: load(data_dir, table) for table in tables.SHOP_TABLES
        }
        self.events = defaultdict(list)
        self.counters = {}
        for batch in batches:
            self.apply(batch)

    def __getitem__(self, table):
        return self.tables[table.name]

    def apply(self, batch):
        if batch.verdict == "accepted":
            self.delivery_id = batch.delivery_id
            counter_names = (
                tables.CATALOG_COUNTERS if batch.feed.nested else tables.TABLE_COUNTERS
            )
            self.tally = Counter(dict.fromkeys(counter_names, 0))
            self.counters[batch.delivery_id, batch.feed.name] = self.tally
            (self._sync_catalog if batch.feed.nested else self._sync_table)(batch)

    def _note(self, event, before, after, weight=1):
        if before != after:
            self.tally[event] += weight
            old_values = {
                f"old_{name}": before and before[name] for name in after or before
            }
            new_values = {
                f"new_{name}": after and after[name] for name in after or before
            }
            self.events[event].append(
                {
                    "delivery_id": self.delivery_id,
                    **(after or before),
                    **old_values,
                    **new_values,
                }
            )

    def _update(self, event, row, values, weight=1):
        self._note(event, dict(row), row | values, weight)
        row.update(values)

    def _delete(self, event, rows, should_delete):
        for row in filter(should_delete, rows):
            self._note(event, row, None)
        rows[:] = [row for row in rows if not should_delete(row)]

    def _sync_table(self, batch):
        rows = self[batch.feed.target]
        staged_by_key = {key_of(row): row for row in batch.rows}
        existing_keys = set(map(key_of, rows))
        for row in rows:
            if staged_row := staged_by_key.get(key_of(row)):
                self.tally["matched"] += 1
                self._update(
                    "db_updated",
                    row,
                    {name: staged_row[name] for name in batch.feed.values},
                )
        for key in staged_by_key.keys() - existing_keys:
            rows.append(dict.fromkeys(batch.feed.target.columns) | staged_by_key[key])
            self._note("db_inserted", None, rows[-1])
        if batch.complete:
            self._delete(
                "db_deleted", rows, lambda row: key_of(row) not in staged_by_key
            )
        self.tally["rows_after"] = len(rows)

    def _sync_catalog(self, batch):
        products, skus, warehouses, stock_rows = (
            self[table] for table in tables.CATALOG_TABLES
        )
        staged_by_key = {
            normalize_external_id(row["product_id_1c"]): row for row in batch.rows
        }
        entry_keys = set(map(key_of, batch.entries))
        product_key_by_id = {
            row["product_id"]: normalize_external_id(row["id_1c"]) for row in products
        }
        warehouse_key_by_id = {
            row["stock_id"]: normalize_external_id(row["id_1c"]) for row in warehouses
        }

        def build_updates(row, price=ZERO, total_quantity=ZERO, **_):
            return {name: price for name in row if "price" in name} | {
                "quantity": total_quantity
            }

        def should_prune(row):
            key = product_key_by_id.get(row["product_id"]), warehouse_key_by_id.get(
                row["stock_id"]
            )
            return (
                key[0] in staged_by_key
                and row["stock_id"] in warehouse_key_by_id
                and key not in entry_keys
            )

        def is_missing_from_feed(row):
            return (
                row["product_id"] in product_key_by_id
                and product_key_by_id[row["product_id"]] not in staged_by_key
            )

        for row in products:
            if staged_row := staged_by_key.get(normalize_external_id(row["id_1c"])):
                self._update("products_updated", row, build_updates(row, **staged_row))
        for row in skus:
            if (
                staged_row := staged_by_key.get(normalize_external_id(row["id_1c"]))
            ) and row["product_id"] in product_key_by_id:
                self._update(
                    "skus_updated",
                    row,
                    build_updates(row, **staged_row) | {"available": 1},
                )
        self._upsert(batch.entries)
        self._delete("stocks_pruned", stock_rows, should_prune)
        if batch.complete:
            for event, rows in (("products_reset", products), ("skus_reset", skus)):
                for row in filter(is_missing_from_feed, rows):
                    self._update(event, row, build_updates(row))
            self._delete("stocks_deleted", stock_rows, is_missing_from_feed)
        log = self[tables.STOCK_LOG]
        cutoff = datetime(2024, 2, 1)
        log[:] = [row for row in log if (row["logged_at"] or cutoff) >= cutoff]

    def _upsert(self, entries):
        products_by_key, skus_by_key, warehouses_by_key = (
            defaultdict(list) for _ in range(3)
        )
        for index, table in zip(
            (products_by_key, skus_by_key, warehouses_by_key), tables.CATALOG_TABLES
        ):
            for row in self[table]:
                index[normalize_external_id(row["id_1c"])].append(row)
        stock_by_key = {
            (row["sku_id"], row["stock_id"]): row for row in self[tables.STOCK_ROWS]
        }
        matched_entries = [
            (e, key_of(e)[0], w)
            for e in entries
            for w in warehouses_by_key[key_of(e)[1]]
        ]

        for entry, product_key, warehouse in matched_entries:
            for product in products_by_key[product_key]:
                row = stock_by_key.get((product["sku_id"], warehouse["stock_id"]))
                belongs_to_product = row and row["product_id"] == product["product_id"]
                before = {
                    **product,
                    **warehouse,
                    "count": belongs_to_product and row["quantity"] or ZERO,
                }
                self._note("logged", before, {**before, "count": entry["quantity"]})

        for entry, product_key, warehouse in matched_entries:
            for sku in skus_by_key[product_key] if products_by_key[product_key] else []:
                new_row = {"sku_id": sku["sku_id"], "stock_id": warehouse["stock_id"]}
                if row := stock_by_key.get(tuple(new_row.values())):
                    self._update(
                        "stocks_upserted",
                        row,
                        {"quantity": entry["quantity"]},
                        weight=2,
                    )
                else:
                    new_row["product_id"] = min(
                        product["product_id"]
                        for product in products_by_key[product_key]
                    )
                    self[tables.STOCK_ROWS].append(
                        new_row | {"quantity": entry["quantity"]}
                    )
                    self._note("stocks_upserted", None, self[tables.STOCK_ROWS][-1])
