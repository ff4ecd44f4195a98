"""Generate a small random snapshot with a high rate of edge cases.

All data is synthetic, including the deliberately corrupted XML and values. IDs are drawn from a
small pool to produce duplicate IDs, dangling foreign keys, rows reinserted after deletion and ties.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockweave import tables
from stockweave.feeds import FEEDS, FLAG_FEED, WAREHOUSE_FEED
from tests.helpers import SNAPSHOT_TABLES

PRODUCT_IDS = [
    "p1",
    "p2",
    "p3",
    "p4",
    "p5",
    " p1",
    "арт-1",
    "é",
    "e",
    " ",
    "x" * 36,
    "fed-only",
]
WAREHOUSE_IDS = ["w1", "w2", "w3", "склад", " ", "w-unknown"]
NUMBERS = [
    "1",
    "2",
    "0",
    "-3",
    "1.0004",
    "1.005",
    "+2.",
    ".5",
    "1e1",
    "25E-1",
    "\t2\n",
    "1\xa0",
]
BAD_NUMBERS = [None, "", " ", "1,5", "1 000", "NaN", "1e", "٣", "5d", "1\n2"]
BOOLEANS = ["true", "false", " TRUE\u2003", "False"]
BAD_BOOLEANS = [None, "", " ", "1", "yes"]
DATES = [
    None,
    "",
    " ",
    "2024-02-29",
    "2024-01-05T23:30:00-05:00",
    "\n2024-03-01 10:15Z",
    "0001-01-01",
]
BAD_DATES = [
    "2023-02-29",
    "2024-1-5",
    "2024",
    "0000-01-01",
    "2024-01-05T24:00",
    "2024-01-05Z",
]
TIME_FORMATS = [
    "%Y-%m-%dT%H:%M:%S+03:00",
    "%Y-%m-%d %H:%M",
    "%Y-%m-%dT%H:%M:%S.%fZ",
    "%Y-%m-%d",
]
TIME_FORMATS += [" %Y-%m-%dT%H:%M-00:30\xa0", "%d.%m.%Y", ""]


def write_snapshot(output_dir, seed):
    """Write all snapshot tables as Parquet. The tables are empty if seed is None."""
    rows_by_table = {} if seed is None else _SnapshotGenerator(seed).tables()
    for table in SNAPSHOT_TABLES:
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        arrow_table = pa.Table.from_pylist(rows_by_table.get(table.name, []), schema)
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")


class _SnapshotGenerator(random.Random):
    def tables(self):
        return {
            **self.stored(),
            **self.catalog(),
            **{feed.lines.name: self.lines(feed) for feed in FEEDS},
            tables.FEED_FILES.name: self.files(),
            tables.STOCK_LOG.name: self.with_copies(map(self.log_entry, range(400))),
            tables.REPORT_ARCHIVE.name: self.with_copies(map(self.report, range(200))),
        }

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def mostly(self, valid_values, invalid_values):
        return self.choice(invalid_values if self.random() < 0.05 else valid_values)

    def some(self, values, fraction=0.7):
        return [value for value in values if self.random() < fraction]

    def spelled(self, external_id):
        return self.choice(
            [external_id, external_id, external_id.upper(), external_id + "  "]
        )

    def amount(self):
        return Decimal(self.choice(["0", "1", "1", "2", "-3", "2.5", "10"]))

    def with_copies(self, rows):
        rows = list(rows)
        rows += self.some(rows, 0.1) + rows[:1] * 50
        self.shuffle(rows)
        return rows

    def stored(self):
        def sample_id_variants(ids):
            return sorted(
                {self.spelled(i) for i in self.some(ids[:-1] * 2 + [""], 0.6)}
            )

        def make_price_row(product, warehouse):
            dates = [
                self.choice([None, date(2024, 2, 29), date(2024, 1, 5)])
                for _ in range(4)
            ]
            flags = self.randrange(2), int(self.random() < 0.2)
            values = (
                dates[0],
                self.amount(),
                flags[0],
                dates[1],
                dates[2],
                flags[1],
                dates[3],
            )
            return dict(
                zip(tables.WAREHOUSE_PRICES.columns, (product, warehouse, *values))
            )

        flags = [
            {"id_1c": i, "it_ya": self.randrange(2)}
            for i in sample_id_variants(PRODUCT_IDS)
        ]
        prices = [
            make_price_row(p, w)
            for p in sample_id_variants(PRODUCT_IDS)
            for w in sample_id_variants(WAREHOUSE_IDS)
        ]
        return {tables.PRODUCT_FLAGS.name: flags, tables.WAREHOUSE_PRICES.name: prices}

    def catalog(self):
        def make_row(table, ids, **overrides):
            amounts = {
                c: self.maybe(self.amount())
                for c, t in table.types.items()
                if "decimal" in t
            }
            foreign_keys = {
                column: self.maybe(self.randrange(22))
                for column in ("product_id", "sku_id")
            }
            text_fields = {
                "id_1c": self.maybe(self.spelled(self.choice(ids))),
                "stock_name": self.maybe("n"),
            }
            return (
                amounts
                | foreign_keys
                | text_fields
                | {"available": self.maybe(self.randrange(2))}
                | overrides
            )

        ids = [*PRODUCT_IDS[:-1], "", "fed-onl", "fed-оnly", " fed-only"]
        stock_keys = self.some([(s, w) for s in range(22) for w in range(8)], 0.5)
        return {
            tables.PRODUCTS.name: [
                make_row(tables.PRODUCTS, ids, product_id=n) for n in range(20)
            ],
            tables.SKUS.name: [make_row(tables.SKUS, ids, sku_id=n) for n in range(20)],
            tables.WAREHOUSES.name: [
                make_row(tables.WAREHOUSES, WAREHOUSE_IDS[:-1], stock_id=n)
                for n in range(7)
            ],
            tables.STOCK_ROWS.name: [
                make_row(tables.STOCK_ROWS, ids, sku_id=s, stock_id=w)
                for s, w in stock_keys
            ],
        }

    def delivery(self, feed):
        """Generate a delivery's raw records, sometimes with duplicate keys, oversized values or no valid rows."""

        def make_id(external_id):
            return self.mostly([self.spelled(external_id)], [None, ""])

        def make_number():
            return self.mostly(NUMBERS, BAD_NUMBERS)

        def make_stock_entry(warehouse):
            return self.maybe(
                {"stock_id_1c": make_id(warehouse), "quantity": make_number()}
            )

        def make_record(product, warehouse):
            fields = {
                "product_id_1c": make_id(product),
                "price": make_number(),
                "total_quantity": make_number(),
            }
            fields |= {"id_1c": make_id(product), "stock_id_1c": make_id(warehouse)}
            fields |= {
                n: self.mostly(BOOLEANS, BAD_BOOLEANS)
                for n in ("it_ya", "it_rrc", "arch")
            }
            fields |= {
                n: self.mostly(DATES, BAD_DATES)
                for n in feed.values
                if n.endswith("date")
            }
            fields["stocks"] = self.maybe(
                [make_stock_entry(w) for w in self.some(WAREHOUSE_IDS)]
            )
            return {name: fields[name] for name in feed.raw_columns}

        warehouses = WAREHOUSE_IDS if feed is WAREHOUSE_FEED else ["w1"]
        keys = self.some([(p, w) for p in PRODUCT_IDS for w in warehouses])
        fault_type = self.choice([None] * 7 + ["repeat", "long", "huge", "empty"])
        keys += {"repeat": keys[:2], "long": [("y" * 37, "w1")]}.get(fault_type, [])
        records = [make_record(*key) for key in keys]
        if fault_type == "huge" and feed is not FLAG_FEED:
            records[0]["price"] = "9999999999999.995"
        if fault_type == "empty":
            records = [{**r, feed.ids[0].name: None} for r in self.some(records, 0.1)]
        return records

    def lines(self, feed):
        records = [
            {**r, "delivery_id": d}
            for d in range(1, 21, 2)
            for r in self.delivery(feed)
        ]
        return [{**record, "line_id": 3 * n} for n, record in enumerate(records)]

    def files(self):
        files = []
        for delivery_id in range(101, 112):
            for feed in self.some(FEEDS, 0.9):
                records = self.delivery(feed)
                split_index = self.randrange(len(records) + 1)
                parts = records[:split_index], records[split_index:]
                files += [
                    (delivery_id, feed.file_name, self.document(feed, part))
                    for part in parts
                ]
            unrecognized_name = self.choice(
                ["other.xml", "Warehouses.xml", "warehouses.XML"]
            )
            files.append(
                (
                    delivery_id,
                    unrecognized_name,
                    self.choice([b"", b"<a/>", b"<a><delete/>"]),
                )
            )
        rows = [
            {"file_id": n, "delivery_id": d, "file_name": name, "xml_bytes": content}
            | {
                "modified_at": datetime(2025, 1, 30, 12)
                + timedelta(minutes=31 * n, seconds=0.7)
            }
            for n, (d, name, content) in enumerate(files)
        ]
        self.shuffle(rows)
        return rows

    def document(self, feed, records):
        def render_attributes(**values):
            return "".join(
                f" {k}={quoteattr(v)}" for k, v in values.items() if v is not None
            )

        def render_line(record):
            if not feed.nested:
                return f"<line{render_attributes(**record, PRICE='7')}/>"
            entries = [e or {} for e in record["stocks"] or []]
            stocks = "".join(
                f"<stock{render_attributes(stock_id_1c=e.get('stock_id_1c'), Quantity=e.get('quantity'))}/>"
                for e in entries
            )
            children = "".join(
                f"<{n}>{escape(record[n] or '')}</{n}>" for n in feed.values
            )
            return (
                f"<line{render_attributes(product_id_1c=record['product_id_1c'])}><x><price>9</price></x>"
                f"{children}<stocks>{stocks}</stocks><price>8</price></line>"
            )

        flags = [
            self.choice(["true", " True\n", "false", "1", ""])
            for _ in range(self.randrange(3))
        ]
        headers = "".join(
            f"<delete>{flag}</delete><Reset>{flag}</Reset>" for flag in flags
        )
        info_update = self.choice(
            ["", "<info_update/>", '<info_update date="2025-01-30"/>']
        )
        encoding = self.choice(["utf-8", "utf-8", "windows-1251", "utf-16"])
        text = (
            f'<?xml version="1.0" encoding="{encoding}"?><data>{info_update}<!-- <line/> -->'
            f"<lines>{''.join(map(render_line, records))}</lines>{headers}</data>"
        )
        content = text.encode(encoding, "xmlcharrefreplace")
        return self.mostly([content], [b"", content[:-14]])

    def log_entry(self, log_id):
        logged_at = datetime(2024, 2, 1) + timedelta(
            days=self.choice([-40, 0, 38, 300, 330, 345, 360])
        )
        logged_at += timedelta(seconds=self.choice([-0.25, 0, 0, 1.5, 9000, 86400]))
        counts = {
            n: self.maybe(self.amount())
            for n in ("before_count", "after_count", "diff_count")
        }
        ids = {
            n: self.maybe(self.randrange(3))
            for n in ("product_id", "sku_id", "stock_id")
        }
        return {"log_id": log_id, "logged_at": self.maybe(logged_at), **counts, **ids}

    def report(self, report_id):
        def format_timestamp(timestamp):
            return self.maybe(timestamp.strftime(self.choice(TIME_FORMATS)))

        finished_at = datetime(2025, 1, 30) + timedelta(
            hours=self.randrange(48), seconds=self.random()
        )
        messages = [
            None,
            "Record 12:\xa0 bad ",
            "Record 7: bad",
            "Запись 3",
            "",
            "no ٣",
        ]
        errors = [
            self.maybe({"line_no": 6, "message": m})
            for m in self.choices(messages, k=3)
        ]
        return {
            "report_id": report_id,
            "site_id": self.randrange(2),
            "file_name": self.mostly(
                ["warehouses.xml", "prod_dop.xml"], [f"{report_id}.xml"]
            ),
            "status": self.choice(["success", "completed_with_errors", "failed"]),
            "info_update_date": format_timestamp(
                finished_at - timedelta(hours=self.randrange(9))
            ),
            "started_at": format_timestamp(
                finished_at - timedelta(seconds=self.uniform(-5, 60))
            ),
            "finished_at": format_timestamp(finished_at),
            "products_parsed": self.maybe(self.randrange(5)),
            "metrics": self.maybe(
                {"db_updated": self.maybe(1), "db_deleted": self.randrange(3)}
            ),
            "row_errors": self.maybe(self.some(errors)),
            "fatal_error": self.maybe({"error_type": self.maybe("ParseError")}),
        }
