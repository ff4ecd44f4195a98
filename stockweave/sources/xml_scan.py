"""Parse XML files into rows of raw strings: one row per record, plus one header row per file.

Each function takes files as rows with their content in ``xml_bytes``. All other input columns are
passed through to the result.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, lower, nullif, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockweave.feeds import FIRST_RECORD_NO, Feed
from stockweave.functions.text import strip
from stockweave.operators.joins import join_summary
from stockweave.session import SMALL_BATCH_SETTINGS, repartition_small_scan
from stockweave.sources import xml_document
from stockweave.tables import DOCUMENTS

# Pickle these modules by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(xml_document)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The XML tag of a feed record, and the mapping from header tags to column names.
RECORD_TAG = "line"
HEADER_TAGS = {
    "delete": "delete_flag",
    "Reset": "reset_flag",
    "info_update": "info_update_date",
}
# Spark settings applied while parsing an inbox.
SCAN_SETTINGS = {
    **SMALL_BATCH_SETTINGS,
    # The default open cost of 4 MB per file would limit each task to a few dozen small files.
    "spark.sql.files.openCostInBytes": "64k",
}

_HEADER_TYPE = "struct<problem:string,records:bigint,delete_flag:string,reset_flag:string,info_update_date:string>"
_ROWS_PER_BATCH = 8192

RecordReader = Callable[[Element], object]


def scan_feed(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the records and headers of feed files in a single pass.

    Record rows contain ``record_no`` and the feed's raw columns. Each file also produces one row
    with only ``header`` set. It holds the text of the first occurrence of each header tag (null if
    absent) or, for a malformed file, the error in ``problem``. Malformed files produce no records.
    """
    fields = ",".join(
        f"{column}:{feed.lines.types[column]}" for column in feed.raw_columns
    )
    scanned_df = _scan(
        files_df,
        _read_nested_record if feed.nested else _read_flat_record,
        f"struct<{fields}>",
    )
    return scanned_df.select("*", "record.*").drop("record")


def scan_inbox(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Run :func:`scan_feed` on the inbox files, whole or split, that match the feed's file name.

    Record numbering restarts in each part of a split file; see :func:`renumber_by_file`.
    """
    documents_df = DOCUMENTS.conform(files_df).where(col("file_name") == feed.file_name)
    # Spark distributes a folder's files across tasks, but a small packed table needs repartitioning.
    return scan_feed(
        (
            documents_df
            if "location" in files_df.columns
            else repartition_small_scan(documents_df)
        ),
        feed,
    )


def renumber_by_file(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Make ``record_no`` consecutive across a file's parts, using header rows from the same scan."""
    file_key = ["delivery_id", "file_id", "location"]
    part_no = col("part.number")
    preceding_parts = (
        Window.partitionBy(file_key)
        .orderBy(part_no)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = headers_df.where(part_no.isNotNull()).select(
        struct(*file_key, part_no).alias("document"),
        F.sum("header.records").over(preceding_parts).alias("offset"),
    )
    joined_df = join_summary(
        records_df.withColumn("document", struct(*file_key, part_no)),
        offsets_df,
        ["document"],
    )
    record_no = col("record_no") + coalesce("offset", lit(0))
    return joined_df.withColumn("record_no", record_no).drop("document", "offset")


def scan_records(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the numbered, unvalidated records of all well-formed files."""
    return (
        scan_feed(repartition_small_scan(files_df), feed)
        .where(col("header").isNull())
        .drop("header")
    )


def scan_field_names(files_df: DataFrame) -> DataFrame:
    """Return each record's distinct ``field_names``: ``@attribute`` names and direct child tags."""
    scanned_df = _scan(
        repartition_small_scan(files_df), _read_field_names, "array<string>"
    ).where(col("header").isNull())
    return scanned_df.drop("header").withColumnRenamed("record", "field_names")


def scan_headers(files_df: DataFrame) -> DataFrame:
    """Return ``delete_flag``, ``reset_flag`` and ``info_update_date`` for each well-formed file."""
    header = col("header")
    scanned_df = _scan(repartition_small_scan(files_df), None, "string").where(
        header.problem.isNull()
    )
    return scanned_df.withColumns(
        {
            "delete_flag": is_flag_enabled(header.delete_flag),
            "reset_flag": is_flag_enabled(header.reset_flag),
            "info_update_date": nullif(header.info_update_date, lit("")),
        }
    ).drop("record_no", "record", "header")


def check_integrity(files_df: DataFrame) -> DataFrame:
    """Return ``well_formed`` and any parse error (``problem``) per file, without building records."""
    passthrough_schema = files_df.drop("xml_bytes").schema
    schema = StructType(list(passthrough_schema)).add("problem", "string")
    checked_df = repartition_small_scan(files_df).mapInArrow(_check_batches, schema)
    return checked_df.select(
        *passthrough_schema.names, isnull("problem").alias("well_formed"), "problem"
    )


def is_flag_enabled(text: Column) -> Column:
    """Check whether a header flag is ``true``. A missing tag or ``1`` counts as disabled."""
    return lower(strip(text)).eqNullSafe("true")


def _scan(
    files_df: DataFrame, read_record: RecordReader | None, record_type: str
) -> DataFrame:
    added_schema = StructType.fromDDL(
        f"record_no bigint, record {record_type}, header {_HEADER_TYPE}"
    )
    schema = StructType([*files_df.drop("xml_bytes").schema, *added_schema])
    scan_partition = partial(
        _scan_batches, read_record=read_record, added=to_arrow_schema(added_schema)
    )
    return files_df.mapInArrow(scan_partition, schema)


def _scan_batches(
    batches: Iterator[pa.RecordBatch],
    read_record: RecordReader | None,
    added: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for file_batch in batches:
        parts = (
            file_batch["part"].to_pylist()
            if "part" in file_batch.column_names
            else [None] * len(file_batch)
        )
        rows = (
            (file_index, *row)
            for file_index, (content, part) in enumerate(
                zip(_iter_file_contents(file_batch), parts)
            )
            for row in _iter_file_rows(
                content, read_record, part["lines_before"] if part else 0
            )
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            file_indices, *columns = zip(*chunk)
            output_batch = file_batch.drop_columns("xml_bytes").take(
                pa.array(file_indices)
            )
            for field, values in zip(added, columns):
                output_batch = output_batch.append_column(
                    field, pa.array(values, field.type)
                )
            yield output_batch


def _check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_batch in batches:
        errors = pa.array(
            map(xml_document.syntax_problem, _iter_file_contents(file_batch)),
            pa.string(),
        )
        yield file_batch.drop_columns("xml_bytes").append_column("problem", errors)


def _iter_file_contents(file_batch: pa.RecordBatch) -> Iterator[memoryview]:
    return (
        memoryview(content.as_buffer()) for content in file_batch.column("xml_bytes")
    )


def _iter_file_rows(
    content: memoryview, read_record: RecordReader | None, lines_before: int
) -> Iterator[tuple]:
    """Yield ``(record_no, record, header)`` rows for a file: one per record, then the header row."""
    tags = {*HEADER_TAGS, RECORD_TAG} if read_record else set(HEADER_TAGS)
    error, elements = xml_document.parse_document(content, tags, lines_before)
    header = {"problem": error, "records": 0}
    for element in elements:
        if element.tag == RECORD_TAG:
            yield FIRST_RECORD_NO + header["records"], read_record(element), None
            header["records"] += 1
        else:
            text = element.get("date") if element.tag == "info_update" else element.text
            header.setdefault(HEADER_TAGS[element.tag], text or "")
    yield None, None, header


def _read_flat_record(line: Element) -> dict:
    return line.attrib


def _read_nested_record(line: Element) -> dict:
    stocks = line.find("stocks")
    return {
        "product_id_1c": line.get("product_id_1c"),
        "price": line.findtext("price") or None,
        "total_quantity": line.findtext("total_quantity") or None,
        "stocks": [
            {"stock_id_1c": entry.get("stock_id_1c"), "quantity": entry.get("Quantity")}
            for entry in ([] if stocks is None else stocks.findall("stock"))
        ],
    }


def _read_field_names(line: Element) -> list[str]:
    return [f"@{name}" for name in line.attrib] + sorted({child.tag for child in line})
