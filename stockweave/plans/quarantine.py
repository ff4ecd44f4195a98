"""Split unpacked records into valid and quarantine tables, without modifying the shop's tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stockweave.feeds import FIRST_RECORD_NO, Feed
from stockweave.operators import validation
from stockweave.operators.ordered import OrderedGroups
from stockweave.session import run_concurrently
from stockweave.sources.store import TableStore
from stockweave.tables import Table

QUARANTINE = Table(
    "quarantine",
    {
        "feed": "string",
        "line_id": "bigint",
        "delivery_id": "bigint",
        "record_no": "bigint",
        "error_field": "string",
        "error_code": "string",
        "raw_value": "string",
        "message": "string",
    },
)
_ERROR_COLUMNS = ("error_field", "error_code", "raw_value")


def get_valid_lines_table(feed: Feed) -> Table:
    """Return the table for a feed's valid records. It keeps the raw schema, so any lines job can read it."""
    return Table(f"valid_{feed.lines.name}", feed.lines.types)


def number_records(lines: DataFrame) -> DataFrame:
    """Add ``record_no``, each record's position within its delivery as shown in error reports."""
    ordered_groups = OrderedGroups(lines, ["delivery_id"], ["line_id"], copies=False)
    return ordered_groups.numbered("record_no", start=FIRST_RECORD_NO)


def quarantine_lines(store: TableStore, lines: Mapping[Feed, DataFrame]) -> None:
    """Publish the given feeds' rejects to ``QUARANTINE`` and their valid records to per-feed tables."""
    output_folders = run_concurrently(
        store.spark, *(partial(_split, store, *item) for item in lines.items())
    )
    valid_folders = {
        get_valid_lines_table(feed).name: folders
        for feed, (folders, _) in zip(lines, output_folders)
    }
    quarantine_folders = [folder for _, folders in output_folders for folder in folders]
    store.publish({**valid_folders, QUARANTINE.name: quarantine_folders})


def _split(
    store: TableStore, feed: Feed, lines: DataFrame
) -> tuple[list[str], list[str]]:
    """Write and return one feed's valid and quarantine folders, validating each record only once."""
    validated = validation.validate_records(lines, feed)
    validated = validated.select(
        "line_id", "delivery_id", "raw.*", "failed_check", *_ERROR_COLUMNS
    )
    validated_table = Table(get_valid_lines_table(feed).name, dict(validated.dtypes))
    partitions = store.write_parts(validated_table, validated, validation.is_valid())
    numbered = number_records(store.read(validated_table, list(partitions.values())))
    rejects = validation.rejects(numbered).withColumn("feed", lit(feed.name))
    valid_folders = [partitions["true"]] if "true" in partitions else []
    return valid_folders, store.write(QUARANTINE, rejects.select(QUARANTINE.columns))
