"""Audit inbox files for schema drift and duplicates, which the import doesn't check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    octet_length,
    sha2,
    struct,
    when,
)

from stockweave.feeds import FEEDS, Feed
from stockweave.operators.joins import join_summary
from stockweave.sources.scratch import materialize
from stockweave.sources.xml_scan import scan_field_names


def field_drift(files: DataFrame) -> DataFrame:
    """Count records containing each field per delivery and feed, and flag the fields the import reads.

    The import ignores unknown fields, so a renamed field would otherwise go unnoticed.
    """
    file_name = col("file_name")
    field_name = col("field_name")
    is_expected = coalesce(
        *(
            when(file_name == f.file_name, field_name.isin(_xml_fields(f)))
            for f in FEEDS
        )
    )
    feed_files = files.filter(file_name.isin([feed.file_name for feed in FEEDS]))
    return (
        scan_field_names(feed_files.select("delivery_id", "file_name", "xml_bytes"))
        .withColumn("field_name", explode("field_names"))
        .groupBy("delivery_id", "file_name", "field_name")
        .agg(count("*").alias("record_count"))
        .withColumn("expected", is_expected)
    )


def resent_files(files: DataFrame) -> DataFrame:
    """Return non-empty files that duplicate an earlier file's name and content, paired with the original.

    Reimporting a duplicate would overwrite newer data. Content is read once and never shuffled.
    """
    digests = materialize(
        files.filter(octet_length("xml_bytes") > 0).select(
            "file_id",
            "delivery_id",
            "file_name",
            sha2("xml_bytes", 256).alias("digest"),
        )
    )
    dedup_keys = ["file_name", "digest"]
    sort_key = struct("delivery_id", "file_id")
    originals = (
        digests.groupBy(dedup_keys)
        .agg(F.min(sort_key).alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_summary(digests, originals, dedup_keys, "inner")
        .filter(sort_key != col("original"))
        .select(
            "file_id",
            "delivery_id",
            "file_name",
            col("original.file_id").alias("original_file_id"),
            col("original.delivery_id").alias("original_delivery_id"),
        )
    )


def _xml_fields(feed: Feed) -> list[str]:
    """Return the feed's expected XML field names, with attributes prefixed by ``@``.

    In a flat record, every field is an attribute; in a nested record, only the id is.
    """
    attributes = [field.name for field in (feed.ids if feed.nested else feed.fields)]
    return [f"@{name}" if name in attributes else name for name in feed.raw_columns]
