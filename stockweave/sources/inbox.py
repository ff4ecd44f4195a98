"""Read the inbox as a table of XML documents.

An inbox folder has the following layout::

    <delivery_id>/warehouses.xml                a single-document feed
    <delivery_id>/warehouses.xml/<file_id>.xml  one document of a large multi-document feed
    <delivery_id>/<file_id>/warehouses.xml      the same, but slower to list
    warehouses.xml                              a top-level file, which a producer may overwrite

A top-level file is its own delivery, with its modification time in milliseconds as the id. Spark
skips names that start with ``_`` or ``.``, so producers upload under such a name and then rename.

No other XML file is skipped, because a full export with a missing part would delete that part's
rows. At any depth within a delivery, a file is routed by the first ``*.xml`` component of its path,
regardless of its own name, and unnumbered files sort after numbered ones. A file in a non-delivery
folder uses its whole relative path as its name, so it matches no feed.
"""

import re
from collections.abc import Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)

from stockweave.feeds import FEEDS, UNKNOWN
from stockweave.functions.times import micros_to_local_timestamp
from stockweave.session import estimate_size_bytes, create_literal_df, clone_session
from stockweave.sources.filesystem import (
    FILE_STATUS_SCHEMA,
    FileSystem,
    list_input_files,
    escape_glob,
)
from stockweave.sources.xml_split import split_files
from stockweave.tables import DOCUMENTS, FEED_FILES

# A feed file is split if it exceeds the inbox size per core, clamped to these bounds.
SMALL_FILE_BYTES = 8 * 2**20
LARGE_FILE_BYTES = 128 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCHEME_AND_HOST = "^[^:/]+:(?://[^/]*)?"
_ID_PATTERN = "(-?[0-9]{1,19})"
_LAYOUT_PATTERN = (
    rf"^(?:[^/]+/(?:{_ID_PATTERN}/)?)?[^/]+\.xml(?:/{_ID_PATTERN}\.xml)?\z"
)
_XML_NAME_PATTERN = r"(?:^|/)([^/]*\.xml)(?:/|\z)"
_FIRST_UNNUMBERED_FILE_ID = 2**62
_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"
_REMOTE_FILES_PER_BATCH = 100_000


def open_inbox(spark: SparkSession, location: str) -> "PackedInbox | InboxFolder":
    """Open an inbox stored as a folder of XML files or as a ``.parquet`` table containing them."""
    inbox_cls = (
        PackedInbox if location.rstrip("/").endswith(".parquet") else InboxFolder
    )
    return inbox_cls(spark, location)


def feed_name() -> Column:
    """Map ``file_name`` to its feed by exact match, defaulting to ``unknown``."""
    when_clauses = " ".join(
        f"WHEN '{feed.file_name}' THEN '{feed.name}'" for feed in FEEDS
    )
    return expr(f"CASE file_name {when_clauses} ELSE '{UNKNOWN}' END")


def route_files(files_df: DataFrame) -> DataFrame:
    """Filter to ``*.xml`` files and add a ``feed`` column."""
    return files_df.filter(col("file_name").endswith(".xml")).withColumn(
        "feed", feed_name()
    )


def filter_unknown_files(files_df: DataFrame) -> DataFrame:
    """Return the XML files that match no feed."""
    return route_files(files_df).filter(col("feed") == UNKNOWN)


def parse_delivery_id(entry: str) -> int | None:
    """Parse a top-level inbox entry name as a delivery id, or return None if it isn't one."""
    return (
        int(entry)
        if re.fullmatch(_ID_PATTERN, entry) and abs(int(entry)) < 2**63
        else None
    )


class PackedInbox:
    """An inbox backed by a ``FEED_FILES`` table, with the same read interface as :class:`InboxFolder`."""

    def __init__(self, spark: SparkSession, table: str):
        self._table = spark.read.schema(FEED_FILES.schema).parquet(table)

    def deliveries(self) -> dict[str, list[int]]:
        return dict(
            self.files().groupBy("feed").agg(_collect_feed_deliveries()).collect()
        )

    def files(self) -> DataFrame:
        return route_files(DOCUMENTS.conform(self._table).drop("xml_bytes", "part"))

    def read(
        self, predicate: Column | bool = True, scratch_dir: str | None = None
    ) -> DataFrame:
        return self._table.filter(lit(predicate))


class InboxFolder:
    """A folder of XML files, optionally limited to some top-level ``entries``. Listed once, on first use.

    All columns except the content come from file metadata, so filters on them prune whole files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, entries: Sequence[str] = ("",)
    ):
        self._spark = spark
        self._files = FileSystem(spark, folder)
        self._folder = self._files.qualified(folder)
        self._paths = [escape_glob(f"{self._folder}/{entry}") for entry in entries]

    def entries(self) -> list[str]:
        """Return the non-hidden top-level entry names without a recursive listing."""
        return [
            name
            for name in self._files.names(self._folder)
            if not name.startswith(("_", "."))
        ]

    def deliveries(self) -> dict[str, list[int]]:
        """Return delivery ids for each feed with files. Unmatched files add an ``unknown`` key with no ids."""
        return {row.feed: row.deliveries for row in self._census}

    def files(self) -> DataFrame:
        """List XML files with their ``feed`` without reading them. Spark omits size and mtime for empty files."""
        return route_files(self._identify(self._stamps))

    def read(
        self, predicate: Column | bool = True, scratch_dir: str | None = None
    ) -> DataFrame:
        """Return ``DOCUMENTS`` rows for the files whose ids and name satisfy ``predicate``.

        Empty files are included. Large files are eagerly split into parts under ``scratch_dir``.
        """
        predicate, size = lit(predicate), col("size")
        small_files_df = self._identify(
            self._found.filter(size <= self._whole_file_limit)
        ).filter(predicate)
        if not any(row.unread for row in self._census):
            return DOCUMENTS.conform(small_files_df)
        unread_df = self._unread_files(predicate)
        is_large_feed = (size > 0) & (feed_name() != UNKNOWN)
        placeholders_df = unread_df.filter(~is_large_feed).withColumn(
            "xml_bytes", lit(b"")
        )
        documents_df = DOCUMENTS.conform(small_files_df).union(
            DOCUMENTS.conform(placeholders_df)
        )
        large_files_df = unread_df.filter(is_large_feed)
        if paths := [
            f"{self._folder}/{row.location}"
            for row in large_files_df.select("location").collect()
        ]:
            parts_df = split_files(self._spark, paths, scratch_dir)
            parts_df = parts_df.withColumn("location", self._relative(col("uri")))
            documents_df = documents_df.union(
                DOCUMENTS.conform(parts_df.join(large_files_df, "location"))
            )
        return documents_df

    def arrivals(self) -> DataFrame:
        """Stream the top-level ``entry`` of each new file. Empty files and overwrites are not detected.

        Spark re-lists each micro-batch's files in tasks that send every file status to the driver. Mounted
        folders are fast enough to skip this parallel listing; for other file systems, batch size is capped.
        """
        parallelism = self._spark.sparkContext.defaultParallelism
        settings = {f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": str(parallelism)}
        options = {}
        if self._folder.startswith("file:"):
            settings[f"{_PARTITION_DISCOVERY_PREFIX}.threshold"] = str(2**31 - 1)
        else:
            options["maxFilesPerTrigger"] = _REMOTE_FILES_PER_BATCH
        reader = clone_session(self._spark, settings).readStream.format("binaryFile")
        reader = reader.schema(_BINARY_FILE_SCHEMA).options(**options)
        # Renaming a delivery into place preserves modification times, so files must not be filtered by age.
        stream_df = reader.load(
            escape_glob(self._folder), recursiveFileLookup=True, maxFileAge="36500d"
        )
        entry = substring_index("location", "/", 1).alias("entry")
        return self._located(stream_df).select(entry).coalesce(parallelism)

    @cached_property
    def _scan(self) -> DataFrame:
        return self._spark.read.load(
            self._paths, "binaryFile", recursiveFileLookup=True
        )

    @cached_property
    def _whole_file_limit(self) -> int:
        bytes_per_core = (
            self._total_bytes() // self._spark.sparkContext.defaultParallelism
        )
        return min(max(bytes_per_core, SMALL_FILE_BYTES), LARGE_FILE_BYTES)

    def _total_bytes(self) -> int:
        return estimate_size_bytes(self._scan)

    @cached_property
    def _found(self) -> DataFrame:
        return self._located(self._scan)

    @cached_property
    def _stamps(self) -> DataFrame:
        """Each listed file's ``location``, plus modification time and ``size`` for non-empty files."""
        location = self._relative(col("uri"))
        # An empty top-level feed file still needs its modification time, which is its delivery id.
        modified_millis = lit(None).cast("bigint")
        for feed in FEEDS:
            if self._files.is_empty_file(path := f"{self._folder}/{feed.file_name}"):
                file_mtime = self._files.modified_millis(path)
                modified_millis = when(
                    location == feed.file_name, file_mtime
                ).otherwise(modified_millis)
        uris_df, num_partitions = list_input_files(self._scan)
        listing_df = uris_df.select(
            location.alias("location"), modified_millis.alias("modified_millis")
        )
        metadata_df = self._found.drop("xml_bytes").coalesce(num_partitions)
        return (
            listing_df.unionByName(metadata_df, allowMissingColumns=True)
            .groupBy("location")
            .agg(
                F.max("modified_millis").alias("modified_millis"),
                F.max("size").alias("size"),
            )
        )

    @cached_property
    def _census(self) -> list:
        """One row per feed with its ``deliveries`` and ``unread`` files (empty or too large for one row)."""
        is_unread = f"coalesce(size, 0) NOT BETWEEN 1 AND {self._whole_file_limit}"
        unread_files = expr(
            f"collect_list((location, modified_millis, size)) FILTER (WHERE {is_unread})"
        )
        return (
            self.files()
            .groupBy("feed")
            .agg(_collect_feed_deliveries(), unread_files.alias("unread"))
            .collect()
        )

    def _unread_files(self, predicate: Column) -> DataFrame:
        def create_files_df(statuses: list[dict]) -> DataFrame:
            return self._identify(
                create_literal_df(self._spark, statuses, FILE_STATUS_SCHEMA)
            )

        unread_df = create_files_df(
            [status.asDict() for row in self._census for status in row.unread]
        ).filter(predicate)
        rows = [
            {
                "location": location,
                "modified_millis": modified_millis
                or self._files.modified_millis(f"{self._folder}/{location}"),
                "size": size or 0,
            }
            for location, modified_millis, size in unread_df.select(
                "location", "modified_millis", "size"
            ).collect()
        ]
        return create_files_df(rows)

    def _identify(self, files_df: DataFrame) -> DataFrame:
        """Filter to files with a ``*.xml`` path component and add the columns derived from ``location``."""
        return files_df.filter(col("location").rlike(_XML_NAME_PATTERN)).withColumns(
            _file_columns()
        )

    def _located(self, scan_df: DataFrame) -> DataFrame:
        return scan_df.select(
            self._relative(col("_metadata.file_path")).alias("location"),
            unix_millis("_metadata.file_modification_time").alias("modified_millis"),
            col("_metadata.file_size").alias("size"),
            col("content").alias("xml_bytes"),
        )

    def _relative(self, uri: Column) -> Column:
        """Convert a file URI to a decoded path relative to the inbox."""
        path = regexp_replace(uri, _SCHEME_AND_HOST, "")
        decoded_path = url_decode(replace(path, lit("+"), lit("%2B")))
        inbox_path = re.sub(_SCHEME_AND_HOST, "", self._folder).rstrip("/")
        return substr(decoded_path, lit(len(inbox_path) + 2))


def _collect_feed_deliveries() -> Column:
    return expr(
        f"collect_set(delivery_id) FILTER (WHERE feed != '{UNKNOWN}') AS deliveries"
    )


@cache
def _file_columns() -> dict[str, Column]:
    location = col("location")
    modified_millis = col("modified_millis")

    def extract_id(pattern: str, group: int = 1) -> Column:
        return regexp_extract(location, pattern, group).try_cast("bigint")

    folder_id = extract_id(f"^{_ID_PATTERN}/")
    xml_name = regexp_extract(location, _XML_NAME_PATTERN, 1)
    fallback_id = (
        pmod(xxhash64(location), lit(_FIRST_UNNUMBERED_FILE_ID))
        + _FIRST_UNNUMBERED_FILE_ID
    )
    parsed_id = coalesce(
        extract_id(_LAYOUT_PATTERN), extract_id(_LAYOUT_PATTERN, 2), lit(0)
    )
    return {
        "file_id": when(location.rlike(_LAYOUT_PATTERN), parsed_id).otherwise(
            fallback_id
        ),
        "delivery_id": coalesce(folder_id, modified_millis),
        "file_name": when(folder_id.isNotNull(), xml_name).otherwise(location),
        "modified_at": micros_to_local_timestamp(modified_millis * 1000),
    }
