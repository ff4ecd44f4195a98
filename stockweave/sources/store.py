"""Atomic publishing of multiple Parquet tables.

Parquet has no transactions, so a job stages its data in new folders and then commits one versioned
JSON manifest that lists the folders of every table. Readers use the latest manifest. A job that
fails before committing its manifest has no visible effect, and published files are immutable.

Manifests also hold a paginated ledger of processed deliveries. Each manifest copies the current page
from the previous one. A full page stays in the manifest that filled it and later manifests reference
it, so the ledger is complete while each manifest stays small.
"""

import bisect
import copy
import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit

from stockweave.session import create_literal_df
from stockweave.sources.filesystem import FileSystem
from stockweave.tables import Table

# Maps a table name to its data folders.
Folders = Mapping[str, Sequence[str]]

LEDGER_PAGE_SIZE = 1000

_PART = "part"
_PUBLICATION_SCHEMA = (
    "tables map<string, array<string>>, added map<string, array<bigint>>"
)


class MissingTable(LookupError):
    """Raised when the requested table does not exist in the store."""


class StaleStoreError(RuntimeError):
    """Raised when another writer published first. Reopen the store and rerun the work."""


class TableStore:
    """A consistent snapshot of the tables under ``root``, at the latest or the given ``version``.

    The snapshot advances only when this instance publishes. Only one process may write at a time.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self._lock = threading.Lock()
        self.root = self._files.qualified(root)
        self.version = self._newest_version() if version is None else version
        self._manifest = {"tables": {}, "handled": {}, "full_pages": {}}
        if self.version:
            self._manifest |= self._read_manifest(self.version)

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def at(self, version: int) -> "TableStore":
        """Return the store as of an earlier version (time travel). Version 0 has no tables."""
        return TableStore(self.spark, self.root, version)

    def folders(self, name: str) -> list[str]:
        """Return the plain Parquet folders that make up a published table."""
        if name not in self:
            raise MissingTable(f"{self.root} has no table {name}")
        return list(self._manifest["tables"][name])

    def handled(self, source: str) -> list[int]:
        """Return the sorted ids of all deliveries of ``source`` whose outcome is published."""
        return sorted(
            set(chain(*self._ledger_pages(source, lambda min_id, max_id: True)))
        )

    def unhandled(self, source: str, delivery_ids: Iterable[int]) -> list[int]:
        """Return the sorted subset of ``delivery_ids`` not yet processed for ``source``."""
        requested_ids = sorted(delivery_ids)

        def overlaps_requested_ids(min_id: int, max_id: int) -> bool:
            return bisect.bisect_left(requested_ids, min_id) < bisect.bisect_right(
                requested_ids, max_id
            )

        pending_ids = set(requested_ids)
        for page in self._ledger_pages(source, overlaps_requested_ids):
            pending_ids.difference_update(page)
        return sorted(pending_ids)

    def publications(self) -> DataFrame:
        """Return each processed ``source`` and ``delivery_id`` with the folders of all ``tables`` at that commit."""
        reader = self.spark.read.schema(_PUBLICATION_SCHEMA)
        manifests_df = reader.json([f"{self.root}/manifests"] if self.version else [])
        visible_df = manifests_df.filter(
            col("_metadata.file_name") <= _manifest_name(self.version)
        )
        added_df = visible_df.select("tables", explode("added").alias("source", "ids"))
        return added_df.select("source", explode("ids").alias("delivery_id"), "tables")

    def read(self, table: Table, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a published table, or only the given ``folders``."""
        folders = self.folders(table.name) if folders is None else folders
        if not folders:
            return create_literal_df(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(*folders)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame if it doesn't exist yet, e.g. before the first append."""
        return self.read(table, None if table.name in self else [])

    def read_labelled(
        self, table: Table, folders: Iterable[str]
    ) -> Iterator[DataFrame]:
        """Group ``folders`` by write root and yield one DataFrame per group, with each row's source ``folder``."""
        for write_root, group in groupby(sorted(folders), _get_write_root):
            reader = self.spark.read.schema(table.schema)
            folder_col = lit(write_root)
            paths = list(group)
            if paths != [write_root]:
                reader = reader.schema(f"{table.schema}, {_PART} string").option(
                    "basePath", write_root
                )
                folder_col = concat(lit(f"{write_root}/{_PART}="), _PART)
            yield reader.parquet(*paths).withColumn("folder", folder_col)

    def write(self, table: Table, df: DataFrame) -> list[str]:
        """Write ``df`` to a new folder that is invisible to readers until published."""
        folder = self._new_folder(table)
        df.write.parquet(folder)
        return [folder]

    def write_parts(
        self, table: Table, df: DataFrame, partition_col: Column
    ) -> dict[str, str]:
        """Write ``df`` partitioned by ``partition_col``, so each partition can be published independently."""
        write_root = self._new_folder(table)
        df.select(*table.columns, partition_col.alias(_PART)).write.partitionBy(
            _PART
        ).parquet(write_root)
        folders = (f"{write_root}/{name}" for name in self._files.names(write_root))
        return {
            get_partition_value(folder): folder
            for folder in folders
            if get_partition_value(folder)
        }

    def publish(
        self,
        replace: Folders | None = None,
        append: Folders | None = None,
        handled: Mapping[str, Iterable[int]] | None = None,
    ) -> None:
        """Atomically replace some tables, append to others and mark deliveries as processed."""
        with self._lock:
            manifest = copy.deepcopy(self._manifest)
            for name, folders in (replace or {}).items():
                manifest["tables"][name] = list(folders)
            for name, folders in (append or {}).items():
                manifest["tables"].setdefault(name, []).extend(folders)
            manifest["added"] = {
                source: sorted(ids) for source, ids in (handled or {}).items()
            }
            for source, delivery_ids in manifest["added"].items():
                page = manifest["handled"].get(source, [])
                if len(page) >= LEDGER_PAGE_SIZE:
                    manifest["full_pages"].setdefault(source, []).append(
                        [self.version, page[0], page[-1]]
                    )
                    page = []
                manifest["handled"][source] = sorted({*page, *delivery_ids})
            try:
                self._files.create_text(
                    self._manifest_path(self.version + 1), json.dumps(manifest)
                )
            except FileExistsError as exc:
                raise StaleStoreError(
                    f"{self.root} has moved past version {self.version}"
                ) from exc
            self._manifest = manifest
            self.version += 1

    def unused_folders(self) -> list[str]:
        """List superseded and never-published folders, to be removed by the storage's lifecycle rules."""
        referenced_roots = set(
            map(_get_write_root, chain(*self._manifest["tables"].values()))
        )
        data_dir = f"{self.root}/data"
        write_roots = (
            f"{data_dir}/{table_name}/{name}"
            for table_name in self._files.names(data_dir)
            for name in self._files.names(f"{data_dir}/{table_name}")
        )
        return [folder for folder in write_roots if folder not in referenced_roots]

    def _new_folder(self, table: Table) -> str:
        return f"{self.root}/data/{table.name}/{uuid.uuid4().hex}"

    def _ledger_pages(
        self, source: str, range_predicate: Callable[[int, int], bool]
    ) -> Iterator[list[int]]:
        """Yield the current page, then each full page whose min and max ids satisfy ``range_predicate``."""
        yield self._manifest["handled"].get(source, [])
        for version, min_id, max_id in self._manifest["full_pages"].get(source, []):
            if range_predicate(min_id, max_id):
                yield self._read_manifest(version)["handled"][source]

    def _read_manifest(self, version: int) -> dict:
        return json.loads(self._files.read_text(self._manifest_path(version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{_manifest_name(version)}"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)


def get_partition_value(folder: str) -> str | None:
    """Return the partition value of a folder written by :meth:`TableStore.write_parts`, otherwise None."""
    column_name, _, value = folder.rpartition("/")[2].partition("=")
    return value if column_name == _PART else None


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _get_write_root(folder: str) -> str:
    """Return the root of the write that created ``folder``: its parent for a partition, otherwise itself."""
    return folder.rpartition("/")[0] if get_partition_value(folder) else folder
