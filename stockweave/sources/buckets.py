"""Hash bucketing of synced tables by key, so that a small delivery touches only a few folders.

Folder names encode the bucket id and bucket count. Any other layout is treated as a single bucket.
"""

import re
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64

from stockweave.functions.text import fold_id
from stockweave.sources.store import TableStore, get_partition_value
from stockweave.tables import Table

BUCKET_BYTES = 2**28
# Caps the number of folders in a manifest. Past this limit, buckets grow in size instead.
MAX_BUCKETS = 4096

_BUCKET_LABEL_PATTERN = re.compile(r"(\d+)of(\d+)_")


def compute_bucket(table: Table, num_buckets: int, prefix: str = "") -> Column:
    """Compute the bucket id from the key columns ``<prefix><name>``. Equivalent ids share a bucket."""
    key_cols = (
        fold_id(prefix + c) if table.types[c] == "string" else col(prefix + c)
        for c in table.key
    )
    return pmod(xxhash64(*key_cols), lit(num_buckets)) if num_buckets > 1 else lit(0)


def bucket_label(table: Table, num_buckets: int) -> Column:
    """Return the required folder name prefix for each row's bucket."""
    return concat(
        compute_bucket(table, num_buckets).cast("string"), lit(f"of{num_buckets}_")
    )


class BucketedTable:
    """A published table whose folders can be read by bucket."""

    def __init__(self, store: TableStore, table: Table):
        self._store = store
        self.table = table
        matches = {
            folder: _BUCKET_LABEL_PATTERN.match(get_partition_value(folder) or "")
            for folder in store.folders(table.name)
        }
        bucket_counts = {int(match[2]) if match else 1 for match in matches.values()}
        self.buckets = bucket_counts.pop() if len(bucket_counts) == 1 else 1
        self._bucket = {
            folder: int(match[1]) if self.buckets > 1 else 0
            for folder, match in matches.items()
        }

    @cached_property
    def rows(self) -> DataFrame:
        return self._store.read(self.table, list(self._bucket))

    def read(self, bucket_ids: Collection[int]) -> DataFrame:
        if len(bucket_ids) == self.buckets:
            return self.rows
        return self._store.read(
            self.table,
            [f for f, bucket_id in self._bucket.items() if bucket_id in bucket_ids],
        )

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets that the given keys hash to."""
        if self.buckets == 1:
            return self.rows
        affected_buckets = (
            keys_df.select(compute_bucket(self.table, self.buckets))
            .distinct()
            .collect()
        )
        return self.read({bucket_id for (bucket_id,) in affected_buckets})

    def folders_outside(self, bucket_ids: Collection[int]) -> list[str]:
        return [
            folder
            for folder, bucket_id in self._bucket.items()
            if bucket_id not in bucket_ids
        ]
