"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from stockweave.session import session_settings
from stockweave.sources.scratch import materialize

BROADCAST_BYTES = 32 * 2**20
# Spark settings applied while writing an intermediate table.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit batch size because several copies are in memory at once, both off-heap and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}

# Maximum size, in 64-bit words, of the bitmap that ``prefilter_by_keys`` broadcasts.
_BITMAP_WORDS = 2**20
_LAST_ID = 2**63 - 1


def identity() -> Column:
    """Return a sortable key that identifies a document, even if ``doc_id`` is null or duplicated.

    Null ids sort last, and a hash of the text breaks ties. Rows with the same id and text are treated
    as one document. The key is never null, which avoids null-key skew in joins.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_LAST_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("variant"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_identity(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to ``results`` on its ``identity`` key, replacing same-named document columns."""
    key = unique_column_name(documents, "identity")
    result_columns = [column for column in results.columns if column != "identity"]
    keyed = documents.withColumn(key, identity()).drop(*result_columns)
    return keyed.join(results.withColumnRenamed("identity", key), key, how).drop(key)


def settle(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` in the shared folder and clean up the shuffle files used only to compute it."""
    with session_settings(df.sparkSession, WRITE_SETTINGS):
        return materialize(df, folder)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is at most ``BROADCAST_BYTES``."""
    estimated_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if estimated_bytes <= BROADCAST_BYTES else df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Keys are hashed into a bitmap of bounded size, so the false positive rate rises as ``keys_df`` grows.
    """
    word_index = pmod(shiftright(xxhash64(key), 6), lit(_BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = keys_df.groupBy(word_index.alias("bitmap_word")).agg(
        bit_or(bit_mask).alias("bitmap_bits")
    )
    is_set = (word_index == col("bitmap_word")) & (
        col("bitmap_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(broadcast(bitmap), is_set, "left_semi")
