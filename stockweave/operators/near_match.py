"""Fuzzy join two sets of keys on an edit distance of one, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    left,
    length,
    levenshtein,
    lit,
    right,
    sequence,
    xxhash64,
)

# Keys up to this length get one signature per character, so every candidate is a true match.
# Longer keys use wider gaps to keep the cost linear in key length.
_MAX_GAPS = 64


def find_one_edit_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return all pairs of keys that differ by one inserted, deleted or substituted code point.

    Each input must have a single column of distinct, non-empty keys, and the column names must
    differ. Keys one edit apart share the prefix and suffix around a gap that covers the edit, so
    candidates are joined on a hash of the prefix and suffix for each possible gap.
    """
    (left_key,), (right_key,) = left_df.columns, right_df.columns
    candidates_df = _build_signatures(left_df, left_key).join(
        _build_signatures(right_df, right_key), "signature"
    )
    matches_df = candidates_df.filter(
        levenshtein(left_key, right_key, threshold=1) == 1
    )
    return matches_df.select(left_key, right_key).distinct()


def _build_signatures(keys_df: DataFrame, key_col: str) -> DataFrame:
    # Gap offsets are based on the longer key of a pair: this key, or a match one character longer.
    longer_length = col("longer")
    gap_start = col("gap")
    gap_width = ceil(longer_length / _MAX_GAPS).cast("int")
    signature = xxhash64(
        longer_length,
        gap_start,
        left(key_col, gap_start),
        right(key_col, longer_length - gap_start - gap_width),
    )
    return (
        keys_df.withColumn(
            "longer", explode(array(length(key_col), length(key_col) + 1))
        )
        .withColumn("gap", explode(sequence(lit(0), longer_length - 1, gap_width)))
        .select(key_col, signature.alias("signature"))
    )
