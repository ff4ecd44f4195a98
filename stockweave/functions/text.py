"""Helpers for trimming feed text and normalizing external ids."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, rtrim

# Every code point with the Unicode White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)


def whitespace_padded_pattern(pattern: str) -> str:
    """Build a regex that fully matches ``pattern``, allowing leading and trailing whitespace.

    Matching this is much cheaper than :func:`strip` followed by a match.
    """
    return rf"^\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"


def cast_stripped(text: Column, data_type: str) -> Column:
    """Cast text, trimming it only if the direct cast fails. Return null if both attempts fail."""
    return coalesce(text.try_cast(data_type), strip(text).try_cast(data_type))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def is_missing(text: Column) -> Column:
    """Check whether text is null or empty. Whitespace-only text is not considered missing."""
    return text.isNull() | (text == "")


def is_blank(text: Column) -> Column:
    """Check whether text is empty or contains only whitespace."""
    starts_with_visible_ascii = (text >= "!") & (text < "~")
    return ~starts_with_visible_ascii & text.rlike(whitespace_padded_pattern(""))


def fold_id(external_id: Column | str) -> Column:
    """Normalize an external id into a join key by lowercasing it and removing trailing spaces.

    Uses a plain expression rather than a collation so that Spark can use hash joins and aggregates.
    """
    return lower(rtrim(external_id))
