"""Field types for feed records, with their validation, parsing and size limits.

Spark's casts accept more than the feeds allow (``yes`` as a boolean, ``2024`` as a date), so
each type defines its own syntax and casts only valid input.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, lower, octet_length, rtrim, when

from stockweave.functions.conditions import case_when
from stockweave.functions.text import (
    cast_stripped,
    is_blank,
    is_missing,
    whitespace_padded_pattern,
)
from stockweave.functions.times import is_iso_time, extract_iso_date

# External id columns are sized to hold a UUID.
MAX_ID_LENGTH = 36

# Error codes for rejected records.
MISSING_VALUE = "missing_value"
INVALID_BOOLEAN = "invalid_boolean"
INVALID_DECIMAL = "invalid_decimal"
INVALID_DATE = "invalid_date"

_NUMBER_PATTERN = whitespace_padded_pattern(
    r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?"
)
# Zero with any exponent, or an exponent so low that the cast would hang or fail.
_ZERO_OR_UNDERFLOW_PATTERN = r"^[^1-9eE]++[eE]|[eE]-0*+\d{6}"
# An exponent so high that the cast would hang or throw.
_OVERFLOW_PATTERN = r"[eE]\+?+0*+\d{6}"


@dataclass(frozen=True)
class Field(ABC):
    """Base class for a named record field."""

    name: str

    @abstractmethod
    def faults(self, raw: Column) -> dict[str, Column]:
        """Map each error code to its failure condition, in order of precedence."""

    @abstractmethod
    def value(self, raw: Column) -> Column:
        """Parse valid text into a typed value."""

    def misfit(self, value: Column) -> Column:
        """Return the reason a valid parsed value can't be stored, or null if it can."""
        return lit(None).cast("string")

    def error(self, raw: Column) -> Column:
        """Return the first matching error code, or null if the text is valid."""
        return case_when(self.faults(raw).items())


@dataclass(frozen=True)
class ExternalId(Field):
    """A required id, stored unchanged. ``key`` names the column that holds its normalized form."""

    key: str

    def faults(self, raw: Column) -> dict[str, Column]:
        return {MISSING_VALUE: is_missing(raw)}

    def value(self, raw: Column) -> Column:
        return raw

    def misfit(self, value: Column) -> Column:
        may_exceed_limit = octet_length(value) > MAX_ID_LENGTH
        return when(
            may_exceed_limit & (length(rtrim(value)) > MAX_ID_LENGTH), "too_long"
        )


@dataclass(frozen=True)
class Boolean(Field):
    """A required, case-insensitive ``true`` or ``false``, stored as 1 or 0.

    Nearly all values are already clean, so an equality check short-circuits the regex.
    """

    def faults(self, raw: Column) -> dict[str, Column]:
        is_valid = raw.isin("false", "true") | raw.rlike(
            whitespace_padded_pattern("(?i:true|false)")
        )
        return {MISSING_VALUE: is_missing(raw), INVALID_BOOLEAN: ~is_valid}

    def value(self, raw: Column) -> Column:
        return ((raw != "false") & lower(raw).contains("true")).cast("tinyint")


@dataclass(frozen=True)
class Number(Field):
    """An exact decimal, rounded half away from zero; its value is null if it overflows."""

    decimal_type: str
    missing_is_zero: bool = False

    def faults(self, raw: Column) -> dict[str, Column]:
        if self.missing_is_zero:
            return {INVALID_DECIMAL: (raw != "") & ~raw.rlike(_NUMBER_PATTERN)}
        return {
            MISSING_VALUE: raw.isNull(),
            INVALID_DECIMAL: ~raw.rlike(_NUMBER_PATTERN),
        }

    def value(self, raw: Column) -> Column:
        has_exponent = raw.contains("e") | raw.contains("E")
        is_zero = has_exponent & raw.rlike(_ZERO_OR_UNDERFLOW_PATTERN)
        if self.missing_is_zero:
            is_zero = is_missing(raw) | is_zero
        number = when(
            ~(has_exponent & raw.rlike(_OVERFLOW_PATTERN)),
            cast_stripped(raw, self.decimal_type),
        )
        return when(is_zero, lit(0).cast(self.decimal_type)).otherwise(number)

    def misfit(self, value: Column) -> Column:
        return when(value.isNull(), "overflow")


@dataclass(frozen=True)
class OptionalDate(Field):
    """The date part of an ISO timestamp, ignoring its offset; missing or blank text is null."""

    def faults(self, raw: Column) -> dict[str, Column]:
        return {INVALID_DATE: ~is_iso_time(raw) & ~is_blank(raw)}

    def value(self, raw: Column) -> Column:
        return extract_iso_date(raw)
