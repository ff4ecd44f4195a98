"""ISO 8601 parsing and formatting, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    replace,
    substring,
    translate,
    unix_micros,
    when,
)

from stockweave.functions.text import cast_stripped, whitespace_padded_pattern

# The time zone of naive timestamps in feeds, tables and reports.
LOCAL_ZONE = timezone(timedelta(hours=3))
MICROS_PER_SECOND = 1_000_000

_LOCAL_OFFSET = LOCAL_ZONE.tzname(None).removeprefix("UTC")
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
# Fast path: nearly all values use these formats, and checking them first is several times cheaper.
_COMMON_DATETIME_PREFIX = rf"^2\d\d\d-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d"
_COMMON_NAIVE_TIME_PATTERN = rf"{_COMMON_DATETIME_PREFIX}\z"
_COMMON_OFFSET_TIME_PATTERN = rf"{_COMMON_DATETIME_PREFIX}[+-]{_HOUR_MINUTE_PATTERN}\z"
# Group 1 captures the naive timestamp and group 2 its UTC offset.
_ISO_TIME_PATTERN = whitespace_padded_pattern(
    rf"((?!0000)\d{{4}}-\d\d-\d\d(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d++)?)?|(?![Z+-])))(Z|[+-]{_HOUR_MINUTE_PATTERN})?"
)


def extract_iso_date(text: Column) -> Column:
    """Extract the date from an ISO timestamp, ignoring its time and offset."""
    return cast_stripped(text, "date")


def is_iso_time(text: Column) -> Column:
    """Check whether trimmed text is a valid ISO date with an optional time and offset.

    The format is checked first because Spark's cast also accepts ``2024`` or ``2024-1-5``.
    """
    return (
        text.rlike(_COMMON_NAIVE_TIME_PATTERN) | text.rlike(_ISO_TIME_PATTERN)
    ) & extract_iso_date(text).isNotNull()


def instant_micros(text: Column | str) -> Column:
    """Parse an ISO timestamp into epoch microseconds, or null if it is invalid."""
    text = col(text) if isinstance(text, str) else text
    fast_path = when(
        text.rlike(_COMMON_OFFSET_TIME_PATTERN),
        unix_micros(text.try_cast("timestamp_ltz")),
    )
    naive_timestamp = regexp_extract(text, _ISO_TIME_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    zone = replace(regexp_extract(text, _ISO_TIME_PATTERN, 2), lit("Z"), lit("+00:00"))
    offset = substring(concat(zone, lit(_LOCAL_OFFSET)), 1, 6)
    since_epoch = naive_timestamp - lit("1970-01-01").cast("timestamp_ntz")
    since_epoch -= offset.try_cast("interval hour to minute")
    return coalesce(
        fast_path, call_function("div", since_epoch, expr("INTERVAL 1 MICROSECOND"))
    )


def micros_to_local_timestamp(micros: Column) -> Column:
    """Convert epoch microseconds to a local ``timestamp_ntz``."""
    return local_timestamp(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * micros


def micros_to_local_date(micros: Column) -> Column:
    """Convert epoch microseconds to a local date."""
    return micros_to_local_timestamp(micros).cast("date")


def micros_to_seconds(micros: Column) -> Column:
    """Convert a non-negative duration in microseconds to whole seconds using integer division."""
    return call_function("div", micros, lit(MICROS_PER_SECOND))


def as_local(dt: datetime) -> datetime:
    """Convert a datetime to the local time zone; naive values are assumed to be local."""
    return dt.astimezone(LOCAL_ZONE) if dt.tzinfo else dt.replace(tzinfo=LOCAL_ZONE)


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds, consistent with :func:`instant_micros`."""
    return (as_local(dt) - _EPOCH) // timedelta(microseconds=1)


def local_timestamp(dt: datetime) -> Column:
    """Convert a datetime to a local ``timestamp_ntz`` literal."""
    return lit(as_local(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def format_report_time(timestamp: Column) -> Column:
    """A local ``timestamp_ntz`` as reports write it: ``2025-01-31T09:05:00+03:00``."""
    return concat(
        translate(_format_to_seconds(timestamp), " ", "T"), lit(_LOCAL_OFFSET)
    )


def format_file_timestamp(timestamp: Column) -> Column:
    """Format a local ``timestamp_ntz`` for file names: ``20250131_090500``."""
    return translate(_format_to_seconds(timestamp), " -:", "_")


def _format_to_seconds(timestamp: Column) -> Column:
    # Avoid date_format: it uses the session time zone and shifts timestamps that fall in a DST gap.
    return substring(timestamp.cast("string"), 1, 19)
