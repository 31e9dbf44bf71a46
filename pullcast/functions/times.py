"""Timestamp expressions. All tables store UTC as TIMESTAMP_NTZ, so nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    rtrim,
    timestamp_add,
    translate,
    unix_micros,
    when,
)

SECONDS_PER_HOUR = 3600

# Accepted format: ISO-8601 with a T or space separator, up to six fractional digits and an optional zone.
_ISO_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_UTC_PATTERN = _ISO_DATETIME_PATTERN + r"Z?\z"
_OFFSET_PATTERN = _ISO_DATETIME_PATTERN + r"[+-]\d\d:\d\d\z"


def parse_utc(text: Column) -> Column:
    """Parse an ISO-8601 string to UTC. Offsets are converted, no zone means UTC, and invalid input returns null."""
    naive_ts = rtrim(text, lit("Z")).try_cast("timestamp_ntz")
    # Casting the instant directly to TIMESTAMP_NTZ would give session-local time instead of UTC.
    epoch_micros = unix_micros(text.try_cast("timestamp"))
    converted_ts = timestamp_add(
        "MICROSECOND", epoch_micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return when(text.rlike(_UTC_PATTERN), naive_ts).when(
        text.rlike(_OFFSET_PATTERN), converted_ts
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a UTC timestamp as ISO-8601 with a Z suffix, including fractional seconds only if nonzero."""
    return concat(translate(timestamp.cast("string"), " ", "T"), lit("Z"))


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the signed, fractional number of hours from ``start_col`` to ``end_col``."""
    # Avoid timestamp_diff, which converts through the session time zone and is affected by its DST gaps.
    seconds = (col(end_col) - col(start_col)).cast("decimal(18, 6)")
    return seconds.cast("double") / SECONDS_PER_HOUR


def hours_to_close() -> Column:
    """Return a pull request's time to close (TTC) in hours, negative if ``closed_at`` precedes ``created_at``."""
    return hours_between("created_at", "closed_at")
