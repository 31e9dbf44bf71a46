"""Shared DuckDB SQL fragments and expression builders."""

from collections.abc import Callable, Iterable

from pullcast.functions.text import NULL_MARKERS

# The isfinite check is needed because DuckDB may prune a range predicate using Parquet statistics, which exclude NaN.
HAS_PROBABILITY = "isfinite(probability) AND probability BETWEEN 0 AND 1"

_TIMESTAMP_PATTERN = (
    r"(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
)
_TIMEZONE_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?"


def select_list(names: Iterable[str], build_expr: Callable[[str], str]) -> str:
    """Build a select list with one expression per name, each aliased to that name."""
    return ", ".join(f"{build_expr(name)} AS {name}" for name in names)


def hours_between(start: str, end: str) -> str:
    return f"date_diff('microsecond', {start}, {end}) / 3.6e9"


def finite(value: str) -> str:
    return f"if(isfinite({value}::DOUBLE), {value}::DOUBLE, NULL)"


def null_if_missing(text: str) -> str:
    """Build an expression that converts common missing-value markers to null."""
    return f"if({text} IN {NULL_MARKERS}, NULL, {text})"


def utc(text: str) -> str:
    """Build an expression that parses ISO-8601 text as a UTC timestamp, or null if it is invalid."""
    local_timestamp = (
        f"try_cast(regexp_extract({text}, '{_TIMESTAMP_PATTERN}', 1) AS TIMESTAMP)"
    )
    offset = f"regexp_extract({text}, '[+-]\\d\\d:\\d\\d$')"
    offset_minutes = f"try_cast({offset}[1:3] AS INT) * 60 + try_cast({offset}[1] || {offset}[5:6] AS INT)"
    is_valid = f"regexp_full_match({text}, '{_TIMESTAMP_PATTERN}{_TIMEZONE_PATTERN}') AND NOT starts_with({text}, '0000')"
    return f"if({is_valid}, {local_timestamp} - to_minutes(coalesce({offset_minutes}, 0)), NULL)"
