"""String column expressions and SQL quoting helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

# The default NA values that pandas recognises in CSV files.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing(name: str, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace values of a string column with null where they exactly match one of ``markers``."""
    column = quoted(name)
    return expr(
        f"if({column} IN ({', '.join(map(literal, markers))}), NULL, {column})"
        if markers
        else column
    )


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def distinct_words(*col_names: str) -> Column:
    """Return the distinct lowercase words (runs of letters, marks and digits) in the columns, ignoring nulls."""
    words = regexp_extract_all(
        concat_ws(" ", *map(quoted, col_names)), lit(r"[\p{L}\p{M}\p{Nd}]+"), 0
    )
    return array_distinct(transform(words, lower))
