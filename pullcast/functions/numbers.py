"""Numeric column expressions that handle NaN, infinity and division by zero."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, split, try_divide, when

from pullcast.functions.text import quoted


def is_finite(col_name: str) -> Column:
    """Return false for +/-infinity and NaN (which Spark orders above every number), and null for null input."""
    return expr(f"abs({quoted(col_name)}) < double('inf')")


def finite_or_null(col_name: str) -> Column:
    """Cast a column to double, replacing NaN and +/-infinity with null."""
    return when(is_finite(col_name), expr(f"double({quoted(col_name)})"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def double_array(values: Sequence[float]) -> Column:
    """Build an array literal from non-empty ``values``, sent as one string to avoid a JVM call per value."""
    return split(lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )
