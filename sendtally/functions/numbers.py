"""Parsers for loosely typed metrics, plus sums and ratios with consistent null and zero handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, try_divide, when


def parse_counter(text: Column) -> Column:
    """Parse a JSON number, quoted or not, truncating toward zero; null if invalid or on overflow."""
    return text.try_cast("decimal(38,18)").try_cast("long")


def parse_amount(text: Column) -> Column:
    """Parse a JSON number, quoted or not, as a double. Literals such as ``NaN`` yield null."""
    is_numeric = text.rlike(r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z")
    return when(is_numeric, text.try_cast("double"))


def zero_to_null(value: Column) -> Column:
    """Replace 0 with null, since the sparse fact table stores null when there is no activity."""
    return nullif(value, lit(0))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def rate(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null unless the denominator is positive."""
    return when(denominator > 0, try_divide(numerator, denominator))
