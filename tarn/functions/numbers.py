"""Ratios and percentages that handle division by zero."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    regexp_replace,
    substring,
    try_divide,
    when,
)

RESULT_TEXT_LENGTH = 5


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 if the denominator is 0."""
    return coalesce(ratio_or_null(numerator, denominator), lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, unrounded, or null if the denominator is 0."""
    return ratio_or_null(numerator * 100, denominator)


def result_text(value: Column) -> Column:
    """Format a report score as a plain decimal, truncated without rounding: '75.0' or '66.66'."""
    formatted = regexp_replace(format_string("%.15f", value), r"(\.\d+?)0*\z", "$1")
    return when(value.isNotNull(), substring(formatted, 1, RESULT_TEXT_LENGTH))


def is_finite(value: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))
