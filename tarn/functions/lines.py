"""Aggregate functions for text lines ordered by ``line_no``."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, collect_list, min_by, sort_array, struct


def first_line_value(value: Column) -> Column:
    """Return ``value`` from the row with the lowest ``line_no`` in the group."""
    return min_by(value, "line_no")


def concat_lines(text: Column) -> Column:
    """Join the lines of a record or log entry with newlines, in ``line_no`` order."""
    sorted_lines = sort_array(collect_list(struct("line_no", text.alias("text"))))
    return array_join(sorted_lines["text"], "\n")
