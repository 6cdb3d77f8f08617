"""Helpers for column and table identifiers that come from data or configuration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return col(quote_identifier(name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it matches no column in ``df``, ignoring case."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
