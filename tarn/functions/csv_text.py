"""Validate and split CSV text in which quotes are escaped by doubling.

Spark's CSV reader silently repairs malformed quoting and does not track line numbers, so it cannot
report which line to quarantine or why. These patterns avoid backtracking: matching runs in linear
time and stack usage does not grow with field length.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    translate,
    when,
)

_QUOTED_FIELD_PATTERN = r'"(?>[^"]*)(?:""[^"]*)*+"'
_FIELD_PATTERN = rf'{_QUOTED_FIELD_PATTERN}|(?!")(?>[^,]*)'
_STRICT_FIELD_PATTERN = rf'{_QUOTED_FIELD_PATTERN}|(?>[^,"]*)'


def is_well_formed(
    text: Column, width: int | None = None, strict: bool = False
) -> Column:
    """Check whether ``text`` is a valid CSV record, with exactly ``width`` fields if specified.

    A quote inside an unquoted field is treated as a literal, or rejected if ``strict`` is set.
    """
    field_pattern = _STRICT_FIELD_PATTERN if strict else _FIELD_PATTERN
    quantifier = "*" if width is None else f"{{{width - 1}}}"
    return text.rlike(rf"\A(?:{field_pattern})(?:,(?:{field_pattern})){quantifier}+\z")


def count_fields(text: Column) -> Column:
    """Count a line's fields, even if malformed. An unclosed quote runs to the end of the line."""
    unquoted = regexp_replace(text, rf"(?<![^,]){_QUOTED_FIELD_PATTERN}?", "")
    return regexp_count(unquoted, lit(",")) + 1


def split_fields(text: Column) -> Column:
    """Split a well-formed record into unquoted fields, preserving whitespace."""
    fields = regexp_extract_all(
        concat(text, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def has_odd_quotes(text: Column) -> Column:
    """Check whether a line has an odd number of quotes, i.e. opens or closes a quoted field."""
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def strip_bom(line: Column) -> Column:
    """Remove the leading byte-order mark (BOM), if any, from a file's first line."""
    return regexp_replace(line, r"\A\uFEFF", "")


def is_header(line: Column, columns: Sequence[str]) -> Column:
    """Check whether a line is the header for exactly ``columns``, ignoring ASCII case and a BOM."""
    header = ",".join(columns)
    within_max_length = octet_length(line) <= len(f"\ufeff{header}".encode())
    return within_max_length & line.rlike(rf"(?i)\A\uFEFF?{re.escape(header)}\z")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
