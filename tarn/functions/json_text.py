"""Parse the top-level fields of JSON messages while preserving their JSON types.

``from_json`` alone parses the number 5 and the string "5" to the same text and ignores content
after the first value. To detect both cases, every string is prefixed with a marker before parsing,
and a sentinel that no marked message can match is appended. In this module, a *value* is a
marker-prefixed string, the JSON text of any other type, or null for JSON null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    parse_json,
    regexp_replace,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tarn.functions.clock import try_parse_timestamp

_STRING_MARKER = "s"
_STRING_LITERAL_PATTERN = r'(?s)"([^"\\]*(?:\\.[^"\\]*)*+"?)'
# Parser output for a number that overflows a double. Unlike a real string, it has no marker.
_OVERFLOW_PATTERN = r'(?<!\\)"(-?)Infinity"'
_ENVELOPE_SCHEMA = "body ARRAY<MAP<STRING, STRING>>, damaged STRING"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_UTC_TIMESTAMP_PATTERN = rf"\A{_STRING_MARKER}\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def object_fields(payload: Column) -> Column:
    """Parse a JSON object into ordered (name, value) pairs; return null for any other payload."""
    marked = regexp_replace(payload, _STRING_LITERAL_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped = concat(lit('{"body":['), marked, lit(',{"end":null}]}'))
    # Bind the parsed value to a lambda variable to avoid re-parsing it on each reference.
    return transform(
        array(from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)), _unwrap
    )[0]


def _unwrap(envelope: Column) -> Column:
    message, sentinel = (get(envelope["body"], index) for index in (0, 1))
    fields = transform(
        map_entries(message),
        lambda pair: struct(
            as_string(pair["key"]).alias("name"), pair["value"].alias("value")
        ),
    )
    return when(
        envelope["damaged"].isNull() & map_contains_key(sentinel, "end"), fields
    )


def field_value(fields: Column, name: str) -> Column:
    """Look up a field's value by exact name, using the last occurrence of a duplicate key."""
    matches = F.filter(fields, lambda field: field["name"] == name)
    return try_element_at(matches, lit(-1))["value"]


def as_string(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for other values."""
    return when(
        value.startswith(_STRING_MARKER), substr(value, lit(len(_STRING_MARKER) + 1))
    )


def as_bigint(value: Column) -> Column:
    """Cast a JSON integer (no fraction or exponent) to bigint; null on overflow or other values."""
    return when(value.rlike(r"\A-?\d++\z"), value.try_cast("bigint"))


def as_timestamp(value: Column) -> Column:
    """Parse a valid YYYY-MM-DDTHH:MM:SSZ JSON string as a timestamp; return null otherwise."""
    return when(
        value.rlike(_UTC_TIMESTAMP_PATTERN),
        try_parse_timestamp(btrim(value, lit(f"{_STRING_MARKER}Z"))),
    )


def value_type(value: Column) -> Column:
    """Infer the type as string, struct, array, boolean, bigint or double; null for JSON null."""
    return (
        when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(as_bigint(value).isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )


def as_json(value: Column) -> Column:
    """Return the JSON text of a non-string value, stripping markers from nested strings."""
    normalized = regexp_replace(value, _OVERFLOW_PATTERN, "$11e999")
    return regexp_replace(
        normalized,
        _STRING_LITERAL_PATTERN.replace('"(', f'"{_STRING_MARKER}(', 1),
        '"$1',
    )


def as_type(value: Column, data_type: str) -> Column:
    """Cast a value to ``data_type``, the common type of all values in its field.

    In a string column, non-string values become JSON text. Arrays and structs become variants.
    """
    if data_type == "string":
        return coalesce(as_string(value), as_json(value))
    if data_type in ("array", "struct"):
        return parse_json(as_json(value))
    return as_json(value).cast(data_type)
