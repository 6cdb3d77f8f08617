"""Parse JSON messages from streaming feeds into typed rows and compute delivery metrics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, when

from tarn.functions import json_text

OK = "ok"
BAD_JSON = "bad_json"
BAD_FIELDS = "bad_fields"


@dataclass(frozen=True)
class FeedField:
    """A top-level schema field. ``read`` returns null for a value of the wrong JSON type."""

    name: str
    read: Callable[[Column], Column]
    required: bool = False


REVIEW_MESSAGE_SCHEMA = (
    FeedField("review_id", json_text.as_bigint, required=True),
    FeedField("review", json_text.as_string, required=True),
    FeedField("sentiment", json_text.as_string),
    FeedField("posted_at", json_text.as_timestamp),
)


def parse_messages(
    messages: DataFrame, schema: Sequence[FeedField] = REVIEW_MESSAGE_SCHEMA
) -> DataFrame:
    """Validate each ``payload``, adding a ``verdict`` and, if it is valid, the parsed fields.

    The verdict is bad_json if the payload is not a JSON object, and bad_fields if a required field
    is missing or has the wrong type. Fields not in ``schema`` are ignored.
    """
    fields = col("_fields")
    raw_values = {
        field.name: json_text.field_value(fields, field.name) for field in schema
    }
    typed_values = {field.name: field.read(col(field.name)) for field in schema}
    missing_required = (col(field.name).isNull() for field in schema if field.required)
    status = (
        when(fields.isNull(), BAD_JSON)
        .when(reduce(or_, missing_required, lit(False)), BAD_FIELDS)
        .otherwise(OK)
    )
    return (
        messages.withColumn("_fields", json_text.object_fields(col("payload")))
        .withColumns(raw_values)
        .withColumns(typed_values)
        .withColumn("verdict", status)
        .select(
            *messages.columns,
            "verdict",
            *(
                when(col("verdict") == OK, col(name)).alias(name)
                for name in typed_values
            ),
        )
    )


def count_daily_deliveries(records: DataFrame) -> DataFrame:
    """Count messages, redeliveries and malformed JSON messages by feed and first arrival date."""
    is_bad_json = json_text.object_fields(col("payload")).isNull()
    messages = records.groupBy("feed", "sequence_no").agg(
        F.min("arrived_at").cast("date").alias("arrived_on"),
        count("*").alias("n_deliveries"),
        bool_and(is_bad_json).alias("is_bad"),
    )
    return messages.groupBy("feed", "arrived_on").agg(
        count("*").alias("n_messages"),
        F.sum(col("n_deliveries") - 1).alias("n_redeliveries"),
        count_if("is_bad").alias("n_bad_json"),
    )
