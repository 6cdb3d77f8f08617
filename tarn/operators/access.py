"""Privacy reports built from the object access audit log.

Events are delivered at least once, and duplicates are identical. Both reports aggregate events
per object before joining the object listing, so a frequently read object doesn't skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from tarn.functions.object_keys import is_raw, layer_of

UNKNOWN = "unknown"


def _succeeded(operation: str) -> Column:
    return (col("operation") == operation) & col("error_code").isNull()


def _was_denied() -> Column:
    return col("error_code") == "AccessDenied"


def _deduplicate_events(events: DataFrame, *extra_cols: str) -> DataFrame:
    principal_name = coalesce("principal.name", lit(UNKNOWN)).alias("principal_name")
    return events.select(
        "event_id",
        "event_time",
        principal_name,
        "operation",
        "object_id",
        "error_code",
        *extra_cols
    ).distinct()


def summarize_daily_access(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Count events, reads, writes, deletes, denials and bytes read per day, principal and layer."""
    is_read = _succeeded("GetObject")
    measures = {
        "n_events": count("*"),
        "n_reads": count_if(is_read),
        "n_writes": count_if(_succeeded("PutObject")),
        "n_deletes": count_if(_succeeded("DeleteObject")),
        "n_denied": count_if(_was_denied()),
        "bytes_read": F.sum(zeroifnull(when(is_read, col("bytes_moved")))),
    }
    day = col("event_time").cast("date").alias("access_day")
    layers = objects.select("object_id", layer_of(col("object_key")).alias("layer"))
    return (
        _deduplicate_events(events, "bytes_moved")
        .groupBy("object_id", day, "principal_name")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(layers, "object_id", "left")
        .fillna({"layer": UNKNOWN})
        .groupBy("access_day", "principal_name", "layer")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def summarize_raw_object_access(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Return read, reader and denial counts and the latest read for each raw-layer object."""
    is_read = _succeeded("GetObject")
    read_event = when(is_read, struct("event_time", "event_id", "principal_name"))
    access_stats = (
        _deduplicate_events(events.filter(is_read | _was_denied()))
        .groupBy("object_id", "principal_name")
        .agg(
            count_if(is_read).alias("n_reads"),
            F.max(read_event).alias("last_read"),
            count_if(_was_denied()).alias("n_denied"),
        )
        .groupBy("object_id")
        .agg(
            F.sum("n_reads").alias("n_reads"),
            count("last_read").alias("n_readers"),
            F.max("last_read").alias("last_read"),
            F.sum("n_denied").alias("n_denied"),
        )
    )
    return (
        objects.filter(is_raw(col("object_key")))
        .join(access_stats, "object_id", "left")
        .select(
            "object_id",
            zeroifnull("n_reads").alias("n_reads"),
            zeroifnull("n_readers").alias("n_readers"),
            col("last_read.event_time").alias("last_read_at"),
            col("last_read.principal_name").alias("last_reader"),
            zeroifnull("n_denied").alias("n_denied"),
        )
    )
