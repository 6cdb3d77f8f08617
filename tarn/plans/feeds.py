"""Ingestion of JSON feeds into typed, masked tables with inferred schemas."""

import hashlib
import re
from collections.abc import Collection, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from tarn.functions import json_text
from tarn.functions.clock import DATE_PARTITION_COLUMNS
from tarn.operators.discovery import infer_feed_schemas
from tarn.operators.feeds import BAD_JSON
from tarn.operators.masking import (
    PERSONAL_DATA_POLICY,
    DEFAULT_MASK_OPTIONS,
    MaskOptions,
    Policy,
    mask_columns,
)
from tarn.session import run_concurrently, session_settings, create_small_dataframe
from tarn.sources.catalog import Catalog
from tarn.sources.lake import Lake
from tarn.sources.run_log import RunLog
from tarn.sources.scratch import ScratchFolder
from tarn.sources.sinks import write_by_date, write_table
from tarn.sources.tables import read_raw_table

# Each column grows the query plan. Feeds that use data as field names are rejected, not truncated.
MAX_COLUMNS = 10_000
MESSAGE_COLUMNS = ("sequence_no", "arrived_at")
_ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


class FeedColumn(NamedTuple):
    """Mapping from a feed's JSON field to its target table and column."""

    feed: str
    column_name: str
    data_type: str
    table_name: str
    stored_name: str


class FeedTable(NamedTuple):
    """A feed's stored rows and their field-to-column mappings."""

    rows: DataFrame
    columns: Sequence[FeedColumn]


def to_storage_name(name: str, reserved: Collection[str] = ()) -> str:
    """Return a lowercase identifier, adding a hash to sanitized names to avoid collisions.

    JSON keys are case-sensitive (``Stars`` vs. ``stars``), but Spark and most catalogs are not.
    """
    if re.fullmatch(r"[a-z][a-z0-9_]{0,63}", name) and name not in reserved:
        return name
    sanitized = re.sub(r"[^a-z0-9]+", "_", name.lower())[:48]
    return f"x_{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def _table_name(feed: str) -> str:
    return f"{to_storage_name(feed)}_feed"


def _discover_feed_columns(
    messages: DataFrame, policy: Policy
) -> dict[str, list[FeedColumn]]:
    """Infer the columns of each feed that has at least one valid message."""
    feeds = messages.select("feed").distinct()
    schema_rows = (
        feeds.join(infer_feed_schemas(messages), "feed", "left")
        .limit(MAX_COLUMNS + 1)
        .collect()
    )
    if len(schema_rows) > MAX_COLUMNS:
        raise ValueError(f"The feeds may have at most {MAX_COLUMNS} columns in all")
    reserved = (*MESSAGE_COLUMNS, *DATE_PARTITION_COLUMNS)
    return {
        feed: [
            FeedColumn(
                feed,
                name,
                "string" if name in policy else data_type,
                _table_name(feed),
                to_storage_name(name, reserved),
            )
            for _, name, data_type in fields
            if name is not None
        ]
        for feed, fields in groupby(sorted(schema_rows), key=lambda row: row.feed)
    }


def _parse_typed_columns(
    messages: DataFrame, columns: Sequence[FeedColumn]
) -> DataFrame:
    fields = col("_fields")
    values = (
        json_text.field_value(fields, c.column_name).alias(c.stored_name)
        for c in columns
    )
    return (
        messages.withColumn("_fields", json_text.object_fields(col("payload")))
        .select(*MESSAGE_COLUMNS, *values)
        .withColumns(
            {
                c.stored_name: json_text.as_type(col(c.stored_name), c.data_type)
                for c in columns
            }
        )
    )


def feeds_to_processed(
    spark: SparkSession,
    source: str,
    lake: Lake,
    log: RunLog,
    policy: Policy = PERSONAL_DATA_POLICY,
    options: MaskOptions = DEFAULT_MASK_OPTIONS,
    database: str | None = None,
) -> dict[str, FeedTable]:
    """Overwrite and register a processed ``<feed>_feed`` table for each feed in ``source``.

    Messages are deduplicated and partitioned by arrival date. Fields that exactly match a name in
    ``policy`` are masked, and arrays and objects become variants. Payloads that are not JSON
    objects are quarantined. The ``feed_tables`` catalog table maps each field to its column.
    """
    records = read_raw_table(spark, source, "feed_records", spread=True)
    reason = when(col("payload").isNull(), "null_payload").otherwise(BAD_JSON)
    is_json_object = json_text.object_fields(col("payload")).isNotNull()
    with_feed_hash = records.withColumn("shelf", when(is_json_object, xxhash64("feed")))

    with ScratchFolder(spark, "feeds") as scratch, session_settings(
        spark, _ALLOW_DUPLICATE_KEYS_SETTINGS
    ):
        deduplicated = with_feed_hash.dropDuplicates(["sequence_no"])
        messages = write_table(deduplicated, f"{scratch.path}/messages", ["shelf"])
        rejected = (
            messages.filter(col("shelf").isNull())
            .drop("shelf")
            .withColumn("reason", reason)
        )
        log.count(
            "messages_refused",
            write_table(rejected, lake.quarantine("payloads")).count(),
        )
        columns = _discover_feed_columns(
            messages.filter(col("shelf").isNotNull()), policy
        )

        def write_feed(feed: str) -> FeedTable:
            matches_feed = (col("shelf") == xxhash64(lit(feed))) & (col("feed") == feed)
            pii_columns = (c for c in columns[feed] if c.column_name in policy)
            masks = {c.stored_name: policy[c.column_name] for c in pii_columns}
            typed = _parse_typed_columns(messages.filter(matches_feed), columns[feed])
            masked = mask_columns(typed, masks, options, log.note)
            path = lake.processed(_table_name(feed))
            arrival_date = col("arrived_at").cast("date")
            return FeedTable(write_by_date(masked, path, arrival_date), columns[feed])

        tables = dict(
            zip(
                columns,
                run_concurrently(
                    spark, (partial(write_feed, feed) for feed in columns)
                ),
            )
        )

    all_columns = (
        column for feed_columns in columns.values() for column in feed_columns
    )
    schema = ", ".join(f"{name} STRING" for name in FeedColumn._fields)
    write_table(
        create_small_dataframe(spark, all_columns, schema), lake.catalog("feed_tables")
    )
    catalog = Catalog(spark, lake, database)
    for name in map(_table_name, tables):
        catalog.register(f"processed_{name}", lake.processed(name))
    return tables
