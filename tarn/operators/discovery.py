"""Crawler operations: schema inference for CSV files and JSON feeds, and partition discovery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tarn.functions import csv_text, json_text, object_keys
from tarn.functions.lines import first_line_value
from tarn.operators.lookup import join_lookup
from tarn.operators.storage import summarize_versions_by_key
from tarn.sources.scratch import stage

_INTEGER = r"\A-?\d{1,18}\z"
_DECIMAL = r"\A-?\d++(?:\.\d++)?\z"


def infer_csv_schemas(lines: DataFrame) -> DataFrame:
    """Infer each CSV file's schema from its header and all lines with a matching field count.

    Files with an empty or malformed header produce no rows.
    """
    text = col("line_text")
    header = col("header")
    value = col("value")
    headers = stage(
        lines.groupBy("file_id")
        .agg(
            count("*").alias("file_lines"),
            F.min("line_no").alias("header_no"),
            csv_text.strip_bom(first_line_value(text)).alias("header"),
        )
        .filter((header != "") & csv_text.is_well_formed(header))
        .withColumn("header", csv_text.split_fields(header)),
        "csv-headers",
    )
    field_counts = headers.withColumn("width", size(header)).drop("header")
    column_stats = (
        join_lookup(lines, field_counts, "file_id", weight="file_lines")
        .filter((col("line_no") > col("header_no")) & csv_text.is_well_formed(text))
        .withColumn("fields", csv_text.split_fields(text))
        .select(
            "file_id",
            posexplode(when(size("fields") == col("width"), col("fields"))).alias(
                "place", "value"
            ),
        )
        .filter(value != "")
        .groupBy("file_id", "place")
        .agg(
            count("*").alias("n_values"),
            bool_and(value.rlike(_INTEGER)).alias("all_integers"),
            bool_and(value.rlike(_DECIMAL)).alias("all_decimals"),
        )
    )
    data_type = (
        when(col("all_integers"), "bigint")
        .when(col("all_decimals"), "double")
        .otherwise("string")
    )
    return (
        headers.select("file_id", posexplode(header).alias("place", "name"))
        .join(column_stats, ["file_id", "place"], "left")
        .select(
            "file_id",
            (col("place") + 1).alias("ordinal"),
            csv_text.lower_ascii(col("name")).alias("column_name"),
            data_type.alias("data_type"),
            zeroifnull("n_values").alias("n_values"),
        )
    )


def infer_feed_schemas(records: DataFrame) -> DataFrame:
    """Infer each feed's top-level fields as (feed, column_name, data_type) from all valid payloads.

    Integers mixed with other numbers widen to double; other mixed types and all-null fields fall
    back to string. For duplicate keys in a payload, the last value is used. Payloads are first
    deduplicated map-side by schema (field names and types).
    """

    def to_typed_field(field: Column, index: Column) -> Column:
        value_type = json_text.value_type(field["value"]).alias("value_type")
        return struct(
            field["name"].alias("column_name"), index.alias("place"), value_type
        )

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~field["column_name"].eqNullSafe(get("shape", index + 1)["column_name"])

    schema = sort_array(
        transform(json_text.object_fields(col("payload")), to_typed_field)
    )
    types = col("types")
    data_type = (
        when(size(types) == 1, get(types, 0))
        .when(types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        records.select("feed", schema.alias("shape"))
        .distinct()
        .select("feed", inline(F.filter("shape", is_last_occurrence)))
        .groupBy("feed", "column_name")
        .agg(sort_array(collect_set("value_type")).alias("types"))
        .select("feed", "column_name", data_type.alias("data_type"))
    )


def diff_schemas(
    existing: DataFrame, discovered: DataFrame, source_col: str = "feed"
) -> DataFrame:
    """Diff two (source_col, column_name, data_type) tables. Missing columns keep their old type."""
    old, new = col("old_type"), col("found_type")
    change = (
        when(old.isNull(), "added")
        .when(new.isNull(), "missing")
        .when(old != new, "changed")
        .otherwise("unchanged")
    )
    join_keys = [source_col, "column_name"]
    return (
        existing.withColumnRenamed("data_type", "old_type")
        .join(
            discovered.withColumnRenamed("data_type", "found_type"), join_keys, "full"
        )
        .select(
            *join_keys,
            old,
            coalesce(new, old).alias("new_type"),
            change.alias("change_kind")
        )
    )


def discover_date_partitions(objects: DataFrame) -> DataFrame:
    """Find date partitions in a storage listing, with file counts and sizes of current versions."""
    key = col("object_key")
    return (
        summarize_versions_by_key(objects.filter(object_keys.is_partition_file(key)))
        .groupBy(
            "bucket_name",
            object_keys.layer_of(key).alias("layer"),
            object_keys.dataset_of(key).alias("dataset"),
            object_keys.partition_date_of(key).alias("partition_date"),
        )
        .agg(
            count("*").alias("n_files"),
            F.sum(zeroifnull("current.size_bytes")).alias("total_bytes"),
            F.max("current.created_at").alias("last_created_at"),
        )
        .filter(col("partition_date").isNotNull())
    )
