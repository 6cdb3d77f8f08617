"""Crawlers that keep the lake's catalog tables in sync with the data in its layers."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    lit,
    map_from_arrays,
    zeroifnull,
)
from pyspark.sql.types import StructField

from tarn.functions.names import column
from tarn.operators import discovery
from tarn.session import create_small_dataframe
from tarn.sources import files
from tarn.sources.catalog import Catalog
from tarn.sources.drift import Layout, common_type
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.lake import Lake
from tarn.sources.run_log import RunLog
from tarn.sources.schemas import RAW_SCHEMAS
from tarn.sources.scratch import stage
from tarn.sources.sinks import write_table

_COLUMN_KEY = ["table_name", "column_name"]
_COLUMNS_SCHEMA = "table_name STRING, column_name STRING, data_type STRING"
_NON_NULL_COUNTS_SCHEMA = "table_name STRING, column_name STRING, n_filled BIGINT"


def crawl_feeds(
    records: DataFrame, lake: Lake, log: RunLog, known: DataFrame | None = None
) -> DataFrame:
    """Merge the inferred feed schemas into the catalog and return the schema diff.

    New fields and type changes are applied. Fields no longer present in any payload are logged
    and kept in the catalog. ``known`` seeds the catalog if the lake does not have one yet.
    """
    spark = records.sparkSession
    catalog = KeyedTable(spark, lake.catalog("feed_columns"))
    if catalog.n_loads():
        known = catalog.read()
    elif known is None:
        known = create_small_dataframe(spark, [], RAW_SCHEMAS["catalog_columns"])

    changes = write_table(
        discovery.diff_schemas(known, discovery.infer_feed_schemas(records)),
        lake.catalog("feed_changes"),
    )
    keys = ["feed", "column_name"]
    columns = changes.select(*keys, col("new_type").alias("data_type"))
    catalog.replace(catalog.n_loads() + 1, columns, keys)
    missing = changes.filter(col("change_kind") == "missing")
    message = format_string(
        "Column %s of feed %s is missing and was kept", "column_name", "feed"
    )
    log.append_notes(missing.select(message.alias("message")))
    return changes


def crawl_csv_files(lines: DataFrame, lake: Lake) -> DataFrame:
    """Infer the schema of each CSV file and write the results to a catalog table."""
    return write_table(discovery.infer_csv_schemas(lines), lake.catalog("csv_columns"))


def crawl_partitions(objects: DataFrame, lake: Lake) -> DataFrame:
    """Write the datasets and date partitions found in a storage listing to a catalog table."""
    return write_table(
        discovery.discover_date_partitions(objects), lake.catalog("partitions")
    )


def crawl_table(
    layout: Layout,
    catalog: Catalog,
    name: str,
    log: RunLog,
    known: Iterable[StructField] = (),
) -> DataFrame:
    """Register files as one table, logging type conflicts and widening them to a common type."""
    for column_name, types in layout.stored_types().items():
        if len(types) > 1:
            stored = " and ".join(data_type.simpleString() for data_type in types)
            common = common_type(types).simpleString()
            log.note(
                f"Column {column_name} of {name} is stored as {stored}, and read as {common}"
            )
    return catalog.register_layout(name, layout, known)


class LayerCrawlResult(NamedTuple):
    """The column-level schema diff and registered tables from a layer crawl."""

    changes: DataFrame
    tables: Mapping[str, DataFrame]

    def with_fill_counts(self) -> DataFrame:
        """Return the schema diff with non-null counts as ``n_filled``. Scans every table."""
        non_null_counts = create_small_dataframe(
            self.changes.sparkSession, [], _NON_NULL_COUNTS_SCHEMA
        )
        for table, df in self.tables.items():
            counts = array(*(count(column(name)) for name in df.columns))
            by_name = explode(map_from_arrays(lit(df.columns), "counts"))
            non_null_counts = non_null_counts.union(
                df.agg(counts.alias("counts")).select(lit(table), by_name)
            )
        joined = self.changes.join(
            stage(non_null_counts, "fill-counts"), _COLUMN_KEY, "left"
        )
        return joined.select(
            *self.changes.columns, zeroifnull("n_filled").alias("n_filled")
        )


def crawl_layer(
    spark: SparkSession, catalog: Catalog, layer: str, log: RunLog
) -> LayerCrawlResult:
    """Discover and register the Parquet tables in a layer and update its stored catalog.

    New columns and type changes are applied. Columns no longer present in any file are logged, kept
    in the catalog and read as null. Only Parquet footers are read; data files are not modified.
    """
    columns_table = catalog.crawled_columns(layer)
    discovered, tables = [], {}
    for table, path in catalog.tables(layer).items():
        if files.contains_parquet(spark, path):
            layout = Layout.discover(spark, path)
            discovered += [
                (table, field.name, field.dataType.simpleString())
                for field in layout.schema()
            ]
            known_fields = catalog.known_columns(layer, table)
            tables[table] = crawl_table(
                layout, catalog, f"{layer}_{table}", log, known_fields
            )

    known = (
        columns_table.read()
        if columns_table.n_loads()
        else create_small_dataframe(spark, [], _COLUMNS_SCHEMA)
    )
    schema_diff = discovery.diff_schemas(
        known, create_small_dataframe(spark, discovered, _COLUMNS_SCHEMA), "table_name"
    )
    crawl_no = columns_table.n_loads() + 1
    changes = write_table(schema_diff, f"{catalog.changes(layer)}/crawl_no={crawl_no}")
    columns = changes.select(*_COLUMN_KEY, col("new_type").alias("data_type"))
    columns_table.replace(crawl_no, columns, _COLUMN_KEY)
    message = format_string(
        f"Column %s of {layer}_%s is %s: %s",
        "column_name",
        "table_name",
        "change_kind",
        "new_type",
    )
    changed_columns = changes.filter(col("change_kind") != "unchanged")
    log.append_notes(changed_columns.select(message.alias("message")))
    metadata_cols = lit(crawl_no).alias("crawl_no"), lit(layer).alias("layer")
    return LayerCrawlResult(changes.select(*metadata_cols, "*"), tables)
