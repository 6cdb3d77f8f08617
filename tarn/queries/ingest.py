"""Ingestion and crawler queries for the raw layer."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from tarn.operators.csv_records import CsvMode, build_file_validation_report
from tarn.operators.feeds import count_daily_deliveries
from tarn.plans import crawls
from tarn.plans.feeds import FeedColumn, FeedTable, feeds_to_processed
from tarn.plans.ingest import land_csv_lines
from tarn.queries.inputs import temporary_run
from tarn.session import create_small_dataframe
from tarn.sources.lake import Lake
from tarn.sources.tables import read_table, resolve_table_path

_FEED_CELL_SCHEMA = """
    sequence_no BIGINT, column_name STRING, feed STRING, data_type STRING,
    value_text STRING, value_number DOUBLE
"""


def _ingest_csv_records(spark: SparkSession, data_dir: str, mode: CsvMode) -> DataFrame:
    with temporary_run(spark, "ingest") as (lake, log):
        return land_csv_lines(
            read_table(spark, data_dir, "review_lines"),
            lake.processed("csv_reviews"),
            lake.quarantine("csv_lines"),
            log,
            mode,
        )


def csv_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review CSV files as one record per line and return the valid records."""
    return _ingest_csv_records(spark, data_dir, CsvMode.SINGLE_LINE).drop("n_lines")


def csv_multiline_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review CSV files, allowing multiline reviews, and return the valid records."""
    return _ingest_csv_records(spark, data_dir, CsvMode.MULTI_LINE)


def csv_tolerant_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records as parsed by Spark's CSV reader, flagging those it silently repairs."""
    return _ingest_csv_records(spark, data_dir, CsvMode.TOLERANT).drop("n_lines")


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each review CSV file's header and count its valid lines."""
    return build_file_validation_report(read_table(spark, data_dir, "review_lines"))


def csv_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column names and types to expose schema drift."""
    return crawls.crawl_csv_files(
        read_table(spark, data_dir, "review_lines"), Lake.temporary(spark)
    )


def catalog_crawl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the JSON feeds and report added, changed and missing columns against the catalog."""
    with temporary_run(spark, "crawl") as (lake, log):
        return crawls.crawl_feeds(
            read_table(spark, data_dir, "feed_records", spread=True),
            lake,
            log,
            known=read_table(spark, data_dir, "catalog_columns"),
        )


def catalog_partition_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover each layer's datasets and date partitions from the storage inventory."""
    return crawls.crawl_partitions(
        read_table(spark, data_dir, "lake_objects"), Lake.temporary(spark)
    )


def _unpivot_feed_table(table: FeedTable) -> DataFrame:
    def build_cell_struct(column: FeedColumn) -> Column:
        value = col(column.stored_name)
        data_type = column.data_type
        text_value = (
            value if data_type in ("string", "bigint", "boolean") else lit(None)
        )
        cell_struct = struct(
            lit(column.column_name).alias("column_name"),
            lit(column.feed).alias("feed"),
            lit(data_type).alias("data_type"),
            text_value.cast("string").alias("value_text"),
            (value if data_type == "double" else lit(None))
            .cast("double")
            .alias("value_number"),
        )
        return when(value.isNotNull(), cell_struct)

    cells = array_compact(array(*map(build_cell_struct, table.columns)))
    return table.rows.select("sequence_no", inline(cells))


def feeds_to_processed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON feeds into typed, masked tables and return non-null values in long format."""
    with temporary_run(spark, "feeds") as (lake, log):
        tables = feeds_to_processed(
            spark, resolve_table_path(spark, data_dir, "feed_records"), lake, log
        )
    unpivoted_dfs = (
        _unpivot_feed_table(table) for table in tables.values() if table.columns
    )
    return reduce(
        DataFrame.union,
        unpivoted_dfs,
        create_small_dataframe(spark, [], _FEED_CELL_SCHEMA),
    )


def feed_delivery_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, redeliveries and malformed payloads per feed and day."""
    return count_daily_deliveries(
        read_table(spark, data_dir, "feed_records", spread=True)
    )
