"""Data quality queries that profile the raw tables and report rows dropped by cleaning."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit

from tarn.operators import quality
from tarn.plans.quality import (
    apply_label_index,
    clean_each_origin,
    fit_label_index,
    quarantine_null_rows,
)
from tarn.queries.inputs import temporary_run
from tarn.queries.schedule import NEW_YEAR, filter_by_landing_time
from tarn.sources.run_log import read_run_log
from tarn.sources.tables import read_table

PROFILED_TABLES = ("reviews", "people")


def _profile_tables(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    profiles = (
        profile_fn(read_table(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in PROFILED_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each reviews and people column containing nulls."""
    return _profile_tables(spark, data_dir, quality.null_profile)


def column_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinality in reviews and people to distinguish IDs from categories."""
    return _profile_tables(spark, data_dir, quality.distinct_estimates)


def null_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine reviews containing nulls and return each review's status and null columns."""
    with temporary_run(spark, "drop-nulls") as (lake, log):
        valid_df, quarantined_df = quarantine_null_rows(
            read_table(spark, data_dir, "reviews"),
            lake.raw("complete_reviews"),
            lake.quarantine("incomplete_reviews"),
            log,
        )
    empty_null_columns = array().cast("array<string>").alias("null_columns")
    return valid_df.select(
        "record_id", lit(True).alias("kept"), empty_null_columns
    ).unionByName(
        quarantined_df.select("record_id", lit(False).alias("kept"), "null_columns")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative reviews available for training and report unexpected classes."""
    return quality.compute_class_balance(read_table(spark, data_dir, "reviews"))


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null rates, class balance, late rows and redeliveries per origin and landing date."""
    return quality.compute_daily_quality(read_table(spark, data_dir, "reviews"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a label index on pre-2024 data and count rows per class before and after the cutoff.

    Classes unseen during fitting have no label, and their rows are quarantined.
    """
    reviews_df = read_table(spark, data_dir, "reviews")
    with temporary_run(spark, "label") as (lake, log):
        index_df = fit_label_index(reviews_df, NEW_YEAR, lake)
        labelled_df, unseen_df = apply_label_index(
            filter_by_landing_time(reviews_df, since=NEW_YEAR), lake, log
        )
    post_cutoff_counts_df = (
        labelled_df.unionByName(unseen_df, allowMissingColumns=True)
        .groupBy("sentiment")
        .agg(count("*").alias("n_later"))
    )
    return index_df.join(post_cutoff_counts_df, "sentiment", "full").fillna(
        0, ["n_fit", "n_later"]
    )


def run_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each origin's reviews and return the row, null and class counts from the run log."""
    with temporary_run(spark, "clean") as (lake, log):
        clean_each_origin(
            read_table(spark, data_dir, "reviews"), lake.processed("kept_reviews"), log
        )
    counts_df = read_run_log(spark, lake.run_log).dropna(subset="scope")
    return counts_df.select(col("scope").alias("origin"), "measure", "amount")
