"""Queries for storage volume, retention and access auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, lit, zeroifnull

from tarn.operators import access, storage
from tarn.plans.retention import RetainedLog, apply_lifecycle
from tarn.queries.schedule import REPORT_DAY
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.lake import Lake
from tarn.sources.tables import read_table


def bucket_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new and cumulative object counts and bytes per bucket and day."""
    return storage.compute_daily_volume(read_table(spark, data_dir, "lake_objects"))


def superseded_version_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each layer's superseded versions, which consume storage and retain old data."""
    return storage.compute_superseded_volume(
        read_table(spark, data_dir, "lake_objects")
    )


def retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview storage class transitions and expirations due now and within 30 days (dry run)."""
    return storage.preview_retention(
        read_table(spark, data_dir, "lake_objects"), REPORT_DAY
    )


def lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each layer's expiration and transition rules and return the updated object listing."""
    lake = Lake.temporary(spark)
    listing_df = apply_lifecycle(
        read_table(spark, data_dir, "lake_objects"),
        KeyedTable(spark, lake.catalog("listing")),
        lake.logs("lifecycle_manifest"),
        REPORT_DAY,
    )
    was_transitioned = col("moved_on").eqNullSafe(REPORT_DAY).alias("moved")
    return listing_df.select(
        "object_id", "bucket_name", "object_key", "storage_class", was_transitioned
    )


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines per day before and after enforcing 30-day retention on a stored copy."""
    logs_df = read_table(spark, data_dir, "log_lines")
    retained_log = RetainedLog(logs_df)
    retained_log.expire(REPORT_DAY)
    counts_before_df = logs_df.groupBy("log_day").agg(count("*").alias("lines_before"))
    counts_after_df = (
        retained_log.read().groupBy("log_day").agg(count("*").alias("lines_after"))
    )
    age_days = datediff(lit(REPORT_DAY), "log_day")
    return counts_before_df.join(counts_after_df, "log_day", "left").select(
        "log_day",
        age_days.alias("age_days"),
        (age_days >= storage.LOG_RETENTION_DAYS).alias("expired"),
        "lines_before",
        zeroifnull("lines_after").alias("lines_after"),
    )


def access_audit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads, writes, deletes and denied requests per day, principal and layer."""
    return access.summarize_daily_access(
        read_table(spark, data_dir, "access_events"),
        read_table(spark, data_dir, "lake_objects"),
    )


def raw_object_access_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read count, distinct reader count and last reader of each unmasked raw object."""
    return access.summarize_raw_object_access(
        read_table(spark, data_dir, "access_events"),
        read_table(spark, data_dir, "lake_objects"),
    )
