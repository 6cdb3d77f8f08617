"""Sinks for tables and models.

Table sinks return a DataFrame that reads the output, so downstream steps start from the files.
"""

from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tarn.functions.clock import DATE_PARTITION_COLUMNS, date_partition_values
from tarn.sources import files

# Python workers import this module too, and importing MLlib takes several seconds.
if TYPE_CHECKING:
    from pyspark.ml.util import MLWritable

# Text-heavy tables are a third smaller than with Spark's default codec.
TEXT_CODEC = "zstd"
# Shuffle before writing if the output would otherwise average more files, or smaller ones.
MAX_FILES_PER_DAY = 32
MIN_ROWS_PER_FILE = 1_000


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    """Read with an explicit schema, as an empty partitioned table has no file to infer it from."""
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
    codec: str | None = None,
) -> DataFrame:
    """Overwrite the table with ``rows``, or only their partitions if ``keep_other_partitions``.

    Does not shuffle, which suits low-cardinality partition columns such as a label. ``codec``
    defaults to the session's compression codec.
    """
    expected_glob = f"{partition_by[0]}=*" if partition_by else "part-*"
    files.require_replaceable(rows.sparkSession, path, [expected_glob])
    (
        rows.write.mode("overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
        )
        .partitionBy(*partition_by)
        .parquet(path, compression=codec)
    )
    return _read_back(rows, path)


def write_gathered(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    keep_other_partitions: bool = False,
    codec: str | None = None,
) -> DataFrame:
    """Like :func:`write_table`, but rebalance for high-cardinality partition columns, such as day.

    Rebalancing writes each partition as a few files; otherwise every task would write a small
    file to every partition. Unlike a plain repartition, it splits a skewed partition across
    multiple tasks.
    """
    rebalanced_df = rows.hint("rebalance", *partition_by)
    return write_table(rebalanced_df, path, partition_by, keep_other_partitions, codec)


def needs_repartition_by_day(rows: DataFrame, date_col: Column) -> bool:
    """Return whether writing ``rows`` by ``date_col`` without a shuffle creates too many files.

    Triggers a scan of the columns that ``date_col`` depends on.
    """
    task_days_df = rows.select(
        spark_partition_id().alias("task"), date_col.alias("day")
    )
    rows_per_file_df = task_days_df.groupBy("task", "day").count()
    n_files, n_tasks, n_days, n_rows = rows_per_file_df.agg(
        count("*"), count_distinct("task"), count_distinct("day"), F.sum("count")
    ).first()
    return n_files > min(
        n_tasks + MAX_FILES_PER_DAY * n_days, (n_rows or 0) / MIN_ROWS_PER_FILE
    )


def write_by_date(
    rows: DataFrame,
    path: str,
    date_col: Column,
    keep_other_days: bool = False,
    codec: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Write ``rows`` partitioned by year, month and day of ``date_col``, rebalancing by default."""
    conflicting_columns = {name.lower() for name in rows.columns} & set(
        DATE_PARTITION_COLUMNS
    )
    if conflicting_columns:
        raise ValueError(
            f"The date folders would replace the columns {sorted(conflicting_columns)}"
        )
    write = write_gathered if rebalance else write_table
    return write(
        rows.withColumns(date_partition_values(date_col)),
        path,
        DATE_PARTITION_COLUMNS,
        keep_other_days,
        codec,
    )


def append_new(rows: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Append only rows whose key is not already in the table, so reruns are idempotent."""
    if not files.exists(rows.sparkSession, path):
        rows.write.parquet(path)
    else:
        new_df = rows.join(_read_back(rows, path), list(key), "left_anti").select(
            *rows.columns
        )
        if not new_df.isEmpty():
            new_df.write.mode("append").parquet(path)
    return _read_back(rows, path)


def save_model(spark: SparkSession, model: "MLWritable", path: str) -> None:
    """Save a fitted MLlib model, overwriting any previous model at ``path``."""
    files.require_replaceable(spark, path, ["metadata", "data", "stages"])
    model.write().overwrite().save(path)
