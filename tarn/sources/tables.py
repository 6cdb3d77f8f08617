"""Readers for raw tables and the partitioned layers derived from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, lit, make_date, raise_error, when

from tarn.functions.clock import DATE_PARTITION_COLUMNS
from tarn.functions.reviews import landed_on
from tarn.sources import files
from tarn.sources.schemas import RAW_SCHEMAS

MAX_STOP_WORDS = 100_000
# Assumed Parquet row group size. A file is read by at most one task per row group.
ROW_GROUP_BYTES = 32 << 20
# Marker file for tables partitioned by a date other than the landing date.
NOT_BY_LANDING_DAY_MARKER = "_NOT_BY_LANDING_DAY"


def read_raw_table(
    spark: SparkSession, path: str, table: str, spread: bool = False
) -> DataFrame:
    """Read the Parquet files at ``path`` with the declared schema of ``table``, if it has one.

    Set ``spread`` before expensive per-row work, such as text cleaning. A table small enough to
    leave half the cores idle is then repartitioned across all cores; larger ones are not shuffled.
    """
    reader = (
        spark.read.schema(RAW_SCHEMAS[table]) if table in RAW_SCHEMAS else spark.read
    )
    df = reader.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        spread
        and files.estimate_split_count(spark, path, ROW_GROUP_BYTES) <= parallelism / 2
    ):
        return df.repartition(parallelism)
    return df


def read_by_landing_date(
    spark: SparkSession,
    path: str,
    table: str,
    days: tuple[date, date] | None,
    spread: bool = False,
) -> DataFrame:
    """Like :func:`read_raw_table`, filtered to landing dates in the inclusive range ``days``.

    Uses partition pruning if the table is partitioned by year, month and day. A row whose landing
    date differs from its partition date then fails the read, since some run would miss it.
    """
    df = read_raw_table(spark, path, table, spread)
    if days is None:
        return df.drop(*DATE_PARTITION_COLUMNS)
    first, last = (lit(day.isoformat()).cast("date") for day in days)
    if set(DATE_PARTITION_COLUMNS) - set(df.columns) or files.exists(
        spark, f"{path}/{NOT_BY_LANDING_DAY_MARKER}"
    ):
        return df.filter(landed_on().between(first, last)).drop(*DATE_PARTITION_COLUMNS)
    partition_date = make_date(*DATE_PARTITION_COLUMNS)
    mismatch_error = raise_error(
        f"{path} is not laid out by landing day; put a file {NOT_BY_LANDING_DAY_MARKER} there to scan it all"
    )
    matches_partition = when(landed_on() == partition_date, True).otherwise(
        mismatch_error
    )
    return df.filter(partition_date.between(first, last) & matches_partition).drop(
        *DATE_PARTITION_COLUMNS
    )


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet files at ``path`` with schema merging, including undeclared columns."""
    return spark.read.option("mergeSchema", True).parquet(path)


def find_undeclared_columns(df: DataFrame) -> list[str]:
    """Return the columns of the first non-empty source file that the declared schema omits."""
    first_row = df.select(input_file_name()).first()
    file_columns = (
        df.sparkSession.read.parquet(files.url_to_literal_path(first_row[0])).columns
        if first_row
        else []
    )
    return [
        name for name in file_columns if name.lower() not in map(str.lower, df.columns)
    ]


def resolve_table_path(spark: SparkSession, base_dir: str, table: str) -> str:
    """Return the path of ``<table>.parquet`` if it exists, else of ``<table>`` (lake layout)."""
    parquet_path = f"{base_dir}/{table}.parquet"
    return parquet_path if files.exists(spark, parquet_path) else f"{base_dir}/{table}"


def read_table(
    spark: SparkSession, base_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Read ``table`` from ``base_dir`` using :func:`read_raw_table`."""
    return read_raw_table(
        spark, resolve_table_path(spark, base_dir, table), table, spread
    )


def stop_list(stop_words: DataFrame) -> list[str]:
    """Collect a sorted stop word list, size-limited because it ships with every task and model."""
    rows = stop_words.select("word").dropna().limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"A stop list may hold at most {MAX_STOP_WORDS} words")
    return sorted(row.word for row in rows)


def read_date_range(
    spark: SparkSession, path: str, first: date, last: date
) -> DataFrame:
    """Read the date partitions from ``first`` to ``last`` inclusive, pruning all others."""
    return spark.read.parquet(path).filter(
        make_date(*DATE_PARTITION_COLUMNS).between(first, last)
    )
