"""Read text files as records or numbered lines, and write lines back to text files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    xxhash64,
)

from tarn.operators.lookup import TEXT_BROADCAST_FACTOR, join_lookup
from tarn.sources import files
from tarn.sources.schemas import REVIEW_CSV_OPTIONS, REVIEW_CSV_SCHEMA
from tarn.sources.scratch import stage


def read_review_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """The (review, sentiment) records of trusted CSV files, by Spark's own reader in one scan.

    A file with another header fails the read. A bad line is silently repaired or cut to fit; the
    ingest jobs, which quarantine such lines, start from :func:`read_lines` instead.
    """
    reader = spark.read.schema(REVIEW_CSV_SCHEMA).options(**REVIEW_CSV_OPTIONS)
    return reader.csv(path, header=True, enforceSchema=False, multiLine=multiline)


def scan_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all lines under ``input_dir`` with the metadata that :func:`add_line_numbers` needs.

    ``file_id`` is the file's URL-encoded relative path, so it is stable if the lake is moved.
    Materialize the result before numbering: if executors are added or removed, a second scan
    would split the files differently and produce different row IDs.
    """
    dir_prefix_pattern = (
        rf"\A[^:]+:(?://[^/]*)?+(?:/[^/]+){{{files.depth(spark, input_dir)}}}/"
    )
    text_df = spark.read.option("recursiveFileLookup", True).text(input_dir)
    return text_df.select(
        regexp_replace("_metadata.file_path", dir_prefix_pattern, "").alias("file_id"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
        col("value").alias("line_text"),
    )


def add_line_numbers(staged_df: DataFrame, **first_line_flags: str) -> DataFrame:
    """Add a 1-based ``line_no`` to staged lines, plus the given flags from each file's first line.

    A large file is read in parallel splits. Row IDs are consecutive within a split, so a line's
    number is derived from its ID and the line counts of the file's preceding splits. This needs
    only a small per-split lookup table, so no text is sorted or shuffled.
    """
    lines_df = staged_df.withColumn("split", xxhash64("file_id", "split_start"))
    cumulative_window = Window.partitionBy("file_id").orderBy("split_start")
    splits_df = (
        lines_df.groupBy("file_id", "split_start", "split")
        .agg(
            count("*").alias("split_lines"),
            F.max("row_id").alias("last_id"),
            *(
                min_by(flag, "row_id").alias(name)
                for name, flag in first_line_flags.items()
            ),
        )
        .select(
            "split",
            "split_lines",
            (F.sum("split_lines").over(cumulative_window) - col("last_id")).alias(
                "shift"
            ),
            *(
                first(name).over(cumulative_window).alias(name)
                for name in first_line_flags
            ),
        )
    )
    return (
        join_lookup(
            lines_df,
            stage(splits_df, "text-splits"),
            "split",
            "split_lines",
            room=TEXT_BROADCAST_FACTOR,
        )
        .withColumn("line_no", col("row_id") + col("shift"))
        .drop("split", "split_start", "split_lines", "row_id", "shift")
    )


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files under ``input_dir`` as (file_id, line_no, line_text) rows."""
    numbered_df = add_line_numbers(stage(scan_lines(spark, input_dir), "text-lines"))
    return numbered_df.select("file_id", "line_no", "line_text")


def write_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Write (file_name, out_line_no, line_text) as UTF-8 text, overwriting files of the same name.

    ``lines_df`` must be range-partitioned in ascending order, as returned by ``number_rows``. Each
    file becomes a directory of part files that preserve line order when read in name order, so a
    very large file can still be written in parallel.
    """
    (
        lines_df.sortWithinPartitions("file_name", "out_line_no")
        .select("file_name", "line_text")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .text(output_dir)
    )
