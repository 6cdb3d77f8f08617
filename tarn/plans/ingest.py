"""Ingestion of review CSV files into Parquet."""

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.csv_records import CsvMode, read_csv_lines, parse_review_records
from tarn.session import run_concurrently
from tarn.sources.run_log import RunLog
from tarn.sources.sinks import write_table

RECORD_KEY = ("file_id", "line_no")


def land_csv_lines(
    lines: DataFrame,
    target: str,
    quarantine: str,
    log: RunLog,
    mode: CsvMode = CsvMode.SINGLE_LINE,
) -> DataFrame:
    """Parse CSV lines, write valid records and quarantine the rest with raw text and a reason."""
    accepted, rejected = parse_review_records(lines, mode)
    landed, quarantined = run_concurrently(
        lines.sparkSession,
        [
            lambda: write_table(accepted, target),
            lambda: write_table(rejected, quarantine),
        ],
    )
    log.count("records_landed", landed.count())
    log.count("records_rejected", quarantined.count())
    return landed


def land_csv_folder(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    log: RunLog,
    mode: CsvMode = CsvMode.SINGLE_LINE,
) -> DataFrame:
    """Ingest all files under the ``source`` directory using :func:`land_csv_lines`."""
    return land_csv_lines(read_csv_lines(spark, source), target, quarantine, log, mode)
