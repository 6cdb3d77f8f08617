"""Queries that parse and analyze the batch job's text logs."""

from pyspark.sql import DataFrame, SparkSession

from tarn.operators import logs
from tarn.plans.monitoring import store_log_entries, write_daily_logs
from tarn.sources.lake import Lake
from tarn.sources.tables import read_table


def log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the parsed log entries, each including its traceback if it has one."""
    lines_df = read_table(spark, data_dir, "log_lines")
    entries_df = store_log_entries(
        lines_df, Lake.temporary(spark).processed("log_entries")
    )
    return entries_df.select(
        "cluster_id", "log_day", "line_no", "logged_at", "message", "n_lines"
    )


def daily_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one merged, time-ordered text log per day and return the merged lines."""
    lines_df = read_table(spark, data_dir, "log_lines")
    return write_daily_logs(lines_df, Lake.temporary(spark).logs("daily"))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outcome, duration and last step."""
    return logs.summarize_runs(read_table(spark, data_dir, "log_lines"))


def run_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily duration statistics for each batch job step to help identify slowdowns."""
    return logs.compute_step_durations(read_table(spark, data_dir, "log_lines"))


def logged_accuracy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model accuracy logged by past runs, along with its previous value."""
    return logs.extract_accuracy_history(read_table(spark, data_dir, "log_lines"))
