"""Jobs that write alarm notifications, parsed log entries and merged daily logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarn.operators import logs
from tarn.operators.alarms import (
    NOTIFICATION_KEY,
    DEFAULT_ALARMS,
    Alarm,
    build_notifications,
)
from tarn.sources.sinks import append_new, write_gathered
from tarn.sources.text_files import write_lines


def append_alarm_notifications(
    points_df: DataFrame, outbox_path: str, alarms: Sequence[Alarm] = DEFAULT_ALARMS
) -> DataFrame:
    """Idempotently append alarm notifications to an outbox table without sending them."""
    return append_new(
        build_notifications(points_df, alarms), outbox_path, NOTIFICATION_KEY
    )


def store_log_entries(lines_df: DataFrame, target_path: str) -> DataFrame:
    """Write log entries partitioned by day, overwriting only the days present in ``lines_df``."""
    return write_gathered(
        logs.parse_log_entries(lines_df),
        target_path,
        ["log_day"],
        keep_other_partitions=True,
    )


def write_daily_logs(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write or overwrite one merged text log per day and return the merged lines."""
    merged_df = logs.merge_daily_logs(lines_df)
    write_lines(merged_df, output_dir)
    return merged_df
