"""Queries for metric series, alarms and raw layer freshness."""

from pyspark.sql import DataFrame, SparkSession

from tarn.operators import alarms, freshness, metrics
from tarn.plans.monitoring import append_alarm_notifications
from tarn.queries.schedule import REPORT_TIME
from tarn.sources.lake import Lake
from tarn.sources.tables import read_table

SUSTAINED_PERIODS = 3


def dashboard_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric series into five-minute statistics for dashboards."""
    return metrics.aggregate_metric_series(read_table(spark, data_dir, "metric_points"))


def metric_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of each metric series, for choosing alarm thresholds."""
    return metrics.estimate_daily_percentiles(
        read_table(spark, data_dir, "metric_points")
    )


def alarm_period_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three default alarms' breach state per period, including periods with no data."""
    return alarms.period_states(read_table(spark, data_dir, "metric_points"))


def alarm_notification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three default alarms for all monitored resources and return the outbox."""
    points_df = read_table(spark, data_dir, "metric_points")
    return append_alarm_notifications(
        points_df, Lake.temporary(spark).logs("alarm_outbox")
    )


def sustained_alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a cluster had pending nodes for three or more consecutive periods."""
    points_df = read_table(spark, data_dir, "metric_points")
    return alarms.find_sustained_breaches(
        points_df, alarms.PENDING_NODES, SUSTAINED_PERIODS
    )


def raw_freshness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether reviews arrived and the time since the last arrival, per origin and day."""
    return freshness.compute_daily_freshness(
        read_table(spark, data_dir, "reviews"), "origin", "landed_at"
    )


def raw_arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over 24 hours in which a bucket's raw layer received no data."""
    return freshness.find_raw_layer_arrival_gaps(
        read_table(spark, data_dir, "lake_objects"), REPORT_TIME
    )
