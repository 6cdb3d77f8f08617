"""Aggregate finite monitoring samples, including duplicate and late ones, into time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx, window

from tarn.functions.numbers import is_finite

SERIES_KEY = ("resource_name", "metric_name")
DASHBOARD_PERIOD_SECONDS = 300
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# A percentile's rank error is at most the number of points divided by this value.
PERCENTILE_ACCURACY = 1_000


def filter_finite_points(points: DataFrame) -> DataFrame:
    """Return the samples that have a finite value."""
    return points.filter(is_finite(col("metric_value")))


def value_statistics() -> list[Column]:
    """Return aggregate expressions for n_points, value_sum, value_mean, value_min and value_max."""
    return [
        count("*").alias("n_points"),
        F.sum("metric_value").alias("value_sum"),
        avg("metric_value").alias("value_mean"),
        F.min("metric_value").alias("value_min"),
        F.max("metric_value").alias("value_max"),
    ]


def aggregate_metric_series(
    points: DataFrame, period_seconds: int = DASHBOARD_PERIOD_SECONDS
) -> DataFrame:
    """Compute statistics per series for each non-empty, epoch-aligned tumbling window."""
    period = window("ts", f"{period_seconds} seconds")["start"].alias("period_start")
    return (
        filter_finite_points(points)
        .groupBy(*SERIES_KEY, period)
        .agg(*value_statistics())
    )


def estimate_daily_percentiles(points: DataFrame) -> DataFrame:
    """Compute approximate daily percentiles per series, using sketches merged map-side."""
    estimates = percentile_approx(
        "metric_value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        filter_finite_points(points)
        .groupBy(*SERIES_KEY, col("ts").cast("date").alias("metric_day"))
        .agg(
            count("*").alias("n_points"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
