"""Streaming window aggregations over monitoring samples, whose files may arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.clock import (
    HOUR_SECONDS,
    period_number,
    period_start,
    seconds_interval,
)
from tarn.operators.metrics import (
    DASHBOARD_PERIOD_SECONDS,
    SERIES_KEY,
    filter_finite_points,
)
from tarn.sources.keyed_table import KeyedTable
from tarn.streaming.runs import StreamRun, add_batch_totals

LATENESS_SECONDS = HOUR_SECONDS
RECEIVED_LATE = "received_late"
_WINDOW = (*SERIES_KEY, "window_start")


def is_late(lateness_seconds: int) -> Column:
    """Whether a sample arrived late. Unlike a watermark, this ignores batch boundaries."""
    return col("received_at") > col("ts") + seconds_interval(lateness_seconds)


def start_metric_windows(
    points: DataFrame,
    target: str,
    late_target: str,
    run: StreamRun,
    window_seconds: int = DASHBOARD_PERIOD_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> list[StreamingQuery]:
    """Write per-batch window totals to a keyed table, and route late samples to ``late_target``.

    A watermark would drop on-time samples from a file that is read after a newer one. Partial
    aggregates need no streaming state, and :func:`read_windows` merges them in any arrival order.
    """
    late_condition = is_late(lateness_seconds)
    window_start = period_start(
        period_number(col("ts"), window_seconds), window_seconds
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_totals = batch_df.groupBy(*_WINDOW).agg(
            count("*").alias("n_points"), F.sum("metric_value").alias("value_sum")
        )
        add_batch_totals(
            partial_totals, KeyedTable(batch_df.sparkSession, target), _WINDOW, batch_id
        )

    on_time_points = filter_finite_points(points.filter(~late_condition)).withColumn(
        "window_start", window_start
    )
    late_points = points.filter(late_condition).withColumn("reason", lit(RECEIVED_LATE))
    return [
        run.part("windows").for_each_batch(on_time_points, process_batch),
        run.part("late").append_to(late_points, late_target),
    ]


def read_windows(table: KeyedTable) -> DataFrame:
    """Return the point count, sum and mean of every window so far, including open windows."""
    return (
        table.read()
        .groupBy(*_WINDOW)
        .agg(F.sum("n_points").alias("n_points"), F.sum("value_sum").alias("value_sum"))
        .withColumn("value_mean", col("value_sum") / col("n_points"))
    )
