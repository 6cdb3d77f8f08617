"""Threshold alarms over monitoring samples, evaluated per resource.

Samples are first aggregated map-side to one row per series and period. Downstream window
partitions are therefore bounded by the time range, regardless of how many samples a resource sends.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tarn.functions.clock import DAY_SECONDS, period_number, period_start
from tarn.operators.gaps import fill_gaps, zero_fill_gaps
from tarn.operators.metrics import filter_finite_points

ALARM = "ALARM"
OK = "OK"
ALARM_SERIES_KEY = ("alarm_name", "resource_name")
NOTIFICATION_KEY = (*ALARM_SERIES_KEY, "period_start")

_COMPARISONS = {
    ">=": operator.ge,
    ">": operator.gt,
    "<=": operator.le,
    "<": operator.lt,
}
_STATISTICS = {"sum": "total", "mean": "total / n_points"}


@dataclass(frozen=True)
class Alarm:
    """An alarm rule that compares each period's ``statistic`` (sum or mean) to ``threshold``."""

    name: str
    metric: str
    statistic: str
    period_seconds: int
    comparison: str
    threshold: float
    empty_breaches: bool = False
    notify_recovery: bool = False

    def __post_init__(self) -> None:
        if self.statistic not in _STATISTICS:
            raise ValueError(f"statistic must be one of {sorted(_STATISTICS)}")
        if self.comparison not in _COMPARISONS:
            raise ValueError(f"comparison must be one of {sorted(_COMPARISONS)}")
        if self.period_seconds < 1:
            raise ValueError("period_seconds must be positive")

    def observed(self) -> Column:
        """Return the alarm's statistic for a :func:`period_totals` row."""
        return expr(_STATISTICS[self.statistic])

    def breaches(self) -> Column:
        """Return whether a :func:`period_totals` row breaches the threshold."""
        return _COMPARISONS[self.comparison](self.observed(), self.threshold)


FAILED_TASKS = Alarm(
    "failed_tasks", "numFailedTasks", "sum", 300, ">=", 1, notify_recovery=True
)
PENDING_NODES = Alarm("pending_nodes", "CoreNodesPending", "mean", 600, ">=", 2)
NO_DATA = Alarm(
    "no_data", "NumberOfObjects", "mean", DAY_SECONDS, "<=", 0, empty_breaches=True
)
DEFAULT_ALARMS = (FAILED_TASKS, PENDING_NODES, NO_DATA)


def _value_by_alarm(
    alarms: Sequence[Alarm], getter: Callable[[Alarm], object]
) -> Column:
    """Build a column holding ``getter(alarm)`` for each row's alarm."""
    return coalesce(
        *(when(col("alarm_name") == alarm.name, getter(alarm)) for alarm in alarms)
    )


def period_length(alarms: Sequence[Alarm]) -> Column:
    """Return the period length in seconds for each row's alarm."""
    return _value_by_alarm(alarms, lambda alarm: alarm.period_seconds)


def _series_window() -> WindowSpec:
    return Window.partitionBy(*ALARM_SERIES_KEY).orderBy("period")


def period_totals(points: DataFrame, alarms: Sequence[Alarm]) -> DataFrame:
    """Count and sum data points per alarm, resource and non-empty period in a single scan."""
    names = [alarm.name for alarm in alarms]
    if not names or len(set(names)) < len(names):
        raise ValueError("Give at least one alarm, and each a name of its own")
    matching_alarms = (
        when(col("metric_name") == alarm.metric, alarm.name) for alarm in alarms
    )
    return (
        filter_finite_points(points)
        .filter(col("metric_name").isin([alarm.metric for alarm in alarms]))
        .withColumn("alarm_name", explode(array(*matching_alarms)))
        .dropna(subset="alarm_name")
        .groupBy(
            *ALARM_SERIES_KEY,
            period_number(col("ts"), period_length(alarms)).alias("period"),
        )
        .agg(count("*").alias("n_points"), F.sum("metric_value").alias("total"))
    )


def _evaluate_breaches(totals: DataFrame, alarms: Sequence[Alarm]) -> DataFrame:
    return totals.withColumns(
        {
            "observed": _value_by_alarm(alarms, Alarm.observed),
            "breaching": _value_by_alarm(alarms, Alarm.breaches),
            "empty_breaches": _value_by_alarm(
                alarms, lambda alarm: alarm.empty_breaches
            ),
        }
    )


def period_states(
    points: DataFrame, alarms: Sequence[Alarm] = DEFAULT_ALARMS
) -> DataFrame:
    """Evaluate every period from a series' first point to its last, including empty periods."""
    evaluated = _evaluate_breaches(period_totals(points, alarms), alarms)
    has_points = col("steps_since") == 0
    start = period_start(col("period") + col("steps_since"), period_length(alarms))
    breaching = when(has_points, col("breaching")).otherwise(col("empty_breaches"))
    return fill_gaps(evaluated, ALARM_SERIES_KEY, col("period")).select(
        *ALARM_SERIES_KEY,
        start.alias("period_start"),
        zero_fill_gaps("n_points"),
        when(has_points, col("observed")).alias("observed"),
        breaching.alias("breaching"),
    )


def state_changes(totals: DataFrame, alarms: Sequence[Alarm]) -> DataFrame:
    """Derive notifications from :func:`period_totals`, treating missing periods as empty.

    Each series starts as OK. Its state can change only in a non-empty period or the first empty one
    after it, so each row yields two candidate transitions and no other empty periods are generated.
    """
    period = col("period")
    breaching = col("breaching")
    empty_breaches = col("empty_breaches")
    window = _series_window()
    prev_period = lag(period).over(window)
    was_breaching = (
        when(prev_period.isNull(), False)
        .when(prev_period == period - 1, lag(breaching).over(window))
        .otherwise(empty_breaches)
    )
    next_is_empty = ~lead(period).over(window).eqNullSafe(period + 1)

    def build_transition(
        condition: Column, at_period: Column, in_alarm: Column, observed: Column
    ) -> Column:
        state = when(in_alarm, ALARM).otherwise(OK)
        change = struct(
            at_period.alias("period"),
            state.alias("new_state"),
            observed.alias("observed"),
        )
        return when(condition, change)

    transitions = array(
        build_transition(
            breaching != was_breaching, period, breaching, col("observed")
        ),
        build_transition(
            next_is_empty & (breaching != empty_breaches),
            period + 1,
            empty_breaches,
            lit(None),
        ),
    )
    notify_recovery = _value_by_alarm(alarms, lambda alarm: alarm.notify_recovery)
    return (
        _evaluate_breaches(totals, alarms)
        .select(*ALARM_SERIES_KEY, transitions.alias("proposals"))
        .select(*ALARM_SERIES_KEY, inline("proposals"))
        .filter(period.isNotNull() & ((col("new_state") == ALARM) | notify_recovery))
        .select(
            *ALARM_SERIES_KEY,
            period_start(period, period_length(alarms)).alias("period_start"),
            "new_state",
            "observed",
        )
    )


def build_notifications(
    points: DataFrame, alarms: Sequence[Alarm] = DEFAULT_ALARMS
) -> DataFrame:
    """Return alarm notifications up to the period of the latest sample across all metrics."""
    latest_ts = points.agg(F.max("ts")).scalar()
    changes = state_changes(period_totals(points, alarms), alarms)
    return changes.filter(col("period_start") <= latest_ts)


def find_sustained_breaches(
    points: DataFrame, alarm: Alarm, n_periods: int
) -> DataFrame:
    """Find maximal runs of at least ``n_periods`` consecutive breaching periods."""
    period_seconds = alarm.period_seconds
    if alarm.empty_breaches:
        states = period_states(points, [alarm])
        periods = states.withColumn(
            "period", period_number(col("period_start"), period_seconds)
        )
    else:
        periods = _evaluate_breaches(period_totals(points, [alarm]), [alarm])
    # Gaps and islands: period minus row number is constant within a run, so it identifies the run.
    run_id = col("period") - row_number().over(_series_window())
    return (
        periods.filter("breaching")
        .withColumn("run", run_id)
        .groupBy(*ALARM_SERIES_KEY, "run")
        .agg(
            period_start(F.min("period"), period_seconds).alias("breach_start"),
            period_start(F.min("period") + n_periods, period_seconds).alias("alarm_at"),
            period_start(F.max("period") + 1, period_seconds).alias("breach_end"),
            count("*").alias("n_periods"),
            F.max("observed").alias(f"peak_{alarm.statistic}"),
        )
        .filter(col("n_periods") >= n_periods)
        .drop("alarm_name", "run")
    )
