"""Streaming alarms. Notifications are written to an outbox table, not sent."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, explode, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.clock import DAY_SECONDS, period_number, seconds_interval
from tarn.operators.alarms import (
    ALARM,
    ALARM_SERIES_KEY,
    FAILED_TASKS,
    OK,
    Alarm,
    period_totals,
    state_changes,
)
from tarn.operators.freshness import find_arrival_gaps
from tarn.operators.metrics import filter_finite_points
from tarn.session import cached
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.run_log import utc_now
from tarn.sources.sinks import append_new
from tarn.streaming.metrics import LATENESS_SECONDS, is_late
from tarn.streaming.runs import StreamRun, write_batch

PERIOD_SETTLED = "period_settled"
_PERIOD_KEY = (*ALARM_SERIES_KEY, "period")
_MIN_PERIOD = -(2**62)


@dataclass(frozen=True)
class LiveAlarm:
    """A threshold alarm over samples that arrive in order of ``received_at``.

    A period is finalized once the latest ``received_at`` across all metrics rules out any further
    on-time samples for it. Only then are its notifications written. Periods use event time while
    finalization uses arrival time, so a watermark cannot express this. Instead, a small ``state``
    table holds the totals of the open periods and of each resource's last finalized period.

    Each micro-batch must therefore contain complete deliveries. Notifications cannot be retracted,
    so an on-time sample read after its period was finalized is written to the ``missed`` table.
    """

    state: str
    outbox: str
    missed: str
    alarm: Alarm = FAILED_TASKS
    lateness_seconds: int = LATENESS_SECONDS

    def start(self, points: DataFrame, run: StreamRun) -> StreamingQuery:
        """Evaluate the alarm on a stream of samples, ignoring late ones."""
        return run.for_each_batch(points, self._take_batch)

    def close(self, spark: SparkSession) -> None:
        """Finalize all open periods, and the empty period after each, at the end of the stream."""
        state = KeyedTable(spark, self.state)
        if state.n_loads():
            totals = state.read()
            last_period = totals.agg(F.max("period")).first()[0]
            if last_period is not None:
                # A negative load ID never collides with a batch ID, so the stream can still resume.
                self._settle(state, -state.n_loads(), totals, last_period + 2)

    def _take_batch(self, points: DataFrame, batch_id: int) -> None:
        state = KeyedTable(points.sparkSession, self.state)
        if state.has_load(batch_id):
            return
        min_on_time_ts = F.max("received_at") - seconds_interval(self.lateness_seconds)
        first_open = points.agg(
            period_number(min_on_time_ts, self.alarm.period_seconds)
        ).first()
        alarm_points = filter_finite_points(points).filter(
            col("metric_name") == self.alarm.metric
        )
        on_time_points = alarm_points.filter(~is_late(self.lateness_seconds))
        prev_first_open = state.progress().get("first_open", _MIN_PERIOD)
        is_open = period_number(col("ts"), self.alarm.period_seconds) >= prev_first_open
        missed_points = on_time_points.filter(~is_open).withColumn(
            "reason", lit(PERIOD_SETTLED)
        )
        write_batch(missed_points, self.missed, batch_id)

        totals = period_totals(on_time_points.filter(is_open), [self.alarm])
        if state.n_loads():
            totals = (
                totals.unionByName(state.read())
                .groupBy(*_PERIOD_KEY)
                .agg(F.sum("n_points").alias("n_points"), F.sum("total").alias("total"))
            )
        with cached(totals):
            self._settle(state, batch_id, totals, first_open[0])

    def _settle(
        self, state: KeyedTable, load_id: int, totals: DataFrame, first_open: int | None
    ) -> None:
        """Write notifications for newly finalized periods, then the state. Safe to replay."""
        prev_first_open = state.progress().get("first_open", _MIN_PERIOD)
        first_open = (
            prev_first_open if first_open is None else max(prev_first_open, first_open)
        )
        period = period_number(col("period_start"), self.alarm.period_seconds)
        next_period = lead("period").over(
            Window.partitionBy(*ALARM_SERIES_KEY).orderBy("period")
        )

        changes = state_changes(totals, [self.alarm])
        write_batch(
            changes.filter((period >= prev_first_open) & (period < first_open)),
            self.outbox,
            load_id,
        )
        flagged = totals.withColumn(
            "needed", coalesce(next_period >= first_open, lit(True))
        )
        retained_totals = flagged.filter("needed").drop("needed")
        state.replace(load_id, retained_totals, _PERIOD_KEY, {"first_open": first_open})


@dataclass(frozen=True)
class SilenceAlarm:
    """Emits ALARM when a source has delivered no data for too long, and OK when it resumes.

    A heartbeat triggers micro-batches even when no data arrives, and those are evaluated against
    ``clock``. A batch with data is evaluated against its latest arrival time, so processing a
    backlog raises no false alarms. The ``state`` table holds each source's last arrival time.
    """

    state: str
    outbox: str
    source: str = "origin"
    arrival: str = "landed_at"
    limit_seconds: int = DAY_SECONDS
    clock: Callable[[], datetime] = utc_now

    def start(self, df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Monitor a stream, writing (source, silent_since, new_state, changed_at) to the outbox."""
        heartbeat = (
            df.sparkSession.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        with_heartbeat = df.select(self.source, self.arrival).unionByName(
            heartbeat.select(), allowMissingColumns=True
        )
        return run.for_each_batch(with_heartbeat, self._take_batch)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        state = KeyedTable(batch_df.sparkSession, self.state)
        if state.has_load(batch_id):
            return
        arrivals = batch_df.dropna()
        latest_ts = arrivals.agg(F.max(self.arrival)).first()[0]
        prev_arrivals = state.read() if state.n_loads() else arrivals.limit(0)
        all_arrivals = arrivals.unionByName(prev_arrivals)

        gaps = find_arrival_gaps(
            all_arrivals,
            self.source,
            self.arrival,
            latest_ts or self.clock(),
            self.limit_seconds,
        )
        # An out-of-order row older than the source's last known arrival does not indicate a gap.
        is_out_of_order = col("gap_start") < col(self.arrival)
        gaps = gaps.join(prev_arrivals, self.source, "left").filter(
            ~is_out_of_order.eqNullSafe(True)
        )
        key = [self.source, "silent_since", "new_state"]
        append_new(self._notifications(gaps), self.outbox, key)

        if latest_ts is not None:
            last_arrivals = all_arrivals.groupBy(self.source).agg(
                F.max(self.arrival).alias(self.arrival)
            )
            state.replace(batch_id, last_arrivals, [self.source])

    def _notifications(self, gaps: DataFrame) -> DataFrame:
        changes = create_map(
            lit(ALARM),
            col("gap_start") + seconds_interval(self.limit_seconds),
            lit(OK),
            when(~col("still_open"), col("gap_end")),
        )
        return gaps.select(
            self.source,
            col("gap_start").alias("silent_since"),
            explode(changes).alias("new_state", "changed_at"),
        ).dropna(subset="changed_at")
