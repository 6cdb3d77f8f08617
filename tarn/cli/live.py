"""Streaming job commands. Each reads a raw table's directory as a file stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarn.cli.command import ALARMS_OPTION, MASK_OPTIONS, Command, Job, Option
from tarn.operators.alarms import DEFAULT_ALARMS, Alarm
from tarn.plans.models import TEXT_MODEL
from tarn.streaming import feeds, metrics, people, reviews, views
from tarn.streaming.alarms import LiveAlarm, SilenceAlarm
from tarn.streaming.runs import StreamRun, await_queries, read_file_stream

INTERVAL_OPTION = Option(
    "--interval", help="keep running, as in '1 minute'; default: catch up and stop"
)
# Alarms evaluate missing data, so they must read every available file and omit --files-per-batch.
TRIGGER_OPTIONS = (
    INTERVAL_OPTION,
    Option("--files-per-batch", type=int, help="take at most so many at a time"),
)


def _read_raw_stream(job: Job, table: str) -> DataFrame:
    files_per_batch = getattr(job.arguments, "files_per_batch", None)
    return read_file_stream(job.spark, job.lake.raw(table), table, files_per_batch)


def _build_stream_run(job: Job) -> StreamRun:
    return StreamRun(
        job.lake.checkpoint(job.arguments.command.name), job.arguments.interval
    )


def stream_process(job: Job) -> None:
    """Clean and mask arriving reviews into processed/live_reviews."""
    target = job.lake.processed("live_reviews")
    await_queries(
        reviews.start_processing(
            _read_raw_stream(job, "reviews"),
            target,
            _build_stream_run(job),
            *job.masking(),
        )
    )


def stream_classes(job: Job) -> None:
    """Keep running null and class counts in curated/live_class_counts."""
    target = job.lake.curated("live_class_counts")
    await_queries(
        reviews.start_class_counts(
            _read_raw_stream(job, "reviews"), target, _build_stream_run(job)
        )
    )


def stream_score(job: Job) -> None:
    """Score arriving reviews with the saved model into curated/live_predictions."""
    model_path = job.lake.curated(TEXT_MODEL)
    target = job.lake.curated("live_predictions")
    await_queries(
        reviews.start_scoring(
            _read_raw_stream(job, "reviews"), model_path, target, _build_stream_run(job)
        )
    )


def stream_titles(job: Job) -> None:
    """Maintain hourly sentiment counts per film in curated/live_title_counts."""
    target = job.lake.curated("live_title_counts")
    batch_view_path = job.lake.curated("title_counts")
    await_queries(
        views.start_live_view(
            _read_raw_stream(job, "reviews"),
            target,
            _build_stream_run(job),
            batch_view_path,
        )
    )


def stream_mask(job: Job) -> None:
    """Mask arriving personal records into processed/live_people."""
    target = job.lake.processed("live_people")
    await_queries(
        people.start_masking(
            _read_raw_stream(job, "people"),
            target,
            _build_stream_run(job),
            *job.masking(),
        )
    )


def stream_people(job: Job) -> None:
    """Keep each person's current revision, masked, in processed/live_current_people."""
    stream_df = _read_raw_stream(job, "people")
    target = job.lake.processed("live_current_people")
    await_queries(
        people.start_current_persons(
            stream_df, target, _build_stream_run(job), *job.masking()
        )
    )


def stream_feed(job: Job) -> None:
    """Turn the JSON review feed into processed/feed_reviews and quarantine bad messages."""
    target = job.lake.processed("feed_reviews")
    quarantine = job.lake.quarantine("feed_messages")
    await_queries(
        feeds.start_feed_ingest(
            _read_raw_stream(job, "feed_records"),
            target,
            quarantine,
            _build_stream_run(job),
        )
    )


def stream_metrics(job: Job) -> None:
    """Aggregate incoming metric samples into curated/live_metric_windows."""
    target = job.lake.curated("live_metric_windows")
    late_path = job.lake.quarantine("late_points")
    await_queries(
        metrics.start_metric_windows(
            _read_raw_stream(job, "metric_points"),
            target,
            late_path,
            _build_stream_run(job),
        )
    )


def stream_alarm(job: Job) -> None:
    """Evaluate alarms on incoming metric samples; each writes to logs/live_alarm_outbox/NAME."""

    def start_alarm_query(alarm: Alarm) -> StreamingQuery:
        run = _build_stream_run(job).part(alarm.name)
        outbox_path = job.lake.logs(f"live_alarm_outbox/{alarm.name}")
        missed_path = job.lake.quarantine(f"missed_points/{alarm.name}")
        live_alarm = LiveAlarm(
            run.part("totals").checkpoint, outbox_path, missed_path, alarm
        )
        return live_alarm.start(_read_raw_stream(job, "metric_points"), run)

    definitions = job.definitions(job.arguments.alarms, Alarm, DEFAULT_ALARMS)
    await_queries([start_alarm_query(alarm) for alarm in definitions])


def stream_silence(job: Job) -> None:
    """Report origins that sent no review for 24 hours, into logs/silence_outbox."""
    alarm = SilenceAlarm(
        job.lake.checkpoint("silence_state"), job.lake.logs("silence_outbox")
    )
    await_queries(alarm.start(_read_raw_stream(job, "reviews"), _build_stream_run(job)))


COMMANDS = (
    Command(stream_process, [*TRIGGER_OPTIONS, *MASK_OPTIONS]),
    Command(stream_classes, TRIGGER_OPTIONS),
    Command(stream_score, TRIGGER_OPTIONS),
    Command(stream_titles, TRIGGER_OPTIONS),
    Command(stream_mask, [*TRIGGER_OPTIONS, *MASK_OPTIONS]),
    Command(stream_people, [*TRIGGER_OPTIONS, *MASK_OPTIONS]),
    Command(stream_feed, TRIGGER_OPTIONS),
    Command(stream_metrics, TRIGGER_OPTIONS),
    Command(stream_alarm, [INTERVAL_OPTION, ALARMS_OPTION]),
    Command(stream_silence, [INTERVAL_OPTION]),
)
