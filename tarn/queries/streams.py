"""Streaming jobs, each run by replaying a full raw table with restarts between input batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull

from tarn.ml.training import LOGISTIC
from tarn.operators.cleaning import clean_and_mask
from tarn.operators.feeds import OK, REVIEW_MESSAGE_SCHEMA
from tarn.plans.models import TEXT_MODEL, publish_text_model
from tarn.queries.inputs import read_review_texts, stop_words
from tarn.queries.layers import PROCESSED_REVIEW_COLUMNS
from tarn.queries.privacy import MASKED_PERSON_COLUMNS
from tarn.queries.schedule import (
    LIVE_VIEW_START,
    NIGHTLY_CUT_OFFS,
    REPORT_TIME,
    TRAINING_CUT_OFF,
    filter_by_landing_time,
)
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.lake import Lake
from tarn.sources.tables import read_table
from tarn.streaming import feeds, metrics, people, reviews, views
from tarn.streaming.alarms import LiveAlarm, SilenceAlarm
from tarn.streaming.replay import replay_table
from tarn.streaming.runs import StreamRun, await_queries, read_batches


def _create_stream_run(spark: SparkSession) -> tuple[Lake, StreamRun]:
    lake = Lake.temporary(spark)
    return lake, StreamRun(lake.checkpoint("replay"))


def stream_reviews_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and mask complete reviews and stream them into the processed layer."""
    lake, run = _create_stream_run(spark)
    reviews_df = read_table(spark, data_dir, "reviews")
    output_path = lake.processed("live_reviews")
    replay_table(
        reviews_df,
        "reviews",
        lambda stream: reviews.start_processing(stream, output_path, run),
        3,
    )
    processed_df = spark.read.schema(clean_and_mask(reviews_df).schema).parquet(
        output_path
    )
    return processed_df.select(*PROCESSED_REVIEW_COLUMNS)


def stream_mask_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask person records as they arrive, producing the same results as the batch job."""
    lake, run = _create_stream_run(spark)
    people_df = read_table(spark, data_dir, "people")
    output_path = lake.processed("live_people")
    replay_table(
        people_df,
        "people",
        lambda stream: people.start_masking(stream, output_path, run),
    )
    return spark.read.parquet(output_path).select(*MASKED_PERSON_COLUMNS)


def stream_people_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order revisions and return the latest pseudonymised record for each person."""
    lake, run = _create_stream_run(spark)
    people_df = read_table(spark, data_dir, "people")
    output_path = lake.processed("live_current_people")
    replay_table(
        people_df,
        "people",
        lambda stream: people.start_current_persons(stream, output_path, run),
        3,
    )
    current_df = KeyedTable(spark, output_path).read()
    return current_df.select(
        "person_id", "revision", "updated_at", "nome", "email", "n_revisions"
    )


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review feed, returning each message once with its status and, if valid, typed fields."""
    lake, run = _create_stream_run(spark)
    output_path = lake.processed("feed_reviews")
    quarantine_path = lake.quarantine("feed_messages")
    replay_table(
        read_table(spark, data_dir, "feed_records"),
        "feed_records",
        lambda stream: feeds.start_feed_ingest(
            stream, output_path, quarantine_path, run
        ),
    )
    valid_df = read_batches(spark, output_path).withColumn("verdict", lit(OK))
    return valid_df.unionByName(
        read_batches(spark, quarantine_path), allowMissingColumns=True
    ).select("sequence_no", "verdict", *(field.name for field in REVIEW_MESSAGE_SCHEMA))


def stream_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of dropped rows and of each class per origin and review date."""
    lake, run = _create_stream_run(spark)
    reviews_df = read_table(spark, data_dir, "reviews")
    output_path = lake.curated("live_class_counts")
    replay_table(
        reviews_df,
        "reviews",
        lambda stream: reviews.start_class_counts(stream, output_path, run),
    )
    return KeyedTable(spark, output_path).read()


def stream_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate samples that arrive at most one hour late into five-minute windows."""
    lake, run = _create_stream_run(spark)
    output_path = lake.curated("live_metric_windows")
    late_points_path = lake.quarantine("late_points")
    replay_table(
        read_table(spark, data_dir, "metric_points"),
        "metric_points",
        lambda stream: metrics.start_metric_windows(
            stream, output_path, late_points_path, run
        ),
    )
    return metrics.read_windows(KeyedTable(spark, output_path))


def stream_alarm_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed-task alarm notifications: one when a job starts failing and one on recovery."""
    lake, run = _create_stream_run(spark)
    outbox_path = lake.logs("live_alarm_outbox")
    missed_points_path = lake.quarantine("missed_points")
    alarm = LiveAlarm(lake.checkpoint("alarm_state"), outbox_path, missed_points_path)
    points_df = read_table(spark, data_dir, "metric_points")
    replay_table(points_df, "metric_points", lambda stream: alarm.start(stream, run))
    alarm.close(spark)
    return read_batches(spark, alarm.outbox).select(
        "resource_name",
        "period_start",
        "new_state",
        zeroifnull("observed").alias("failed_tasks"),
    )


def stream_silence_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each origin reached 24 hours without data and when it resumed.

    A final empty batch runs after the replay with the clock set to ``REPORT_TIME``, so the alarm
    also fires for origins that have become inactive by then.
    """
    lake, run = _create_stream_run(spark)
    state_path = lake.checkpoint("silence_state")
    outbox_path = lake.logs("silence_outbox")
    alarm = SilenceAlarm(state_path, outbox_path, clock=lambda: REPORT_TIME)
    arrivals_df = read_table(spark, data_dir, "reviews").select(
        alarm.source, alarm.arrival
    )
    drained_stream = replay_table(
        arrivals_df, "reviews", lambda stream: alarm.start(stream, run)
    )
    await_queries(alarm.start(drained_stream, run))
    return spark.read.parquet(alarm.outbox)


def stream_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming reviews with a saved model trained on earlier reviews."""
    lake, run = _create_stream_run(spark)
    reviews_df = read_review_texts(spark, data_dir)
    model_path = lake.curated(TEXT_MODEL)
    output_path = lake.curated("live_predictions")
    train_df = filter_by_landing_time(reviews_df, until=TRAINING_CUT_OFF)
    publish_text_model(train_df, stop_words(spark, data_dir), model_path, LOGISTIC)
    replay_table(
        filter_by_landing_time(reviews_df, since=TRAINING_CUT_OFF),
        "reviews",
        lambda stream: reviews.start_scoring(stream, model_path, output_path, run),
    )
    return spark.read.parquet(output_path)


def batch_and_stream_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine per-film sentiment counts from the nightly view and an overlapping live view."""
    lake, run = _create_stream_run(spark)
    reviews_df = read_table(spark, data_dir, "reviews")
    live_view_path = lake.curated("live_title_counts")
    batch_view_path = lake.curated("title_counts")
    batch_view = KeyedTable(spark, batch_view_path)
    views.write_batch_view(reviews_df, batch_view, NIGHTLY_CUT_OFFS[-1])
    replay_table(
        filter_by_landing_time(reviews_df, since=LIVE_VIEW_START),
        "reviews",
        lambda stream: views.start_live_view(
            stream, live_view_path, run, batch_view_path
        ),
    )
    return views.build_serving_view(batch_view, KeyedTable(spark, live_view_path))
