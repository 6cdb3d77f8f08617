"""Streaming ingestion of JSON feeds with at-least-once delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tarn.operators.feeds import OK, REVIEW_MESSAGE_SCHEMA, FeedField, parse_messages
from tarn.session import cached
from tarn.streaming.redeliveries import deduplicate_stream
from tarn.streaming.runs import StreamRun, write_batch


def start_feed_ingest(
    records: DataFrame,
    target: str,
    quarantine: str,
    run: StreamRun,
    feed: str = "reviews",
    schema: Sequence[FeedField] = REVIEW_MESSAGE_SCHEMA,
) -> StreamingQuery:
    """Append a feed's valid messages as typed rows, and quarantine invalid ones with their payload.

    Messages are deduplicated no matter how often or how late they are redelivered.
    """
    messages = deduplicate_stream(
        records.filter(col("feed") == feed).drop("feed"), ["sequence_no"]
    )
    is_valid = col("verdict") == OK

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(
                batch_df.filter(is_valid).drop("payload", "verdict"), target, batch_id
            )
            invalid_messages = batch_df.filter(~is_valid).select(
                *messages.columns, "verdict"
            )
            write_batch(invalid_messages, quarantine, batch_id)

    return run.for_each_batch(parse_messages(messages, schema), process_batch)
