"""Streaming jobs for personal records. PII is masked before it reaches state stores or sinks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tarn.operators.masking import (
    PERSONAL_DATA_POLICY,
    DEFAULT_MASK_OPTIONS,
    MaskOptions,
    Policy,
    mask_columns,
)
from tarn.streaming.redeliveries import deduplicate_stream
from tarn.streaming.runs import StreamRun


def start_masking(
    people: DataFrame,
    target: str,
    run: StreamRun,
    policy: Policy = PERSONAL_DATA_POLICY,
    options: MaskOptions = DEFAULT_MASK_OPTIONS,
) -> StreamingQuery:
    """Append every incoming record, applying the same masking as the batch job."""
    return run.append_to(mask_columns(people, policy, options), target)


def start_current_persons(
    people: DataFrame,
    target: str,
    run: StreamRun,
    policy: Policy = PERSONAL_DATA_POLICY,
    options: MaskOptions = DEFAULT_MASK_OPTIONS,
) -> StreamingQuery:
    """Upsert each person's highest revision and distinct revision count into a keyed table.

    Both are held in streaming state, so a batch writes only the people it changes and reads no others.
    """
    revisions = deduplicate_stream(
        mask_columns(people, policy, options), ["person_id", "revision"]
    )
    latest_revisions = (
        revisions.groupBy("person_id")
        .agg(
            max_by(struct("*"), "revision").alias("row"),
            count("*").alias("n_revisions"),
        )
        .select("row.*", "n_revisions")
    )
    return run.upsert_into(latest_revisions, target, ["person_id"])
