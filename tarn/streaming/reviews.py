"""Streaming jobs for reviews: loading the processed layer, running counts and model scoring."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.clock import DATE_PARTITION_COLUMNS, date_partition_values
from tarn.functions.reviews import is_complete, landed_on, review_date
from tarn.ml.text_model import score_text
from tarn.operators.cleaning import clean_and_mask
from tarn.operators.masking import (
    PERSONAL_DATA_POLICY,
    DEFAULT_MASK_OPTIONS,
    MaskOptions,
    Policy,
)
from tarn.operators.quality import class_counts
from tarn.streaming.runs import StreamRun


def start_processing(
    reviews: DataFrame,
    target: str,
    run: StreamRun,
    policy: Policy = PERSONAL_DATA_POLICY,
    options: MaskOptions = DEFAULT_MASK_OPTIONS,
) -> StreamingQuery:
    """Append complete reviews, cleaned and masked, to a layer partitioned by landing date."""
    processed = clean_and_mask(reviews, policy, options).withColumns(
        date_partition_values(landed_on())
    )
    return run.append_to(processed, target, DATE_PARTITION_COLUMNS)


def start_class_counts(
    reviews: DataFrame, target: str, run: StreamRun
) -> StreamingQuery:
    """Upsert total, dropped and per-class row counts by origin and review date into a keyed table.

    There is no watermark, since a review must update its date's counts however late it arrives.
    The state holds one small row per origin and date.
    """
    counts = reviews.groupBy("origin", review_date().alias("review_date")).agg(
        count("*").alias("n_rows"),
        count_if(~is_complete()).alias("n_dropped"),
        *class_counts()
    )
    return run.upsert_into(counts, target, ["origin", "review_date"])


def start_scoring(
    reviews: DataFrame, model_path: str, target: str, run: StreamRun
) -> StreamingQuery:
    """Score incoming reviews with a saved model, without refitting, and append the predictions."""
    scored = score_text(PipelineModel.load(model_path), reviews)
    return run.append_to(
        scored.select("record_id", "sentiment", "p_positive", "predicted"), target
    )
