"""Per-film sentiment counts served from a nightly batch view plus a live view of the stream."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.clock import (
    HOUR_SECONDS,
    timestamp_ntz_literal,
    period_number,
    period_start,
)
from tarn.functions.reviews import is_complete, is_negative, is_positive
from tarn.sources.keyed_table import KeyedTable
from tarn.streaming.runs import BATCH_COLUMN, StreamRun, add_batch_totals

_COUNT_COLUMNS = ("n_rows", "n_positive", "n_negative")
_LIVE_VIEW_KEY = ("title_id", "landed_hour")


def _prepare_review_counts(reviews: DataFrame) -> DataFrame:
    hour = period_start(period_number(col("landed_at"), HOUR_SECONDS), HOUR_SECONDS)
    return reviews.filter(is_complete() & col("title_id").isNotNull()).select(
        "title_id",
        hour.alias("landed_hour"),
        lit(1).alias("n_rows"),
        is_positive().cast("int").alias("n_positive"),
        is_negative().cast("int").alias("n_negative"),
    )


def _sum_counts(df: DataFrame, *key: str) -> DataFrame:
    return df.groupBy(*key).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def write_batch_view(reviews: DataFrame, view: KeyedTable, cutoff: datetime) -> None:
    """Store counts of reviews landed before the hour-aligned ``cutoff``, along with the cutoff."""
    if cutoff != cutoff.replace(minute=0, second=0, microsecond=0):
        raise ValueError(
            "The live view counts by the hour, so the cut-off must be a full hour"
        )
    if cutoff.isoformat() < view.progress().get("cut_off", ""):
        raise ValueError(
            "The live view drops covered hours, so the cut-off cannot move back"
        )
    counts = _sum_counts(
        _prepare_review_counts(
            reviews.filter(col("landed_at") < timestamp_ntz_literal(cutoff))
        ),
        "title_id",
    )
    view.replace(
        view.n_loads() + 1, counts, ["title_id"], {"cut_off": cutoff.isoformat()}
    )


def _is_at_or_after_cutoff(cutoff: str) -> Column:
    return col("landed_hour") >= timestamp_ntz_literal(datetime.fromisoformat(cutoff))


def start_live_view(
    reviews: DataFrame, target: str, run: StreamRun, batch_view_path: str | None = None
) -> StreamingQuery:
    """Maintain a keyed table of counts per film, landing hour and micro-batch.

    Hourly counts let the batch view's cutoff advance without restarting the stream. If
    ``batch_view_path`` is given, the next micro-batch prunes the hours that the batch view covers.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        live_view = KeyedTable(batch_df.sparkSession, target)
        add_batch_totals(
            _sum_counts(batch_df, *_LIVE_VIEW_KEY), live_view, _LIVE_VIEW_KEY, batch_id
        )
        batch_view_progress = (
            KeyedTable(batch_df.sparkSession, batch_view_path).progress()
            if batch_view_path
            else {}
        )
        if batch_view_progress.get("cut_off", "") > live_view.progress().get(
            "cut_off", ""
        ):
            retained = live_view.read().filter(
                _is_at_or_after_cutoff(batch_view_progress["cut_off"])
            )
            # A negative load ID never collides with a batch ID.
            live_view.replace(
                -live_view.n_loads(),
                retained,
                [*_LIVE_VIEW_KEY, BATCH_COLUMN],
                batch_view_progress,
            )

    return run.for_each_batch(_prepare_review_counts(reviews), process_batch)


def build_serving_view(batch_view: KeyedTable, live_view: KeyedTable) -> DataFrame:
    """Merge the batch view with live counts from the cutoff onward, avoiding double counting."""
    batch_counts = batch_view.read().withColumnRenamed("n_rows", "n_batch")
    live_counts = live_view.read().withColumnRenamed("n_rows", "n_live")
    is_live_only = _is_at_or_after_cutoff(batch_view.progress()["cut_off"])
    return (
        batch_counts.unionByName(
            live_counts.filter(is_live_only), allowMissingColumns=True
        )
        .groupBy("title_id")
        .agg(
            *(
                F.sum(zeroifnull(name)).alias(name)
                for name in ("n_batch", "n_live", "n_positive", "n_negative")
            )
        )
    )
