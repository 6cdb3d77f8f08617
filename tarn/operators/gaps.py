"""Gap filling for time series already aggregated to one row per day or period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tarn.session import SHUFFLE_PARTITIONS_SETTING

# Fill gaps in chunks across tasks, because one outlier date can create a decades-long gap.
PIECE_STEPS = 4_096


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    step: Column,
    last_step: Column | None = None,
) -> DataFrame:
    """Forward-fill missing steps, recording the offset from the original row in ``steps_since``.

    ``step`` is an integer that is unique per key. Original rows have ``steps_since`` 0. A key's
    last row is filled through ``last_step``, if given. A key has at most one row per step, so its
    window partition is bounded by the time range, regardless of the raw row count.
    """
    next_step = lead(step).over(Window.partitionBy(*keys).orderBy(step))
    n_missing = coalesce(next_step - 1, step if last_step is None else last_step) - step
    chunk_end = least(col("_piece") + (PIECE_STEPS - 1), col("_n_empty"))
    return (
        series.withColumn("_n_empty", n_missing)
        .withColumn("_piece", explode(sequence(lit(0), "_n_empty", lit(PIECE_STEPS))))
        .repartition(
            int(series.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)),
            *keys,
            "_piece",
        )
        .withColumn("steps_since", explode(sequence("_piece", chunk_end)))
        .drop("_n_empty", "_piece")
    )


def zero_fill_gaps(amount: str) -> Column:
    """Return the ``amount`` column, set to 0 on rows generated by :func:`fill_gaps`."""
    return when(col("steps_since") == 0, col(amount)).otherwise(0).alias(amount)
