"""Running aggregates and row numbering for skewed keys that are too large for one task.

A standard window sends all rows of a key to one task. These operators produce the same results
while splitting each key into bounded chunks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
)

from tarn.sources.scratch import checkpoint

BLOCK_ROWS = 8_192

Aggregate = tuple[Callable[[str], Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_preceding_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Aggregate
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, excluding the current row.

    Each aggregate pairs ``F.sum``, ``F.min`` or ``F.max`` with a value expression; the result is
    null if no preceding row has a value. ``order`` must be unique within a key and end in an
    integer column, such as a line number, used to split the key into blocks. Blocks are aggregated
    map-side, then scanned independently, each from a seed row that aggregates all preceding blocks.
    """
    *leading_cols, seq_col = order
    block_cols = [*leading_cols, "_block"]
    inputs = df.withColumn("_block", floor(col(seq_col) / BLOCK_ROWS)).withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}

    preceding_blocks = _preceding_rows_frame(
        Window.partitionBy(*keys).orderBy(*block_cols)
    )
    seeds = (
        inputs.groupBy(*keys, *block_cols)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(preceding_blocks) for name, expr in agg_exprs.items()}
        )
        .dropna(how="all", subset=list(agg_exprs))
    )

    # A seed's null seq_col sorts it first in its block and distinguishes it from input rows.
    preceding_rows = _preceding_rows_frame(
        Window.partitionBy(*keys, *block_cols).orderBy(asc_nulls_first(seq_col))
    )
    return (
        inputs.unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(preceding_rows) for name, expr in agg_exprs.items()}
        )
        .filter(col(seq_col).isNotNull())
        .drop("_block")
    )


def number_rows(
    df: DataFrame, name: str, order: Sequence[Column | str], day: str | None = None
) -> DataFrame:
    """Add 1-based row numbers in ``order``, restarting for each date in the ``day`` column.

    Rows are range-partitioned and sorted across tasks, and the result preserves partition order.
    Range boundaries are sampled, so the sorted rows are checkpointed before they are counted.
    """
    day_cols = [day] if day else []
    sorted_df = checkpoint(
        df.orderBy(*day_cols, *order).withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    running_count = F.sum("_n_rows").over(
        Window.partitionBy(*day_cols).orderBy("_range")
    )
    # Safe to broadcast at any input size: at most one row per sort partition plus one per day.
    offsets = (
        sorted_df.groupBy(*day_cols, "_range")
        .agg(count("*").alias("_n_rows"), F.max("_place").alias("_last_place"))
        .select(
            *day_cols, "_range", (running_count - col("_last_place")).alias("_shift")
        )
    )
    return sorted_df.join(broadcast(offsets), [*day_cols, "_range"]).select(
        *df.columns, (col("_place") + col("_shift")).alias(name)
    )
