"""Data quality profiles of raw tables, computed before any rows are filtered out."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tarn.functions.names import column
from tarn.functions.numbers import percent
from tarn.functions.reviews import (
    is_complete,
    is_late,
    is_negative,
    is_positive,
    landed_on,
)
from tarn.operators.sketches import distinct_sketch, sketch_merge_bucket
from tarn.session import create_small_dataframe


def null_profile(rows: DataFrame) -> DataFrame:
    """Compute null counts and percentages in one scan, omitting columns without nulls."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            count_if(column(name).isNull()).alias("n_null"),
        )
        for ordinal, name in enumerate(rows.columns, start=1)
    )
    return (
        rows.agg(array(*column_stats).alias("columns"), count("*").alias("n_rows"))
        .select(inline("columns"), "n_rows")
        .filter(col("n_null") > 0)
        .withColumn("null_pct", percent(col("n_null"), col("n_rows")))
    )


def has_null(column_names: Sequence[str]) -> Column:
    """Check whether any given column is null. Unlike ``dropna``, treat NaN as a valid value."""
    return reduce(or_, (column(name).isNull() for name in column_names))


def null_columns(column_names: Sequence[str]) -> Column:
    """Return the names of the columns that are null in each row, in the order given."""
    return array_compact(
        array(*(when(column(name).isNull(), name) for name in column_names))
    )


def distinct_estimates(rows: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count(column(name)).alias("n_filled"),
            distinct_sketch(column(name)).alias("sketch"),
        )
        for name in rows.columns
    )
    bucket_stats = rows.groupBy(sketch_merge_bucket()).agg(
        array(*column_stats).alias("columns")
    )
    # An empty table produces no buckets, so add zero counts to keep every column in the result.
    zero_counts = create_small_dataframe(
        rows.sparkSession,
        [(name, 0) for name in rows.columns],
        "column_name STRING, n_filled BIGINT",
    )
    return (
        bucket_stats.select(inline("columns"))
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("n_filled").alias("n_filled"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def class_counts() -> list[Column]:
    """Build the n_positive, n_negative and n_other aggregates, counting only complete reviews."""
    conditions = {
        "n_positive": is_positive(),
        "n_negative": is_negative(),
        "n_other": ~is_positive() & ~is_negative(),
    }
    return [
        count_if(is_complete() & cond).alias(name) for name, cond in conditions.items()
    ]


def completeness_counts() -> list[Column]:
    """Build the n_rows, n_null_review, n_null_sentiment and n_kept aggregates."""
    return [
        count("*").alias("n_rows"),
        count_if(col("review").isNull()).alias("n_null_review"),
        count_if(col("sentiment").isNull()).alias("n_null_sentiment"),
        count_if(is_complete()).alias("n_kept"),
    ]


def compute_class_balance(reviews: DataFrame) -> DataFrame:
    """Return a single row with the number of complete reviews and their class distribution."""
    n_positive = col("n_positive")
    n_negative = col("n_negative")
    return reviews.agg(
        count("*").alias("n_raw"),
        count_if(is_complete()).alias("n_kept"),
        *class_counts(),
        count_distinct(when(is_complete(), col("sentiment"))).alias("n_classes"),
    ).withColumn("positive_pct", percent(n_positive, n_positive + n_negative))


def compute_daily_quality(reviews: DataFrame) -> DataFrame:
    """Compute null, class, late-arrival and redelivery counts per origin and landing date.

    Redeliveries are a day's rows with a review id minus its first deliveries. Each id's first
    delivery is found with a map-side minimum, so frequently redelivered ids do not cause skew.
    """
    join_keys = ["origin", "landed_on"]
    counts = reviews.groupBy("origin", landed_on().alias("landed_on")).agg(
        *completeness_counts(),
        *class_counts(),
        count_if(is_late()).alias("n_late"),
        count("review_id").alias("n_identified"),
    )
    first_delivery_counts = (
        reviews.filter(col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.min(struct("landed_at", "record_id", "origin")).alias("first"))
        .select("first.*")
        .groupBy("origin", landed_on().alias("landed_on"))
        .agg(count("*").alias("n_first"))
    )
    return counts.join(first_delivery_counts, join_keys, "left").select(
        *join_keys,
        "n_rows",
        "n_null_review",
        "n_null_sentiment",
        "n_kept",
        percent(col("n_rows") - col("n_kept"), col("n_rows")).alias("dropped_pct"),
        "n_positive",
        "n_negative",
        "n_late",
        (col("n_identified") - zeroifnull("n_first")).alias("n_redelivered"),
    )
