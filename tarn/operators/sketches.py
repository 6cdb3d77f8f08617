"""Bounded-memory approximations of aggregates that would otherwise shuffle every value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tarn.sources.scratch import stage

# 2**15 HyperLogLog registers: a standard error of about 0.6%.
LOG_REGISTERS = 15
N_MERGE_BUCKETS = 64


def sketch_merge_bucket() -> Column:
    """Return a grouping key for merging map-side sketches in parallel before the final merge."""
    return (spark_partition_id() % N_MERGE_BUCKETS).alias("_lane")


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable distinct-count sketch.

    Values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), LOG_REGISTERS)


def find_frequent_values(df: DataFrame, name: str, min_share: float) -> DataFrame:
    """Return (name, approx_count, n_total) for values making up at least ``min_share`` of a column.

    Values below half that share are never reported. ``n_total`` is exact, and the error in each
    count is at most a quarter of ``min_share * n_total``: a tenth from truncating each bucket's
    top-k list, and less than 3.5 / 30 from the frequent-items sketch itself.
    """
    top_k = round(10 / min_share)
    max_items_tracked = round(30 / min_share)
    bucket_stats = (
        df.select(col(name).alias("value"))
        .dropna()
        .groupBy(sketch_merge_bucket())
        .agg(
            count("*").alias("n_values"),
            expr(f"approx_top_k(value, {top_k}, {max_items_tracked})").alias("top"),
        )
    )
    # Encode each bucket's size as the count of a null sentinel item to scan the input only once.
    size_item = struct(lit(None).alias("item"), col("n_values").alias("count"))
    counts = (
        bucket_stats.select(inline(concat("top", array(size_item))))
        .groupBy("item")
        .agg(F.sum("count").alias("approx_count"))
    )
    counts = stage(counts, "frequent-values")
    n_total = counts.filter(col("item").isNull()).select("approx_count").scalar()
    return counts.select(
        col("item").alias(name), "approx_count", n_total.alias("n_total")
    ).filter(
        col(name).isNotNull()
        & (col("approx_count") >= 0.75 * min_share * col("n_total"))
    )
