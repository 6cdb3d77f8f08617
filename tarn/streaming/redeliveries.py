"""Deduplication for streams with at-least-once delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tarn.functions.names import unique_column_name


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key across batches and restarts. Rows never leave the JVM.

    A duplicate may arrive at any time, so the state retains every key (and only keys) indefinitely.
    Streaming ``dropDuplicates`` has no map-side step and would shuffle all copies of a row to one
    task. To avoid that skew, rows are first deduplicated by key and input partition.
    """
    partition_id_col = unique_column_name(stream, "_reader")
    return (
        stream.withColumn(partition_id_col, spark_partition_id())
        .dropDuplicates([*key, partition_id_col])
        .drop(partition_id_col)
        .dropDuplicates(list(key))
    )
