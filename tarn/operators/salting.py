"""Salted joins and aggregations that distribute skewed keys across tasks.

Each row's salt is a hash of its identifier. Lookup rows are replicated only for the salts present
for their key, so rare keys avoid replication and hot keys are replicated at most ``N_SALTS`` times.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tarn.functions.names import unique_column_name
from tarn.operators.ordered import Aggregate

N_SALTS = 256


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash ``cols`` to a bucket number in the range ``[0, n_buckets)``."""
    return pmod(xxhash64(*cols), lit(n_buckets))


def sample_by_hash(df: DataFrame, hash_col: str, n_rows: int) -> DataFrame:
    """Deterministically sample the ``n_rows`` rows with the lowest values of a unique 64-bit hash.

    A plain limit would send ``n_rows`` rows from every task to a single task. Hashes are uniformly
    distributed, so the input can first be filtered down to a safe multiple of the sample size.
    """
    fraction = min((2 * n_rows + 100) / max(df.count(), 1), 1)
    return (
        df.filter(col(hash_col) <= (fraction - 0.5) * 2.0**64)
        .orderBy(hash_col)
        .limit(n_rows)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join to a ``lookup`` of any size with few rows per key.

    ``salt_by`` names a column whose values vary among rows with the same join key.
    """
    salt_col = unique_column_name(df, "_salt")
    salted = df.withColumn(salt_col, hash_bucket(N_SALTS, salt_by))
    salted_lookup = salted.select(*keys, salt_col).distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, salt_col], how).drop(salt_col)


def with_group_totals(
    input_df: DataFrame, keys: Sequence[str], salt_by: str, **aggs: Aggregate
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by non-null ``keys``.

    Each aggregate pairs a function (``F.sum``, ``F.min``, ``F.max`` or ``F.bit_xor``) with a value.
    """
    salt_col = unique_column_name(input_df, "_salt")
    salted = input_df.withColumn(salt_col, hash_bucket(N_SALTS, salt_by))
    key_window = Window.partitionBy(*keys)
    group_totals = (
        salted.groupBy(*keys, salt_col)
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()))
        .withColumns(
            {name: agg_fn(name).over(key_window) for name, (agg_fn, _) in aggs.items()}
        )
    )
    return salted.join(group_totals, [*keys, salt_col]).drop(salt_col)
