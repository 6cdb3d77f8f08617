"""Skew-aware join between a large DataFrame and a lookup table with one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

BROADCAST_BYTES = 64 << 20
# Estimated size of a lookup row's fixed-width values plus its hash table entry.
ROW_BYTES = 128
HOT_KEY_BYTES = 1_024
# Broadcast limit multiplier: a larger broadcast is worthwhile when it avoids shuffling full text.
TEXT_BROADCAST_FACTOR = 8


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    weight: str,
    how: str = "inner",
    room: int = 1,
) -> DataFrame:
    """Inner- or left-join a lookup table, broadcasting at most ``room * BROADCAST_BYTES`` bytes.

    ``lookup`` is a materialized table with fixed-width non-key columns; its ``weight`` column
    estimates each key's row count in ``df``. A lookup within the limit is broadcast in full.
    Otherwise only hot keys are broadcast: fewer than n keys can each exceed 1/n of the total
    weight, and n is chosen to fit the limit. The remaining, unskewed keys use a shuffle join.
    """
    key_bytes = octet_length(col(key).cast("string"))
    lookup_bytes, total_weight = lookup.agg(
        F.sum(key_bytes + ROW_BYTES), F.sum(weight)
    ).first()
    if (lookup_bytes or 0) <= room * BROADCAST_BYTES:
        return df.join(broadcast(lookup), key, how)

    max_hot_keys = BROADCAST_BYTES / (HOT_KEY_BYTES + ROW_BYTES)
    is_hot = (col(weight) > total_weight / max_hot_keys) & (key_bytes <= HOT_KEY_BYTES)
    hot_lookup = broadcast(lookup.filter(is_hot))
    cold_rows = df.join(hot_lookup, key, "left_anti")
    return df.join(hot_lookup, key).unionByName(
        cold_rows.join(lookup.filter(~is_hot), key, how)
    )
