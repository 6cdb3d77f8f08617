"""Data freshness checks that detect gaps in a source's arrivals."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, lead, unix_date

from tarn.functions.clock import (
    DAY_SECONDS,
    timestamp_ntz_literal,
    period_number,
    seconds_interval,
    seconds_between,
)
from tarn.functions.object_keys import is_raw
from tarn.operators.gaps import fill_gaps, zero_fill_gaps


def compute_daily_freshness(
    df: DataFrame, source_col: str, arrival_col: str
) -> DataFrame:
    """Compute daily freshness per source, from its first arrival through the last day in ``df``."""
    daily_arrivals = df.groupBy(
        source_col, col(arrival_col).cast("date").alias("day")
    ).agg(count("*").alias("n_arrivals"), F.max(arrival_col).alias("last_arrival"))
    last_day = unix_date(df.agg(F.max(arrival_col)).scalar().cast("date"))
    days_since_arrival = col("steps_since")
    return fill_gaps(daily_arrivals, [source_col], unix_date("day"), last_day).select(
        source_col,
        date_add("day", days_since_arrival).alias("check_day"),
        zero_fill_gaps("n_arrivals"),
        (days_since_arrival > 0).alias("breaching"),
        "last_arrival",
        days_since_arrival.alias("silent_days"),
    )


def find_arrival_gaps(
    df: DataFrame,
    source_col: str,
    arrival_col: str,
    until: datetime,
    max_gap_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Find each source's arrival gaps over ``max_gap_seconds``, including an open gap to ``until``.

    Such a gap cannot fit inside a period of ``max_gap_seconds``, so arrivals are pre-aggregated
    map-side to the first and last of each period. A source's window then has one row per period.
    """
    periods = df.groupBy(
        source_col, period_number(col(arrival_col), max_gap_seconds)
    ).agg(F.min(arrival_col).alias("first"), F.max(arrival_col).alias("gap_start"))
    next_arrival = lead("first").over(Window.partitionBy(source_col).orderBy("first"))
    start, end = col("gap_start"), col("gap_end")
    return (
        periods.withColumns(
            {
                "gap_end": coalesce(next_arrival, timestamp_ntz_literal(until)),
                "still_open": next_arrival.isNull(),
            }
        )
        .filter(end - start > seconds_interval(max_gap_seconds))
        .select(
            source_col,
            start,
            end,
            seconds_between(start, end).alias("gap_seconds"),
            "still_open",
        )
    )


def find_raw_layer_arrival_gaps(objects: DataFrame, check_time: datetime) -> DataFrame:
    """Find gaps of over 24 hours with no new object or version in a bucket's raw layer."""
    key = col("object_key")
    arrivals = objects.filter(
        is_raw(key)
        & ~key.endswith("/")
        & (col("created_at") < timestamp_ntz_literal(check_time))
    )
    return find_arrival_gaps(arrivals, "bucket_name", "created_at", check_time)
