"""Time arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, floor, lit, month, when, year

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
DATE_PARTITION_COLUMNS = ("year", "month", "day")

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit(value)`` would apply the system time zone."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def seconds_interval(seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds."""
    return expr("INTERVAL '1' SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (end - start).cast("bigint")


def epoch_seconds(ts: Column) -> Column:
    """Return Unix epoch seconds, rounded down. Counting from year 1 also floors pre-1970 values."""
    return (
        seconds_between(timestamp_ntz_literal(datetime.min), ts)
        - (_EPOCH - datetime.min).days * DAY_SECONDS
    )


def period_number(ts: Column, period_seconds: Column | int) -> Column:
    """Return the sequential index of the epoch-aligned period containing ``ts``."""
    return floor(epoch_seconds(ts) / period_seconds)


def period_start(period_index: Column, period_seconds: Column | int) -> Column:
    """Return the start timestamp of the period at ``period_index``."""
    return timestamp_ntz_literal(_EPOCH) + seconds_interval(
        period_index * period_seconds
    )


def in_time_range(ts: Column, since: datetime | None, until: datetime | None) -> Column:
    """Check whether ``since <= ts < until``. None leaves that side unbounded."""
    condition = lit(True)
    if since is not None:
        condition &= ts >= timestamp_ntz_literal(since)
    if until is not None:
        condition &= ts < timestamp_ntz_literal(until)
    return condition


def try_parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, returning null for invalid values such as 30 February or year 0."""
    return when(~text.startswith("0000"), text.try_cast("timestamp_ntz"))


def date_partition_values(day: Column) -> dict[str, Column]:
    """Return the year, month and day partition columns for a date."""
    return dict(zip(DATE_PARTITION_COLUMNS, (year(day), month(day), dayofmonth(day))))
