"""Load cutoffs and reference dates for age calculations in the built-in queries."""

from collections.abc import Iterator
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarn.functions.clock import in_time_range

REPORT_DAY = date(2024, 3, 4)
REPORT_TIME = datetime(2024, 3, 4)
NEW_YEAR = datetime(2024, 1, 1)
MONTHLY_CUT_OFFS = (NEW_YEAR, datetime(2024, 2, 1))
NIGHTLY_CUT_OFFS = (datetime(2024, 2, 1, 3), datetime(2024, 3, 1, 3))
LIVE_VIEW_START = datetime(2024, 2, 28)
TRAINING_CUT_OFF = datetime(2024, 2, 15)
FIRST_LOAD_CUT_OFF = datetime(2024, 2, 15)
BACKFILL_WEEK = (date(2024, 2, 8), date(2024, 2, 14))


def filter_by_landing_time(
    df: DataFrame, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Return rows with ``landed_at`` between ``since`` (inclusive) and ``until`` (exclusive)."""
    return df.filter(in_time_range(col("landed_at"), since, until))


def split_monthly_loads(df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Split rows into loads 1 to 3 by landing time: before 2024, January 2024, and later."""
    for load_no, bounds in enumerate(
        pairwise([None, *MONTHLY_CUT_OFFS, None]), start=1
    ):
        yield load_no, filter_by_landing_time(df, *bounds)
