"""Shared predicates and derived columns for review records."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from tarn.functions.clock import DAY_SECONDS, seconds_interval

NEGATIVE = "negative"
POSITIVE = "positive"
# Class labels are indices into this tuple, so class 1 is always positive.
SENTIMENTS = (NEGATIVE, POSITIVE)


def is_complete() -> Column:
    """Check whether review and sentiment are both non-null. Empty strings count as present."""
    return col("review").isNotNull() & col("sentiment").isNotNull()


def is_trainable() -> Column:
    """Check whether the row is complete and labelled exactly 'positive' or 'negative'."""
    return is_complete() & col("sentiment").isin(*SENTIMENTS)


def is_positive() -> Column:
    """Check whether the sentiment is exactly 'positive'."""
    return col("sentiment") == POSITIVE


def is_negative() -> Column:
    """Check whether the sentiment is exactly 'negative'."""
    return col("sentiment") == NEGATIVE


def is_late() -> Column:
    """Check whether the row landed over 24 hours after posting; null if ``posted_at`` is null."""
    return col("landed_at") > col("posted_at") + seconds_interval(DAY_SECONDS)


def landed_on() -> Column:
    """Return the date the row was ingested into the raw layer."""
    return col("landed_at").cast("date")


def review_date() -> Column:
    """Return the posting date, falling back to the landing date if ``posted_at`` is null."""
    return coalesce("posted_at", "landed_at").cast("date")


def sentiment_from_stars(min_stars: Column | int) -> Column:
    """Return the baseline prediction: positive if ``stars >= min_stars``, otherwise negative."""
    return when(col("stars") >= min_stars, POSITIVE).otherwise(NEGATIVE)
