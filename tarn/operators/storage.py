"""Volume and retention reports from a storage listing. The objects are never read or modified."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tarn.functions.numbers import ratio_or_null
from tarn.functions.object_keys import layer_of
from tarn.operators.gaps import fill_gaps, zero_fill_gaps

KEEP = "KEEP"
EXPIRE = "EXPIRE"
# Storage classes, ordered from the warmest tier to the coldest.
STORAGE_CLASSES = ("STANDARD", "STANDARD_IA", "GLACIER")
LOG_RETENTION_DAYS = 30


@dataclass(frozen=True)
class RetentionRule:
    """A lifecycle rule that expires or transitions objects under ``prefix`` at ``min_age_days``."""

    prefix: str
    min_age_days: int
    action: str

    def __post_init__(self) -> None:
        if self.action not in (*STORAGE_CLASSES, EXPIRE):
            raise ValueError(f"action must be {EXPIRE} or one of {STORAGE_CLASSES}")

    @property
    def severity(self) -> int:
        """Precedence when several rules apply: expiration ranks highest, then colder tiers."""
        return (*STORAGE_CLASSES, EXPIRE).index(self.action)


LAYER_RULES = (
    RetentionRule("raw/", 90, "GLACIER"),
    RetentionRule("raw/", 365, EXPIRE),
    RetentionRule("processed/", 60, "STANDARD_IA"),
    RetentionRule("logs/", LOG_RETENTION_DAYS, EXPIRE),
)


def retention_action(as_of: date, rules: Sequence[RetentionRule]) -> Column:
    """Return an object's action on ``as_of``, or KEEP if no rule applies or its age is unknown."""
    age = datediff(lit(as_of), col("created_at").cast("date"))
    key = col("object_key")
    actions = (
        when(key.startswith(rule.prefix) & (age >= rule.min_age_days), rule.action)
        for rule in sorted(rules, key=lambda rule: rule.severity, reverse=True)
    )
    return coalesce(*actions, lit(KEEP))


def pending_action(as_of: date, rules: Sequence[RetentionRule]) -> Column:
    """Return :func:`retention_action` for expirations and moves to a colder tier, else null."""
    action = retention_action(as_of, rules)

    def get_tier(storage_class: Column) -> Column:
        return zeroifnull(array_position(lit(list(STORAGE_CLASSES)), storage_class))

    return when(
        (action == EXPIRE) | (get_tier(action) > get_tier(col("storage_class"))), action
    )


def preview_retention(
    objects: DataFrame,
    as_of: date,
    rules: Sequence[RetentionRule] = LAYER_RULES,
    horizon_days: int = 30,
) -> DataFrame:
    """Count objects, bytes and upcoming action changes per bucket, layer and retention action."""
    current = retention_action(as_of, rules)
    upcoming = retention_action(as_of + timedelta(horizon_days), rules)
    return objects.groupBy(
        "bucket_name",
        layer_of(col("object_key")).alias("layer"),
        current.alias("verdict"),
    ).agg(
        count("*").alias("n_objects"),
        F.sum(zeroifnull("size_bytes")).alias("total_bytes"),
        count_if(current != upcoming).alias("n_changing_soon"),
    )


def compute_daily_volume(objects: DataFrame) -> DataFrame:
    """Compute daily and cumulative objects and bytes per bucket through the listing's last day."""
    cumulative_window = Window.partitionBy("bucket_name").orderBy(unix_date("day"))
    daily_volume = (
        objects.filter(col("created_at").isNotNull())
        .groupBy("bucket_name", col("created_at").cast("date").alias("day"))
        .agg(
            count("*").alias("new_objects"),
            F.sum(zeroifnull("size_bytes")).alias("new_bytes"),
        )
        .withColumns(
            {
                "total_objects": F.sum("new_objects").over(cumulative_window),
                "total_bytes": F.sum("new_bytes").over(cumulative_window),
            }
        )
    )
    last_day = unix_date(objects.agg(F.max("created_at")).scalar().cast("date"))
    return fill_gaps(daily_volume, ["bucket_name"], unix_date("day"), last_day).select(
        "bucket_name",
        date_add("day", col("steps_since")).alias("volume_day"),
        zero_fill_gaps("new_objects"),
        zero_fill_gaps("new_bytes"),
        "total_objects",
        "total_bytes",
    )


def summarize_versions_by_key(objects: DataFrame) -> DataFrame:
    """Return each key's version count, total bytes and latest version (highest id breaks ties)."""
    return objects.groupBy("bucket_name", "object_key").agg(
        count("*").alias("n_versions"),
        F.sum(zeroifnull("size_bytes")).alias("all_bytes"),
        F.max(struct("created_at", "object_id", "size_bytes")).alias("current"),
    )


def compute_superseded_volume(objects: DataFrame) -> DataFrame:
    """Compute the count and size of noncurrent object versions per bucket and layer."""
    current_bytes = zeroifnull("current.size_bytes")
    superseded_bytes = F.sum(col("all_bytes") - current_bytes)
    return (
        summarize_versions_by_key(objects)
        .groupBy("bucket_name", layer_of(col("object_key")).alias("layer"))
        .agg(
            count("*").alias("n_keys"),
            F.sum(col("n_versions") - 1).alias("n_superseded"),
            F.sum(current_bytes).alias("current_bytes"),
            superseded_bytes.alias("superseded_bytes"),
            ratio_or_null(superseded_bytes, F.sum("all_bytes")).alias(
                "superseded_share"
            ),
        )
    )
