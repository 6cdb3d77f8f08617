"""Reconciliation of the processed layer against its raw source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from tarn.functions.masks import PSEUDONYM_PREFIX
from tarn.functions.reviews import is_complete, landed_on


def _is_unmasked() -> Column:
    has_pseudonym = col("nome").rlike(rf"\A{PSEUDONYM_PREFIX}\p{{XDigit}}+\z")
    return ~has_pseudonym | ~col("email").rlike(r"\A\p{XDigit}{64}\z")


def reconcile_reviews(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Check per landing date that exactly the complete raw reviews are stored, once and masked.

    Counts are compared per record so that missing and duplicate reviews don't cancel out.
    """
    raw_counts = raw.select(
        "record_id",
        landed_on().alias("landed_on"),
        lit(1).alias("n_raw"),
        is_complete().cast("int").alias("n_due"),
    )
    processed_counts = processed.select(
        "record_id",
        "landed_on",
        lit(1).alias("n_stored"),
        _is_unmasked().cast("int").alias("n_unmasked"),
    )
    count_cols = ("n_raw", "n_due", "n_stored", "n_unmasked")
    totals = [F.sum(zeroifnull(name)).alias(name) for name in count_cols]
    count_diff = col("n_stored") - col("n_due")
    n_violations = col("n_missing") + col("n_surplus") + col("n_unmasked")
    return (
        raw_counts.unionByName(processed_counts, allowMissingColumns=True)
        .groupBy("landed_on", "record_id")
        .agg(*totals)
        .groupBy("landed_on")
        .agg(
            *totals,
            F.sum(greatest(-count_diff, lit(0))).alias("n_missing"),
            F.sum(greatest(count_diff, lit(0))).alias("n_surplus"),
        )
        .withColumn("reconciled", n_violations == 0)
    )
