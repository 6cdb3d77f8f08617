"""Build the lake's layers, update them incrementally and query them with SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    make_date,
    zeroifnull,
)

from tarn.functions.clock import DATE_PARTITION_COLUMNS, timestamp_ntz_literal
from tarn.functions.reviews import is_late, review_date
from tarn.operators.cleaning import clean_and_mask
from tarn.operators.quality import compute_daily_quality
from tarn.operators.reconciliation import reconcile_reviews
from tarn.plans.incremental import merge_review_deliveries
from tarn.plans.layers import backfill_date_partitions
from tarn.plans.processed import mask_table, raw_to_processed
from tarn.queries.inputs import read_review_texts, temporary_run
from tarn.queries.schedule import (
    BACKFILL_WEEK,
    FIRST_LOAD_CUT_OFF,
    NIGHTLY_CUT_OFFS,
    filter_by_landing_time,
)
from tarn.session import run_concurrently
from tarn.sources.catalog import Catalog
from tarn.sources.lake import Lake
from tarn.sources.sinks import write_by_date, write_table
from tarn.sources.tables import read_table, resolve_table_path

PROCESSED_REVIEW_COLUMNS = (
    "record_id",
    "landed_on",
    "nome",
    "email",
    "review",
    "sentiment",
)

TITLE_REPORT_QUERY = """
    WITH delivered AS (
        SELECT title_id, count(*) AS n_raw
        FROM raw_reviews
        WHERE title_id IS NOT NULL
        GROUP BY title_id
    ), kept AS (
        SELECT title_id,
               count(*) AS n_processed,
               count_if(sentiment = 'positive') AS n_positive,
               count_if(sentiment = 'negative') AS n_negative,
               count(DISTINCT person_id) AS n_authors,
               avg(stars) AS mean_stars
        FROM processed_reviews
        GROUP BY title_id
    )
    SELECT title_id,
           n_raw,
           zeroifnull(n_processed) AS n_processed,
           zeroifnull(n_positive) AS n_positive,
           zeroifnull(n_negative) AS n_negative,
           try_divide(n_positive, n_positive + n_negative) AS positive_share,
           zeroifnull(n_authors) AS n_authors,
           mean_stars
    FROM delivered LEFT JOIN kept USING (title_id)
"""

DAILY_FLOW_QUERY = """
    WITH flows AS (
        SELECT date(landed_at) AS landed_on, 'raw_reviews' AS flow, 1 AS n FROM raw_reviews
        UNION ALL SELECT date(landed_at), 'raw_people', 1 FROM raw_people
        UNION ALL SELECT date(arrived_at), 'feed_deliveries', 1 FROM raw_feed_records
        UNION ALL SELECT landed_on, 'processed_reviews', 1 FROM processed_reviews
        UNION ALL SELECT date(landed_at), 'processed_people', 1 FROM processed_people
        UNION ALL SELECT landed_on, 'late_reviews', n_late FROM curated_daily_quality
    )
    SELECT landed_on, flow, sum(n) AS n_rows
    FROM flows
    GROUP BY landed_on, flow
"""


def _build_processed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    with temporary_run(spark, "process") as (lake, log):
        source_path = resolve_table_path(spark, data_dir, "reviews")
        return raw_to_processed(spark, source_path, lake.processed("reviews"), log)


def raw_to_processed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job and return the complete reviews, cleaned, labelled and masked."""
    return _build_processed_layer(spark, data_dir).select(
        *PROCESSED_REVIEW_COLUMNS, "label"
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job and count missing, duplicate and unmasked reviews per landing date."""
    return reconcile_reviews(
        read_table(spark, data_dir, "reviews"), _build_processed_layer(spark, data_dir)
    )


def stored_layer_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and unmasked reviews per day in the existing processed layer."""
    raw_df, processed_df = (
        read_table(spark, data_dir, name) for name in ("reviews", "processed_reviews")
    )
    return reconcile_reviews(raw_df, processed_df)


def daily_review_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current reviews after two nightly upserts and a final catch-up upsert."""
    source_path = resolve_table_path(spark, data_dir, "reviews")
    with temporary_run(spark, "merge-reviews") as (lake, log):
        target_path = lake.processed("current_reviews")
        quarantine_path = lake.quarantine("deliveries")
        for cutoff in (*NIGHTLY_CUT_OFFS, None):
            current_df = merge_review_deliveries(
                spark, source_path, target_path, quarantine_path, log, cutoff
            )
    return current_df.select(
        "review_id", "record_id", "landed_at", "review", "sentiment", "deliveries"
    )


def date_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reviews partitioned by review date and summarize each year/month/day partition."""
    reviews_df = read_table(spark, data_dir, "reviews")
    partitioned_df = write_by_date(
        reviews_df, Lake.temporary(spark).raw("reviews"), review_date()
    )
    return partitioned_df.groupBy(
        *(col(name).alias(f"part_{name}") for name in DATE_PARTITION_COLUMNS)
    ).agg(
        count("*").alias("n_rows"),
        count_distinct("review_id").alias("n_reviews"),
        count_if(is_late()).alias("n_late"),
        F.sum(zeroifnull(length("review"))).alias("review_chars"),
    )


def partition_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one week to include late-arriving rows, then summarize every date partition."""
    reviews_df = read_table(spark, data_dir, "reviews")
    target_path = Lake.temporary(spark).raw("reviews")
    initial_load_df = filter_by_landing_time(
        reviews_df, until=FIRST_LOAD_CUT_OFF
    ).withColumn("load_no", lit(1))
    write_by_date(initial_load_df, target_path, review_date())
    backfilled_df = backfill_date_partitions(
        reviews_df.withColumn("load_no", lit(2)), target_path, *BACKFILL_WEEK
    )
    return backfilled_df.groupBy(
        make_date(*DATE_PARTITION_COLUMNS).alias("review_date")
    ).agg(
        F.max("load_no").alias("load_no"),
        count("*").alias("n_rows"),
        count_if(col("landed_at") >= timestamp_ntz_literal(FIRST_LOAD_CUT_OFF)).alias(
            "n_recovered"
        ),
    )


def layer_sql_title_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each film's sentiment, mean rating and raw vs. processed review counts using SQL."""
    lake = Lake.temporary(spark)
    raw_df = read_table(spark, data_dir, "reviews")
    processed_df = clean_and_mask(read_review_texts(spark, data_dir))
    run_concurrently(
        spark,
        [
            lambda: write_table(raw_df, lake.raw("reviews")),
            lambda: write_table(processed_df, lake.processed("reviews")),
        ],
    )
    catalog = Catalog(spark, lake)
    catalog.register_layers(TITLE_REPORT_QUERY)
    return catalog.sql(TITLE_REPORT_QUERY)


def adhoc_sql_over_layers(
    spark: SparkSession, data_dir: str, query: str = DAILY_FLOW_QUERY
) -> DataFrame:
    """Run an ad hoc SQL query over the three layers. Defaults to daily row counts per flow.

    The available tables are raw_reviews, raw_people and raw_feed_records, which are read in place,
    and processed_reviews, processed_people and curated_daily_quality.
    """
    with temporary_run(spark, "sql") as (lake, log):
        catalog = Catalog(spark, lake)
        reviews_df, people_df, _ = (
            catalog.register(f"raw_{table}", resolve_table_path(spark, data_dir, table))
            for table in ("reviews", "people", "feed_records")
        )
        processed_df = clean_and_mask(
            read_review_texts(spark, data_dir), report=log.note
        )
        run_concurrently(
            spark,
            [
                lambda: write_table(processed_df, lake.processed("reviews")),
                lambda: mask_table(people_df, lake.processed("people"), log),
                lambda: write_table(
                    compute_daily_quality(reviews_df), lake.curated("daily_quality")
                ),
            ],
        )
        catalog.register_layers(query)
        return catalog.sql(query)
