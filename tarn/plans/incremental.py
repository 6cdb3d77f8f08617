"""Incremental loads that update tables without reprocessing earlier input."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    max_by,
    struct,
    zeroifnull,
)

from tarn.functions.clock import timestamp_ntz_literal, in_time_range
from tarn.functions.reviews import is_complete
from tarn.functions.text import clean_text
from tarn.operators.masking import (
    PERSONAL_DATA_POLICY,
    DEFAULT_MASK_OPTIONS,
    MaskOptions,
    Policy,
    mask_columns,
)
from tarn.operators.quality import has_null, null_columns
from tarn.operators.terms import inverse_document_frequency, vocabulary, with_terms
from tarn.session import cached, run_concurrently, create_small_dataframe
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.run_log import RunLog
from tarn.sources.scratch import settled, stage
from tarn.sources.sinks import write_table
from tarn.sources.tables import read_by_landing_date

# Allowed lateness for deliveries that become visible in the raw layer after newer rows.
LOOKBACK_WINDOW = timedelta(days=2)
_CONSUMED_RECORDS_SCHEMA = "record_id BIGINT, landed_at TIMESTAMP_NTZ"
_REQUIRED_DELIVERY_COLUMNS = ("review_id", "review", "sentiment")


def _get_latest_deliveries(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("landed_at", "record_id", "sentiment", "review"))
    return (
        rows.groupBy("review_id")
        .agg(latest.alias("winner"), count("*").alias("deliveries"))
        .select("review_id", "winner.*", "deliveries")
    )


def _build_upsert_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Build the rows to upsert, reading existing review text only when an incoming row is stale."""
    version = struct("landed_at", "record_id")
    existing_versions = existing.select(
        "review_id", version.alias("to_beat"), col("deliveries").alias("earlier")
    )
    joined = stage(
        incoming.join(existing_versions, "review_id", "left")
        .withColumn("deliveries", col("deliveries") + zeroifnull("earlier"))
        .select(
            *incoming.columns,
            (version < col("to_beat")).eqNullSafe(True).alias("loses"),
        ),
        "winners",
    )
    changes = joined.filter(~col("loses")).drop("loses")
    stale = joined.filter("loses").select("review_id", "deliveries")
    if stale.isEmpty():
        return changes
    return changes.unionByName(existing.drop("deliveries").join(stale, "review_id"))


def merge_review_deliveries(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    log: RunLog,
    until: datetime | None = None,
    overlap: timedelta = LOOKBACK_WINDOW,
) -> DataFrame:
    """Upsert unconsumed raw reviews, limited to those that landed before ``until`` if given.

    Keeps the latest delivery per review id, breaking ties by highest record id. ``deliveries``
    counts all merged rows. Returns the keyed table at ``target``.

    Rows can become visible out of order, so each run rescans the ``overlap`` window before the
    latest merged landing time and skips records already consumed. The consumed record ids are
    checkpointed in sync with the table, so reruns and restarts never merge a delivery twice. If the
    source is partitioned by landing date, earlier partitions are pruned.
    """
    table = KeyedTable(spark, target)
    progress = table.progress()
    run_no = table.n_loads() + 1
    since = datetime.fromisoformat(progress["open_from"]) if progress else datetime.min
    date_range = since.date(), (until or datetime.max).date()
    landed_at = col("landed_at")
    batch = read_by_landing_date(spark, source, "reviews", date_range).filter(
        in_time_range(landed_at, since, until)
    )
    consumed = create_small_dataframe(spark, [], _CONSUMED_RECORDS_SCHEMA)
    if progress:
        consumed = spark.read.schema(_CONSUMED_RECORDS_SCHEMA).parquet(
            f"{target}/_taken/{run_no - 1}"
        )
        batch = batch.join(consumed, "record_id", "left_anti").select(*batch.columns)

    with settled(mask_columns(batch), "deliveries") as batch:
        n_new, max_landed_at = batch.agg(count("*"), F.max(landed_at)).first()
        log.count("deliveries_taken", n_new)
        if progress and not n_new:
            return table.read()
        watermark = since + max(
            (max_landed_at or since) - since - overlap, timedelta(0)
        )

        reason = concat(
            lit("null "), array_join(null_columns(_REQUIRED_DELIVERY_COLUMNS), ", ")
        )
        rejected = batch.filter(has_null(_REQUIRED_DELIVERY_COLUMNS)).withColumn(
            "reason", reason
        )
        checkpoint = consumed.union(batch.select(*consumed.columns)).filter(
            landed_at >= timestamp_ntz_literal(watermark)
        )
        latest = _get_latest_deliveries(
            batch.filter(~has_null(_REQUIRED_DELIVERY_COLUMNS))
        )
        cleaned = latest.withColumn("review", clean_text(col("review")))

        # Write both outputs before the upsert, keyed by run number, so a restart overwrites them.
        *_, changes = run_concurrently(
            spark,
            [
                lambda: write_table(rejected, f"{quarantine}/run_no={run_no}"),
                lambda: write_table(checkpoint, f"{target}/_taken/{run_no}"),
                lambda: (
                    _build_upsert_rows(cleaned, table.read()) if progress else cleaned
                ),
            ],
        )
        table.upsert(
            run_no, changes, ["review_id"], {"open_from": watermark.isoformat()}
        )
    return table.read()


def merge_people(
    people: DataFrame,
    table: KeyedTable,
    load_no: int,
    log: RunLog,
    policy: Policy = PERSONAL_DATA_POLICY,
    options: MaskOptions = DEFAULT_MASK_OPTIONS,
) -> None:
    """Mask a batch of personal records and upsert the latest revision for each person.

    Only a higher revision replaces an existing row, so batches may arrive out of order.
    """
    if table.has_load(load_no):
        log.note(f"Load {load_no} was merged before")
        return

    masked = mask_columns(people, policy, options, log.note)
    latest = (
        masked.groupBy("person_id")
        .agg(max_by(struct("*"), "revision").alias("row"), count("*").alias("n_rows"))
        .select("row.*", "n_rows")
    )
    if table.n_loads():
        existing = table.read().select("person_id", "revision", "inserted_load")
        joined = latest.join(
            existing.withColumnRenamed("revision", "stored"), "person_id", "left"
        )
    else:
        joined = latest.withColumns({"stored": lit(None), "inserted_load": lit(None)})
    is_insert = col("stored").isNull()
    is_update = col("revision") > col("stored")

    with cached(joined):
        n_rows, n_inserted, n_updated = joined.agg(
            zeroifnull(F.sum("n_rows")), count_if(is_insert), count_if(is_update)
        ).first()
        changes = joined.filter(is_insert | is_update).select(
            *masked.columns,
            coalesce("inserted_load", lit(load_no)).alias("inserted_load"),
            lit(load_no).alias("updated_load"),
        )
        table.upsert(load_no, changes, ["person_id"])

    scope = f"load {load_no}"
    log.count("inserted", n_inserted, scope)
    log.count("updated", n_updated, scope)
    log.count("ignored", n_rows - n_inserted - n_updated, scope)


def _aggregate_vocabulary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("term").agg(
        F.sum("df").alias("df"),
        F.sum("n_occurrences").alias("n_occurrences"),
        F.min("first_load").alias("first_load"),
    )


def merge_vocabulary(
    reviews: DataFrame, table: KeyedTable, load_no: int, stop_words: Sequence[str]
) -> None:
    """Merge one load's term counts and document count into the stored vocabulary."""
    if table.has_load(load_no):
        return
    documents = with_terms(reviews.filter(is_complete()), stop_words)
    progress = {
        "n_documents": table.progress().get("n_documents", 0) + documents.count()
    }
    counts = vocabulary(documents).withColumn("first_load", lit(load_no))
    table.merge(load_no, counts, ["term"], _aggregate_vocabulary, progress)


def read_vocabulary(table: KeyedTable) -> DataFrame:
    """Read the stored vocabulary and add IDF weights.

    Every new document changes every weight. Computing them at read time lets each load write only
    the terms it contains.
    """
    idf = inverse_document_frequency(col("df"), table.progress()["n_documents"])
    return table.read().withColumn("idf", idf)
