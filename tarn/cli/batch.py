"""Batch job commands, which define each job's input and output paths in the lake."""

from datetime import date, datetime, timedelta

from pyspark.sql.functions import col

from tarn.cli.command import (
    ALARMS_OPTION,
    DATABASE_OPTION,
    MASK_OPTIONS,
    RECIPE_OPTIONS,
    Command,
    Job,
    Option,
    show,
)
from tarn.functions.clock import DATE_PARTITION_COLUMNS
from tarn.functions.reviews import landed_on, review_date
from tarn.operators.alarms import DEFAULT_ALARMS, Alarm
from tarn.operators.csv_records import CsvMode, read_csv_lines
from tarn.operators.storage import LAYER_RULES, RetentionRule
from tarn.plans import crawls, incremental, models, monitoring
from tarn.plans.features import csv_to_features
from tarn.plans.feeds import feeds_to_processed
from tarn.plans.ingest import land_csv_folder
from tarn.plans.layers import backfill_date_partitions
from tarn.plans.processed import mask_table, raw_to_processed
from tarn.plans.retention import apply_lifecycle
from tarn.plans.workflow import Workflow, review_stages
from tarn.sources import files
from tarn.sources.catalog import Catalog
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.published import publish
from tarn.sources.run_log import utc_now
from tarn.sources.sinks import write_by_date
from tarn.sources.tables import (
    NOT_BY_LANDING_DAY_MARKER,
    read_with_merged_schema,
    read_raw_table,
)
from tarn.sources.text_files import read_lines
from tarn.streaming.views import write_batch_view

LOAD_OPTIONS = (
    Option("--source", required=True, help="Parquet files of this load"),
    Option("--load-no", type=int, required=True, help="a number is merged only once"),
)


def ingest(job: Job) -> None:
    """Ingest the files in raw/review_csv as Parquet and quarantine malformed lines."""
    lake = job.lake
    target = lake.processed("csv_reviews")
    quarantine = lake.quarantine("csv_lines")
    land_csv_folder(
        job.spark,
        lake.raw("review_csv"),
        target,
        quarantine,
        job.log,
        job.arguments.csv_mode,
    )


def _publish_results(job: Job, results_dir: str) -> None:
    for name in models.RESULT_TABLES:
        publish(job.spark, job.lake, "curated", name, f"{results_dir}/{name}")


def features(job: Job) -> None:
    """Build the three feature tables from the files in raw/review_csv."""
    lines_df = read_csv_lines(job.spark, job.lake.raw("review_csv"))
    mode = job.arguments.csv_mode
    csv_to_features(lines_df, job.stop_words(), job.lake, job.log, mode, job.recipe())


def sentiment(job: Job) -> None:
    """Build feature tables from raw/review_csv, train models and report their accuracy."""
    lines_df = read_csv_lines(job.spark, job.lake.raw("review_csv"))
    mode = job.arguments.csv_mode
    show(
        models.lines_to_models(
            lines_df, job.stop_words(), job.lake, job.log, mode, job.recipe()
        )
    )
    _publish_results(job, job.lake.folder("curated"))


def process(job: Job) -> None:
    """Clean, label and mask raw/reviews, or selected landing dates, into the processed layer."""
    args = job.arguments
    source = args.source or job.lake.raw("reviews")
    target = args.target or job.processed_reviews()
    raw_to_processed(
        job.spark, source, target, job.log, *job.masking(), args.days, args.run_no
    )


def curate(job: Job) -> None:
    """Train on the processed reviews and publish models, predictions and results to curated."""
    source = job.arguments.source or job.processed_reviews()
    target = job.arguments.target or job.lake.folder("curated")
    stop_words = job.stop_words()
    recipe = job.recipe()
    show(
        models.processed_to_curated(
            job.spark, source, target, stop_words, job.log, recipe
        )
    )
    if not job.arguments.target:
        _publish_results(job, target)


def workflow(job: Job) -> None:
    """Run process then curate, with one retry each; reuse a run number to resume that run."""
    args = job.arguments
    stages = review_stages(
        job.spark, job.stop_words(), *job.masking(), job.recipe(), args.days
    )
    runner = Workflow(job.spark, job.lake, args.database)
    if not runner.run(args.run_no, args.source or job.lake.raw("reviews"), stages):
        raise RuntimeError(f"Run {args.run_no} failed; see {job.lake.logs('workflow')}")


def feeds(job: Job) -> None:
    """Load each feed in raw/feed_records into a typed, masked table at processed/FEED_feed."""
    source = job.arguments.source or job.lake.raw("feed_records")
    feeds_to_processed(
        job.spark, source, job.lake, job.log, *job.masking(), job.arguments.database
    )


def train(job: Job) -> None:
    """Fit a model for raw text on raw/reviews and save it as curated/models/text_model."""
    model_path = job.lake.curated(models.TEXT_MODEL)
    models.publish_text_model(
        job.raw("reviews", spread=True), job.stop_words(), model_path
    )


def score(job: Job) -> None:
    """Predict sentiment for unlabelled raw reviews using the saved model."""
    unlabelled_df = job.raw("reviews", spread=True).filter(col("sentiment").isNull())
    model_path = job.lake.curated(models.TEXT_MODEL)
    target = job.lake.curated("predictions")
    models.score_reviews(unlabelled_df, model_path, target)


def mask(job: Job) -> None:
    """Copy a raw table to the processed layer with its PII columns masked."""
    table = job.arguments.table
    df = read_with_merged_schema(job.spark, job.lake.raw(table))
    mask_table(df, job.lake.processed(table), job.log, *job.masking())


def merge_reviews(job: Job) -> None:
    """Merge newly landed raw reviews into processed/current_reviews."""
    incremental.merge_review_deliveries(
        job.spark,
        job.arguments.source or job.lake.raw("reviews"),
        job.lake.processed("current_reviews"),
        job.lake.quarantine("deliveries"),
        job.log,
        job.arguments.until,
        timedelta(days=job.arguments.overlap_days),
    )


def merge_people(job: Job) -> None:
    """Mask a delivery of personal records and merge it into processed/current_people."""
    table = KeyedTable(job.spark, job.lake.processed("current_people"))
    batch_df = read_raw_table(job.spark, job.arguments.source, "people")
    incremental.merge_people(
        batch_df, table, job.arguments.load_no, job.log, *job.masking()
    )


def merge_vocabulary(job: Job) -> None:
    """Add the terms of a delivery of reviews to curated/vocabulary."""
    table = KeyedTable(job.spark, job.lake.curated("vocabulary"))
    batch_df = read_raw_table(job.spark, job.arguments.source, "reviews", spread=True)
    incremental.merge_vocabulary(
        batch_df, table, job.arguments.load_no, job.stop_words()
    )


def partition(job: Job) -> None:
    """Lay raw/reviews, or some days of it, out in raw/reviews_by_date or raw/reviews_by_landing."""
    by, days = job.arguments.by, job.arguments.days
    reviews_df = job.raw("reviews").drop(*DATE_PARTITION_COLUMNS)
    target = job.lake.raw(f"reviews_by_{by}")
    partition_date = landed_on() if by == "landing" else review_date()
    if days:
        backfill_date_partitions(reviews_df, target, *days, partition_date)
    else:
        write_by_date(reviews_df, target, partition_date)
    if by != "landing" and not files.exists(
        job.spark, f"{target}/{NOT_BY_LANDING_DAY_MARKER}"
    ):
        files.write_text(job.spark, f"{target}/{NOT_BY_LANDING_DAY_MARKER}", "")


def crawl(job: Job) -> None:
    """Update the catalog from the raw feeds, CSV files and object listing, and the other layers."""
    catalog = Catalog(job.spark, job.lake, job.arguments.database)
    for layer in ("processed", "curated"):
        changes_df = crawls.crawl_layer(job.spark, catalog, layer, job.log).changes
        show(changes_df.filter(col("change_kind") != "unchanged"))
    raw_tables = files.list_names(job.spark, job.lake.folder("raw"))
    if "feed_records" in raw_tables:
        catalog_df = (
            job.raw("catalog_columns") if "catalog_columns" in raw_tables else None
        )
        crawls.crawl_feeds(
            job.raw("feed_records", spread=True), job.lake, job.log, catalog_df
        )
    if "review_csv" in raw_tables:
        crawls.crawl_csv_files(
            read_lines(job.spark, job.lake.raw("review_csv")), job.lake
        )
    if "lake_objects" in raw_tables:
        crawls.crawl_partitions(job.raw("lake_objects"), job.lake)


def lifecycle(job: Job) -> None:
    """Apply retention rules to the listing raw/lake_objects and write a manifest of actions."""
    apply_lifecycle(
        job.raw("lake_objects"),
        KeyedTable(job.spark, job.lake.catalog("listing")),
        job.lake.logs("lifecycle_manifest"),
        job.arguments.as_of or utc_now().date(),
        job.definitions(job.arguments.rules, RetentionRule, LAYER_RULES),
    )


def alarms(job: Job) -> None:
    """Evaluate alarms over raw/metric_points and append notifications to logs/alarm_outbox."""
    definitions = job.definitions(job.arguments.alarms, Alarm, DEFAULT_ALARMS)
    monitoring.append_alarm_notifications(
        job.raw("metric_points"), job.lake.logs("alarm_outbox"), definitions
    )


def logs(job: Job) -> None:
    """Parse raw/log_lines into a table of log entries and write one merged text log per day."""
    monitoring.store_log_entries(
        job.raw("log_lines"), job.lake.processed("log_entries")
    )
    monitoring.write_daily_logs(job.raw("log_lines"), job.lake.logs("daily"))


def title_view(job: Job) -> None:
    """Write sentiment counts per film, up to a cut-off time, to curated/title_counts."""
    view = KeyedTable(job.spark, job.lake.curated("title_counts"))
    write_batch_view(job.raw("reviews"), view, job.arguments.until)


_CSV_MODE_OPTION = Option(
    "--csv-mode",
    type=CsvMode,
    default=CsvMode.SINGLE_LINE,
    help="single-line (default); multi-line if reviews may span lines; "
    "tolerant to repair bad lines as Spark's own reader does",
)
_RUN_NO_OPTION = Option(
    "--run-no", type=int, required=True, help="rises from run to run"
)
_DAYS_OPTION = Option(
    "--days",
    nargs=2,
    type=date.fromisoformat,
    metavar=("FIRST", "LAST"),
    help="just these days",
)
_SOURCE_OPTION = Option("--source", help="read this folder instead")
_PATH_OPTIONS = (_SOURCE_OPTION, Option("--target", help="write this folder instead"))
_BY_OPTION = Option(
    "--by",
    choices=("date", "landing"),
    default="date",
    help="review date or landing day",
)
_OVERLAP_OPTION = Option(
    "--overlap-days",
    type=int,
    default=incremental.LOOKBACK_WINDOW.days,
    help="how long after later rows a delivery may become visible; default: %(default)s",
)

COMMANDS = (
    Command(sentiment, [_CSV_MODE_OPTION, *RECIPE_OPTIONS]),
    Command(features, [_CSV_MODE_OPTION, *RECIPE_OPTIONS]),
    Command(ingest, [_CSV_MODE_OPTION]),
    Command(
        process,
        [
            *_PATH_OPTIONS,
            _DAYS_OPTION,
            Option("--run-no", type=int, help="stored in each row"),
            *MASK_OPTIONS,
        ],
    ),
    Command(curate, [*_PATH_OPTIONS, *RECIPE_OPTIONS]),
    Command(
        workflow,
        [
            _RUN_NO_OPTION,
            _SOURCE_OPTION,
            _DAYS_OPTION,
            DATABASE_OPTION,
            *MASK_OPTIONS,
            *RECIPE_OPTIONS,
        ],
    ),
    Command(feeds, [_SOURCE_OPTION, DATABASE_OPTION, *MASK_OPTIONS]),
    Command(train),
    Command(score),
    Command(
        mask,
        [Option("--table", default="people", help="default: people"), *MASK_OPTIONS],
    ),
    Command(
        merge_reviews,
        [
            _SOURCE_OPTION,
            Option("--until", type=datetime.fromisoformat, help="UTC cut-off"),
            _OVERLAP_OPTION,
        ],
    ),
    Command(merge_people, [*LOAD_OPTIONS, *MASK_OPTIONS]),
    Command(merge_vocabulary, LOAD_OPTIONS),
    Command(partition, [_BY_OPTION, _DAYS_OPTION]),
    Command(crawl, [DATABASE_OPTION]),
    Command(
        lifecycle,
        [
            Option("--as-of", type=date.fromisoformat, help="default: today in UTC"),
            Option("--rules", help="JSON file that lists retention rules"),
        ],
    ),
    Command(alarms, [ALARMS_OPTION]),
    Command(logs),
    Command(
        title_view,
        [
            Option(
                "--until",
                type=datetime.fromisoformat,
                required=True,
                help="a full hour in UTC",
            )
        ],
    ),
)
