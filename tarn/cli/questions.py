"""Commands that query a lake and either print a preview or write the full result."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tarn.cli.command import DATABASE_OPTION, Command, Job, Option, show
from tarn.operators.reconciliation import reconcile_reviews
from tarn.queries.directory import QUERIES
from tarn.sources.catalog import Catalog
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.run_log import read_run_log, utc_now
from tarn.sources.sinks import write_table
from tarn.streaming.views import build_serving_view

OUTPUT_OPTION = Option(
    "--output", help="store the whole answer as Parquet in this new folder"
)
QUERY_OPTION = Option(
    "query", choices=QUERIES, metavar="QUERY", help="one of %(choices)s"
)


def _write_or_show(job: Job, df: DataFrame) -> None:
    if job.arguments.output:
        df.write.parquet(job.arguments.output)
    else:
        show(df)


def sql(job: Job) -> None:
    """Run a SQL query over the three layers, using table names such as processed_reviews."""
    catalog = Catalog(job.spark, job.lake, job.arguments.database)
    catalog.register_layers(job.arguments.question)
    _write_or_show(job, catalog.sql(job.arguments.question))


def report(job: Job) -> None:
    """Run a predefined query over the raw layer."""
    _write_or_show(job, QUERIES[job.arguments.query](job.spark, job.lake.folder("raw")))


def titles(job: Job) -> None:
    """Serve sentiment counts per film from what title-view and stream-titles have stored."""
    batch_view = KeyedTable(job.spark, job.lake.curated("title_counts"))
    live_view = KeyedTable(job.spark, job.lake.curated("live_title_counts"))
    _write_or_show(job, build_serving_view(batch_view, live_view))


def history(job: Job) -> None:
    """List the run log entries for one day, newest first."""
    entries = read_run_log(
        job.spark, job.lake.run_log, job.arguments.day or str(utc_now().date())
    )
    sort_cols = [desc(name) for name in ("logged_at", "run_id", "entry_no")]
    _write_or_show(job, entries.orderBy(*sort_cols).select("job", "line"))


def reconcile(job: Job) -> None:
    """Reconcile processed and raw reviews, write curated/reconciliation and fail on a mismatch."""
    processed_df = job.spark.read.parquet(
        job.arguments.processed or job.processed_reviews()
    )
    daily_df = reconcile_reviews(job.raw("reviews"), processed_df)
    mismatched_df = write_table(daily_df, job.lake.curated("reconciliation")).filter(
        ~col("reconciled")
    )
    if n_mismatched := mismatched_df.count():
        show(mismatched_df)
        raise RuntimeError(f"The layers disagree on {n_mismatched} landing days")


COMMANDS = (
    Command(
        sql, [Option("question", help="the SQL text"), OUTPUT_OPTION, DATABASE_OPTION]
    ),
    Command(report, [QUERY_OPTION, OUTPUT_OPTION]),
    Command(titles, [OUTPUT_OPTION]),
    Command(history, [Option("--day", help="default: today in UTC"), OUTPUT_OPTION]),
    Command(reconcile, [Option("--processed", help="check this folder instead")]),
)
