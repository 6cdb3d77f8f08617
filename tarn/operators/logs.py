"""Parse and summarize job log lines, given as (cluster_id, log_day, line_no, line_text).

The data may be heavily skewed towards one cluster, day or file, so values that depend on preceding
lines are computed in blocks with :func:`with_preceding_aggregates`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    when,
)

from tarn.functions import log_text
from tarn.functions.clock import seconds_between
from tarn.functions.lines import concat_lines
from tarn.operators.ordered import number_rows, with_preceding_aggregates
from tarn.sources.scratch import stage

_FILE_KEY = ("cluster_id", "log_day")
_POSITION_COLUMNS = ("log_day", "line_no")
_ACCURACY = log_text.ACCURACY_MESSAGE.format(classifier="([A-Za-z]++)", accuracy="(.*)")
_ACCURACY_LINE = rf"(?s)\A{_ACCURACY}\z"
_NUMBER = r"(?<![A-Za-z0-9])[0-9][0-9.]*"


def _with_entry_starts(lines: DataFrame) -> DataFrame:
    """Add ``start``: line_no and logged_at of each timestamped line, forward-filled per file."""
    parsed = lines.withColumn(
        "logged_at", log_text.parse_log_timestamp(col("line_text"))
    )
    entry_start = when(col("logged_at").isNotNull(), struct("line_no", "logged_at"))
    enriched = with_preceding_aggregates(
        parsed, _FILE_KEY, ["line_no"], start=(F.max, entry_start)
    )
    return enriched.withColumn("start", coalesce(entry_start, "start"))


def _parse_timestamped_messages(lines: DataFrame) -> DataFrame:
    text = col("line_text")
    return lines.select(
        "cluster_id",
        *_POSITION_COLUMNS,
        log_text.parse_log_timestamp(text).alias("logged_at"),
        log_text.extract_log_message(text).alias("message"),
    ).filter(col("logged_at").isNotNull())


def _position_struct(*values: Column | str) -> Column:
    """Wrap values in a struct that sorts by line position within the cluster's logs."""
    return struct(*_POSITION_COLUMNS, *values)


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Group each timestamped line and its continuation lines into one log entry.

    Lines before a file's first timestamp form one entry with a null ``logged_at``.
    """
    text = col("line_text")
    content = when(col("logged_at").isNull(), text).otherwise(
        log_text.extract_log_message(text)
    )
    return (
        _with_entry_starts(lines)
        .groupBy(*_FILE_KEY, col("start.line_no").alias("start_no"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.max("logged_at").alias("logged_at"),
            concat_lines(content).alias("message"),
            count("*").cast("int").alias("n_lines"),
        )
        .drop("start_no")
    )


def merge_daily_logs(lines: DataFrame) -> DataFrame:
    """Merge cluster logs into one time-ordered log per day, keeping tracebacks with their entry."""
    timestamped = _with_entry_starts(lines).select(*lines.columns, "start.logged_at")
    sort_cols = ["logged_at", "cluster_id", "line_no"]
    return number_rows(timestamped, "out_line_no", sort_cols, day="log_day").select(
        log_text.log_file_name(col("log_day")).alias("file_name"),
        "out_line_no",
        "line_text",
    )


def summarize_runs(lines: DataFrame) -> DataFrame:
    """Return one row per 'Run started', with the run's outcome, duration and last step.

    A run's lines extend to the cluster's next start and may span days. The run ends at its first
    'Run finished' or 'Run failed'; without either it is unfinished and ends at its last line.
    """
    message = col("message")
    run_start = when(message == log_text.RUN_STARTED, _position_struct("logged_at"))
    enriched = with_preceding_aggregates(
        _parse_timestamped_messages(lines),
        ["cluster_id"],
        _POSITION_COLUMNS,
        earlier_start=(F.max, run_start),
        previous=(F.max, _position_struct(message)),
    )

    def build_run_end(outcome: Column, step: Column) -> Column:
        return _position_struct(
            "logged_at", outcome.alias("outcome"), step.alias("last_step")
        )

    outcome = when(message == log_text.RUN_FINISHED, "succeeded").when(
        message == log_text.RUN_FAILED, "failed"
    )
    run_end = F.min(
        when(outcome.isNotNull(), build_run_end(outcome, col("previous.message")))
    )
    fallback_end = F.max(build_run_end(lit("unfinished"), message))
    started_at = col("start.logged_at")
    return (
        enriched.withColumn("start", coalesce(run_start, "earlier_start"))
        .dropna(subset="start")
        .groupBy("cluster_id", "start")
        .agg(coalesce(run_end, fallback_end).alias("end"))
        .select(
            "cluster_id",
            "start.log_day",
            "start.line_no",
            started_at.alias("started_at"),
            "end.outcome",
            seconds_between(started_at, col("end.logged_at")).alias("duration_seconds"),
            "end.last_step",
        )
    )


def compute_step_durations(lines: DataFrame) -> DataFrame:
    """Aggregate durations by day and step, measured up to the cluster's next timestamped line.

    A step is a message with its numbers replaced by '#'. Idle time between runs is excluded.
    """
    enriched = with_preceding_aggregates(
        _parse_timestamped_messages(lines),
        ["cluster_id"],
        _POSITION_COLUMNS,
        step=(F.max, _position_struct("logged_at", "message")),
    )
    follows_run_end = col("step.message").isin(
        log_text.RUN_FINISHED, log_text.RUN_FAILED
    )
    duration = seconds_between(col("step.logged_at"), col("logged_at"))
    return (
        enriched.filter(~follows_run_end & (col("message") != log_text.RUN_STARTED))
        .groupBy(
            "step.log_day", regexp_replace("step.message", _NUMBER, "#").alias("step")
        )
        .agg(
            count("*").alias("n_times"),
            F.sum(duration).alias("total_seconds"),
            avg(duration).alias("mean_seconds"),
            F.max(duration).alias("max_seconds"),
        )
    )


def extract_accuracy_history(lines: DataFrame) -> DataFrame:
    """Extract each accuracy and the previous one for its cluster, classifier and feature set."""
    message = col("message")
    is_result = message.rlike(_ACCURACY_LINE)
    has_feature_set = message.startswith(log_text.FEATURES_PREFIX)
    # A run start also begins a new section, resetting the feature set to null.
    is_heading = has_feature_set | (message == log_text.RUN_STARTED)
    after_prefix = substr(message, lit(len(log_text.FEATURES_PREFIX) + 1))
    feature_set = when(has_feature_set, after_prefix)
    sections = with_preceding_aggregates(
        _parse_timestamped_messages(lines).filter(is_heading | is_result),
        ["cluster_id"],
        _POSITION_COLUMNS,
        heading=(
            F.max,
            when(is_heading, _position_struct(feature_set.alias("feature_set"))),
        ),
    )

    value = regexp_extract(message, _ACCURACY_LINE, 2)
    results = sections.filter(is_result).select(
        "cluster_id",
        *_POSITION_COLUMNS,
        "logged_at",
        regexp_extract(message, _ACCURACY_LINE, 1).alias("classifier"),
        "heading.feature_set",
        when(value.rlike(r"\A\d++(?:\.\d++)?\z"), value.try_cast("double")).alias(
            "accuracy"
        ),
    )
    return with_preceding_aggregates(
        stage(results, "accuracies"),
        ["cluster_id", "classifier", "feature_set"],
        _POSITION_COLUMNS,
        previous=(
            F.max,
            when(col("accuracy").isNotNull(), _position_struct("accuracy")),
        ),
    ).select(*results.columns, col("previous.accuracy").alias("previous_accuracy"))
