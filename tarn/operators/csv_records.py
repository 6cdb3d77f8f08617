"""Parse numbered CSV lines (file_id, line_no, line_text) into records.

A file's lowest-numbered line is its header. The readers return every record, accepted or not, as
(file_id, line_no, n_lines, raw_text, reason). ``reason`` is null for an accepted record.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    from_csv,
    get,
    least,
    lit,
    max_by,
    when,
    zeroifnull,
)

from tarn.functions.csv_text import (
    count_fields,
    has_odd_quotes,
    is_header,
    is_well_formed,
    split_fields,
)
from tarn.functions.lines import concat_lines, first_line_value
from tarn.functions.reviews import SENTIMENTS
from tarn.operators.lookup import TEXT_BROADCAST_FACTOR, join_lookup
from tarn.operators.ordered import with_preceding_aggregates
from tarn.sources.schemas import (
    REVIEW_CSV_COLUMNS,
    REVIEW_CSV_OPTIONS,
    REVIEW_CSV_SCHEMA,
)
from tarn.sources.scratch import stage
from tarn.sources.text_files import add_line_numbers, scan_lines

BAD_HEADER = "bad_header"
BAD_QUOTING = "bad_quoting"
AFTER_BAD_QUOTING = "after_bad_quoting"
WRONG_FIELD_COUNT = "wrong_field_count"

# Spark's CSV parser fails the whole job on a line with more fields than this.
MAX_REPAIRED_FIELDS = 20_480


class CsvMode(Enum):
    """Strategy for parsing lines into records."""

    SINGLE_LINE = "single-line"
    MULTI_LINE = "multi-line"
    TOLERANT = "tolerant"


def _with_header_info(
    lines: DataFrame, is_valid_header: Column, *extra_aggs: Column
) -> DataFrame:
    """Add the file's header line number and header validity flag to each line."""
    file_stats = lines.groupBy("file_id").agg(
        count("*").alias("file_lines"),
        F.min("line_no").alias("header_no"),
        first_line_value(is_valid_header).alias("header_ok"),
        *extra_aggs,
    )
    staged = stage(file_stats, "csv-files")
    return join_lookup(
        lines, staged, "file_id", weight="file_lines", room=TEXT_BROADCAST_FACTOR
    )


def _stage_by_fault(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stage lines partitioned by ``fault`` so valid and invalid lines can be read separately."""
    text = col("line_text")
    fault = (
        when(is_well_formed(text, len(columns)), None)
        .when(is_well_formed(text), WRONG_FIELD_COUNT)
        .otherwise(BAD_QUOTING)
    )
    validated = lines.withColumns(
        {"is_header": is_header(text, columns), "fault": fault}
    )
    return stage(validated, "csv-lines", ["fault"])


def read_csv_lines(
    spark: SparkSession, input_dir: str, columns: Sequence[str] = REVIEW_CSV_COLUMNS
) -> DataFrame:
    """Read the files under ``input_dir`` as numbered lines, validating them in the same pass."""
    validated = _stage_by_fault(scan_lines(spark, input_dir), columns)
    return add_line_numbers(validated, header_ok="is_header").withColumn(
        "header_no", lit(1)
    )


def single_line_records(
    lines: DataFrame, columns: Sequence[str] = REVIEW_CSV_COLUMNS
) -> DataFrame:
    """Parse each non-empty line as one record, so a malformed line cannot affect other records.

    Lines already validated by :func:`read_csv_lines` are not revalidated.
    """
    if "fault" not in lines.columns:
        lines = _with_header_info(_stage_by_fault(lines, columns), col("is_header"))
    text = col("line_text")
    fault = col("fault")
    header_ok = col("header_ok")

    def select_records(condition: Column, reason: Column) -> DataFrame:
        return lines.filter(condition).select(
            "file_id",
            "line_no",
            lit(1).alias("n_lines"),
            text.alias("raw_text"),
            reason.alias("reason"),
        )

    is_record = header_ok & (col("line_no") > col("header_no")) & (text != "")
    return select_records(is_record, fault).union(
        select_records(~header_ok, lit(BAD_HEADER))
    )


def _with_record_boundaries(lines: DataFrame) -> DataFrame:
    """Add each line's record start, whether it ends inside quotes and whether its quoting is valid.

    Up to a file's first quoting error, a line starts inside a quoted field if and only if an odd
    number of preceding lines have an odd quote count. The last such line starts the record. Adding
    the missing opening and closing quotes then lets each line be validated independently.
    """
    text = col("line_text")
    is_unbalanced = col("odd")
    quote_state = with_preceding_aggregates(
        lines.withColumn("odd", has_odd_quotes(text)),
        keys=["file_id"],
        order=["line_no"],
        n_odd=(F.sum, when(is_unbalanced, 1)),
        last_odd=(F.max, when(is_unbalanced, col("line_no"))),
    )
    starts_in_quotes = zeroifnull("n_odd") % 2 == 1
    ends_in_quotes = starts_in_quotes != is_unbalanced
    balanced = concat_ws(
        "", when(starts_in_quotes, '"'), text, when(ends_in_quotes, '"')
    )
    return quote_state.select(
        "file_id",
        "line_no",
        "line_text",
        when(starts_in_quotes, col("last_odd"))
        .otherwise(col("line_no"))
        .alias("start_no"),
        ends_in_quotes.alias("ends_open"),
        is_well_formed(balanced, strict=True).alias("quotes_ok"),
    )


def multi_line_records(
    lines: DataFrame, columns: Sequence[str] = REVIEW_CSV_COLUMNS
) -> DataFrame:
    """Parse records whose quoted fields may span multiple lines.

    Record boundaries are ambiguous after a quoting error, so the rest of the file is rejected line
    by line. Only correctly quoted records are reassembled, which prevents an unclosed quote from
    collecting the remainder of a large file into one row.
    """
    text = col("line_text")
    line_no = col("line_no")
    start_no = col("start_no")
    first_error = least(
        F.min(when(~col("quotes_ok"), start_no)),
        max_by(when(col("ends_open"), start_no), "line_no"),
    )
    reason = (
        when(~col("header_ok"), BAD_HEADER)
        .when(start_no == col("first_error"), BAD_QUOTING)
        .when(start_no > col("first_error"), AFTER_BAD_QUOTING)
    )
    staged = stage(_with_record_boundaries(lines), "csv-lines")
    validated = _with_header_info(
        staged, is_header(text, columns), first_error.alias("first_error")
    )
    validated = validated.withColumn("reason", reason)

    is_valid = col("reason").isNull()
    is_fragment = is_valid & (col("ends_open") | (start_no < line_no))
    is_skipped = is_valid & ((line_no == col("header_no")) | (text == ""))
    single_line = validated.filter(~is_fragment & ~is_skipped).select(
        "file_id", "line_no", lit(1).alias("n_lines"), text.alias("raw_text"), "reason"
    )
    multi_line = (
        validated.filter(is_fragment)
        .groupBy("file_id", "start_no")
        .agg(
            count("*").cast("int").alias("n_lines"),
            concat_lines(text).alias("raw_text"),
        )
        .withColumnRenamed("start_no", "line_no")
    )
    field_count_error = when(
        ~is_well_formed(col("raw_text"), len(columns)), WRONG_FIELD_COUNT
    )
    records = single_line.unionByName(multi_line, allowMissingColumns=True)
    return records.withColumn("reason", coalesce("reason", field_count_error))


def parse_accepted_records(
    records: DataFrame, columns: Sequence[str] = REVIEW_CSV_COLUMNS
) -> DataFrame:
    """Split the raw text of accepted records into ``columns``. Empty fields become null."""
    fields = {name: col("fields")[index] for index, name in enumerate(columns)}
    return (
        records.filter(col("reason").isNull())
        .withColumn("fields", split_fields(col("raw_text")))
        .withColumns({name: when(field != "", field) for name, field in fields.items()})
        .drop("raw_text", "reason", "fields")
    )


def _is_repairable() -> Column:
    """Match lines Spark's CSV reader accepts: non-blank, within the field limit, valid header."""
    text, reason = col("raw_text"), col("reason")
    within_limit = count_fields(text) <= MAX_REPAIRED_FIELDS
    return reason.isNull() | (
        (reason != BAD_HEADER) & text.rlike(r"[^\x00- ]") & within_limit
    )


def parse_permissive_records(records: DataFrame) -> DataFrame:
    """Parse single-line review records, including malformed ones, with Spark's CSV parser.

    The parser fills missing fields with null, drops extra ones and handles bad quoting on a
    best-effort basis. ``repaired`` holds the validation error that was tolerated, if any.
    """
    parsed = from_csv("raw_text", REVIEW_CSV_SCHEMA, REVIEW_CSV_OPTIONS)
    return (
        records.filter(_is_repairable())
        .withColumn("parsed", parsed)
        .select(
            "file_id", "line_no", "n_lines", "parsed.*", col("reason").alias("repaired")
        )
    )


def parse_review_records(
    lines: DataFrame, mode: CsvMode
) -> tuple[DataFrame, DataFrame]:
    """Return accepted records with parsed fields and rejected records with raw text and reason."""
    reader = multi_line_records if mode is CsvMode.MULTI_LINE else single_line_records
    records = reader(lines)
    if mode is CsvMode.TOLERANT:
        return parse_permissive_records(records), records.filter(~_is_repairable())
    return parse_accepted_records(records), records.filter(col("reason").isNotNull())


def build_file_validation_report(lines: DataFrame) -> DataFrame:
    """Report header validity and data quality counts for each review file.

    To avoid a join, all lines are counted and the header's contribution is then subtracted.
    """
    text = col("line_text")
    fields = when(is_well_formed(text, len(REVIEW_CSV_COLUMNS)), split_fields(text))
    is_complete = ~array_contains("fields", "")
    checks = {
        "n_lines": lit(True),
        "n_blank": text == "",
        "n_malformed": (text != "") & col("fields").isNull(),
        "n_incomplete": ~is_complete,
        "n_complete": is_complete,
        "n_odd_sentiment": is_complete & ~get("fields", 1).isin(*SENTIMENTS),
    }
    flagged = lines.withColumn("fields", fields).withColumns(
        {name: when(condition, 1).otherwise(0) for name, condition in checks.items()}
    )
    return flagged.groupBy("file_id").agg(
        first_line_value(is_header(text, REVIEW_CSV_COLUMNS)).alias("header_ok"),
        *((F.sum(name) - first_line_value(col(name))).alias(name) for name in checks),
    )
