"""Job log format shared by log writers and parsers."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, replace, substr, substring, when

from tarn.functions.clock import try_parse_timestamp

RUN_STARTED = "Run started"
RUN_FINISHED = "Run finished"
RUN_FAILED = "Run failed"
FEATURES_PREFIX = "Features: "
ACCURACY_MESSAGE = "Classifier: {classifier} / Accuracy: {accuracy}"

# Format strings for a log line (timestamp, message) and a daily log file name.
LINE_FORMAT = "[%s] - %s"
LOG_FILE_FORMAT = "%s-log_spark.txt"

_TIMESTAMP_PREFIX_PATTERN = r"\A\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\] - "
_TIMESTAMP_LENGTH = len("YYYY-MM-DD HH:MM:SS")
_TIMESTAMP_PREFIX_LENGTH = len(LINE_FORMAT % ("", "")) + _TIMESTAMP_LENGTH


def parse_log_timestamp(line: Column) -> Column:
    """Parse a line's timestamp; return null for tracebacks, partial lines and invalid dates."""
    return when(
        line.rlike(_TIMESTAMP_PREFIX_PATTERN),
        try_parse_timestamp(substring(line, 2, _TIMESTAMP_LENGTH)),
    )


def extract_log_message(line: Column) -> Column:
    """Return the message that follows a log line's timestamp prefix."""
    return substr(line, lit(_TIMESTAMP_PREFIX_LENGTH + 1))


def log_file_name(day: Column) -> Column:
    """Return the file name of a day's merged log, such as '20240105-log_spark.txt'."""
    return format_string(LOG_FILE_FORMAT, replace(day.cast("string"), lit("-")))
