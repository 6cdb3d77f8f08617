"""The shared run log: append-only JSON Lines, partitioned by day."""

import json
import logging
import threading
import traceback
import uuid
from datetime import datetime, timezone
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit

from tarn.functions.log_text import LINE_FORMAT, RUN_FAILED, RUN_FINISHED, RUN_STARTED
from tarn.sources import files

logger = logging.getLogger(__name__)

RUN_LOG_SCHEMA = """
    logged_at TIMESTAMP_NTZ, job STRING, run_id STRING, entry_no INT,
    scope STRING, measure STRING, amount BIGINT, message STRING, line STRING, log_day DATE
"""


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


class RunLog:
    """Writes one job run's entries to the log in ``log_dir``.

    As a context manager it also logs the run's start and outcome, with a traceback on failure.
    Entries are flushed at each new stage and on exit. Every write creates a new file, so
    concurrent runs never conflict.
    """

    def __init__(self, spark: SparkSession, log_dir: str, job: str) -> None:
        self.run_id = uuid.uuid4().hex
        self._spark = spark
        self._folder = log_dir
        self._job = job
        self._n_entries = 0
        self._unwritten: dict[str, list[str]] = {}
        self._lock = threading.Lock()

    def __enter__(self) -> "RunLog":
        self.stage(RUN_STARTED)
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        tb: TracebackType | None,
    ) -> None:
        self.note(RUN_FINISHED if error is None else RUN_FAILED)
        if error is not None:
            self.note("".join(traceback.format_exception(error)).rstrip())
        self.flush()

    def note(self, message: str) -> None:
        """Log a message."""
        self._add(message)

    def count(self, measure: str, amount: int, scope: str | None = None) -> None:
        """Log a count as structured, queryable fields. ``scope`` identifies what it applies to."""
        label = measure if scope is None else f"{scope} {measure}"
        self._add(f"{label}: {amount}", scope=scope, measure=measure, amount=amount)

    def stage(self, name: str) -> None:
        """Log the start of a stage and flush, in case the process is killed."""
        self.note(name)
        self.flush()

    def append_notes(self, messages_df: DataFrame) -> None:
        """Log each ``message`` in a DataFrame, like :meth:`note` but written by the executors."""
        now = utc_now()
        with self._lock:
            common_fields = self._next_entry(now)
        entries_df = messages_df.withColumns(
            {name: lit(value) for name, value in common_fields.items()}
            | {"line": format_string(LINE_FORMAT, lit(str(now)), "message")}
        )
        # Spark stages files inside the output directory, so concurrent runs must not share one.
        entries_df.write.json(f"{self._folder}/log_day={now.date()}/{uuid.uuid4().hex}")

    def append_counts(self, counts_df: DataFrame) -> None:
        """Log each (scope, measure, amount) row in a DataFrame, like :meth:`count`."""
        message = format_string("%s %s: %d", "scope", "measure", "amount")
        self.append_notes(counts_df.withColumn("message", message))

    def flush(self) -> None:
        """Write buffered entries to storage."""
        with self._lock:
            pending_by_day, self._unwritten = self._unwritten, {}
        for day, entries in pending_by_day.items():
            path = f"{self._folder}/log_day={day}/{uuid.uuid4().hex}.json"
            files.write_text(self._spark, path, "\n".join(entries) + "\n")

    def _next_entry(self, now: datetime) -> dict[str, object]:
        self._n_entries += 1
        return {
            "logged_at": now.isoformat(),
            "job": self._job,
            "run_id": self.run_id,
            "entry_no": self._n_entries,
            "log_day": now.date().isoformat(),
        }

    def _add(self, message: str, **extra_fields: object) -> None:
        now = utc_now()
        line = LINE_FORMAT % (now, message)
        logger.info(line)
        with self._lock:
            entry = (
                self._next_entry(now)
                | extra_fields
                | {"message": message, "line": line}
            )
            self._unwritten.setdefault(entry["log_day"], []).append(json.dumps(entry))


def read_run_log(spark: SparkSession, log_dir: str, day: str = "*") -> DataFrame:
    """Read the log entries of all runs. ``day`` is an ISO date or a glob such as '2024-01-*'."""
    reader = spark.read.schema(RUN_LOG_SCHEMA).option("recursiveFileLookup", True)
    return reader.json(f"{log_dir}/log_day={day}")
