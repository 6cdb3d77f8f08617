"""Shared input readers and temporary lake setup for queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.reviews import is_complete
from tarn.operators.terms import with_terms
from tarn.sources.lake import Lake
from tarn.sources.run_log import RunLog
from tarn.sources.tables import read_table, stop_list


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Load the stop words used by the text jobs."""
    return stop_list(read_table(spark, data_dir, "stop_words"))


def read_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reviews, partitioned for parallel text processing."""
    return read_table(spark, data_dir, "reviews", spread=True)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete reviews and tokenize them into a ``terms`` column."""
    return with_terms(
        read_review_texts(spark, data_dir).filter(is_complete()),
        stop_words(spark, data_dir),
    )


@contextmanager
def temporary_run(spark: SparkSession, job_name: str) -> Iterator[tuple[Lake, RunLog]]:
    """Yield an empty temporary lake and a run log for ``job_name``."""
    lake = Lake.temporary(spark)
    with RunLog(spark, lake.run_log, job_name) as log:
        yield lake, log
