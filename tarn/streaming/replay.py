"""Replay a stored table through a streaming job, for backfills or comparison with a batch job."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from tarn.functions.clock import in_time_range
from tarn.sources.schemas import ARRIVAL_COLUMNS
from tarn.sources.scratch import ScratchFolder
from tarn.streaming.runs import StartedQueries, await_queries, read_file_stream


def replay_table(
    df: DataFrame,
    table: str,
    start_job: Callable[[DataFrame], StartedQueries],
    n_deliveries: int = 2,
) -> DataFrame:
    """Replay all rows of a raw table, unchanged, as a file stream in arrival order.

    ``start_job`` takes that stream and starts a job that stops once it has caught up. It is called
    after every delivery, so the job restarts from its checkpoint between deliveries.
    The temporary files are deleted at the end. Returns the fully consumed stream.
    """
    arrival_col = ARRIVAL_COLUMNS[table]
    quantiles = [i / n_deliveries for i in range(1, n_deliveries + 1)]
    upper_bounds = (
        df.agg(percentile_approx(arrival_col, quantiles, 100)).first()[0] or []
    )
    with ScratchFolder(df.sparkSession, "inbox") as input_folder:
        stream = read_file_stream(df.sparkSession, input_folder.path, table)
        for since, until in pairwise([None, *upper_bounds[:-1], None]):
            delivery_df = df.filter(in_time_range(col(arrival_col), since, until))
            delivery_df.write.mode("append").parquet(input_folder.path)
            await_queries(start_job(stream))
    return stream
