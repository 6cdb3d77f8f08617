"""Streaming sources, sinks and query lifecycle helpers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarn.session import session_settings
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.schemas import RAW_SCHEMAS
from tarn.sources.sinks import write_table

StartedQueries = StreamingQuery | Sequence[StreamingQuery]

BATCH_COLUMN = "batch"

# Use RocksDB to keep streaming state on disk rather than on the executor heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the table's declared schema.

    The jobs accept any streaming DataFrame with that schema, so a message broker source also works.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own table partition, which is overwritten on replay."""
    write_table(df, f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows that :func:`write_batch` has written to a table."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def add_batch_totals(
    totals: DataFrame, table: KeyedTable, key: Sequence[str], batch_id: int
) -> None:
    """Store a batch's partial aggregates, to be summed on read. Earlier totals are not read."""
    batch_totals = totals.withColumn(BATCH_COLUMN, lit(batch_id).cast("long"))
    table.upsert(batch_id, batch_totals, [*key, BATCH_COLUMN], table.progress())


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger interval of a streaming query.

    Without an ``interval``, such as '1 minute', the query processes the available data and stops.
    Sinks identify batches by ID, so a checkpoint and its output tables must be kept together.
    """

    checkpoint: str
    interval: str | None = None

    def part(self, name: str) -> "StreamRun":
        """Return a run with its own checkpoint subfolder, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def append_to(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append to a Parquet table. The sink's metadata log hides files of uncommitted batches."""
        writer = df.writeStream.format("parquet").option("path", path)
        return self._start(df.sparkSession, writer.partitionBy(*partition_by))

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. A restart may replay a batch."""
        writer = df.writeStream.outputMode(mode).foreachBatch(handler)
        return self._start(df.sparkSession, writer)

    def upsert_into(
        self, df: DataFrame, path: str, key: Sequence[str]
    ) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation into a keyed table."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table = KeyedTable(batch_df.sparkSession, path)
            if table.has_load(batch_id):
                # The state store advances only if the replayed batch is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_id, batch_df, key)

        return self.for_each_batch(df, upsert_batch, mode="update")

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(spark, _STATE_STORE_CONFIG):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def await_queries(started_queries: StartedQueries) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise its error."""
    queries = (
        started_queries if isinstance(started_queries, Sequence) else [started_queries]
    )
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
