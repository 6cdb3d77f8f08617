"""SparkSession creation and session utilities."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Jobs repeat the same plans for each fold, load and batch; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs a dozen calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "tarn", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the deployment.

    In local mode, the number of shuffle partitions defaults to the number of cores.
    """
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def prepare_workers(spark: SparkSession) -> None:
    """Configure Python workers to run this package's code.

    Adds the package's location to the workers' PYTHONPATH, so that a checkout runs without being
    installed. Arrow batches are limited to 4 MB unless a size is already configured.
    """
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(__file__).resolve().parent.parent)
    if import_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, "4m")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` inside a ``with`` block. Blocks lost with an executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Iterative fits and small writes leave executors idle between stages, so other actions can use
    that capacity. The first error is raised once all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model weights, without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
