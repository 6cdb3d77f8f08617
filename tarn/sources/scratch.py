"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They survive the loss of any executor. Each lies in a new folder of its own, which is removed when
the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tarn.session import is_local, session_settings
from tarn.sources import files
from tarn.sources.sinks import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TINY_TABLE_BYTES = 64 << 10


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tarn-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


class ScratchFolder:
    """A temporary directory created by this run. The library deletes only from such directories."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self.path = (
            f"{shared_folder(spark).rstrip('/')}/tarn-{label}-{uuid.uuid4().hex}"
        )
        fs, hadoop_path = files.get_fs_and_path(spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *_: object) -> None:
        """Empty the directory when the ``with`` block ends, rather than on application exit."""
        self.remove(set(self.names()))

    def names(self) -> list[str]:
        """List the names of the directory's non-hidden top-level entries."""
        return files.list_names(self._spark, self.path)

    def remove(self, names_to_delete: set[str]) -> None:
        """Recursively delete the entries from :meth:`names` that are in ``names_to_delete``."""
        for name in self.names():
            if name in names_to_delete:
                fs, hadoop_path = files.get_fs_and_path(
                    self._spark, f"{self.path}/{name}"
                )
                fs.delete(hadoop_path, True)


def _materialize(
    df: DataFrame, scratch_dir: ScratchFolder, partition_by: Sequence[str] = ()
) -> DataFrame:
    path = f"{scratch_dir.path}/rows"
    staged_df = write_table(df, path, partition_by)
    is_tiny = files.size_in_bytes(df.sparkSession, path) < TINY_TABLE_BYTES
    return staged_df.coalesce(1) if is_tiny else staged_df


def stage(df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table and return a DataFrame that reads it.

    A tiny table is coalesced to one partition to avoid downstream shuffles.
    """
    return _materialize(df, ScratchFolder(df.sparkSession, label), partition_by)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each action's shuffle files are deleted as soon as it finishes."""
    return session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def _materialize_with_shuffle_cleanup(
    df: DataFrame, scratch_dir: ScratchFolder
) -> DataFrame:
    with shuffle_cleanup(df.sparkSession):
        return _materialize(df, scratch_dir)


def stage_with_shuffle_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Like :func:`stage`, but delete shuffle files immediately. Intended for steps of long jobs.

    Spark would otherwise keep them until garbage collection, so disk usage would grow each step.
    """
    return _materialize_with_shuffle_cleanup(df, ScratchFolder(df.sparkSession, label))


@contextmanager
def settled(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`stage_with_shuffle_cleanup`, but delete the table after the ``with`` block."""
    with ScratchFolder(df.sparkSession, label) as scratch_dir:
        yield _materialize_with_shuffle_cleanup(df, scratch_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike :func:`stage`, this preserves partitioning and row order."""
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    fs, hadoop_path = files.get_fs_and_path(df.sparkSession, checkpoint_path)
    fs.deleteOnExit(hadoop_path)
    return checkpointed_df
