"""Apply retention rules. Input data is never deleted, only listed as expired."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tarn.operators.storage import (
    EXPIRE,
    LAYER_RULES,
    LOG_RETENTION_DAYS,
    RetentionRule,
    pending_action,
)
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.scratch import ScratchFolder
from tarn.sources.sinks import append_new, write_gathered


def apply_lifecycle(
    objects_df: DataFrame,
    inventory_table: KeyedTable,
    manifest_path: str,
    as_of: date,
    rules: Sequence[RetentionRule] = LAYER_RULES,
) -> DataFrame:
    """Apply lifecycle rules as of a date and write the updated inventory and an action manifest.

    The manifest lists the objects for the storage system to expire or transition. The inventory
    gains ``moved_on``, the date of each object's latest storage class transition. ``objects_df``
    may be the stored inventory itself; rerunning for the same date then changes neither output.
    """
    action = col("action")
    evaluated_df = objects_df.withColumn("action", pending_action(as_of, rules))
    pending_df = evaluated_df.filter(action.isNotNull()).select(
        "object_id", "bucket_name", "object_key", "size_bytes", "storage_class", action
    )
    append_new(pending_df, f"{manifest_path}/as_of={as_of}", ["object_id", "action"])

    previous_moved_on = (
        col("moved_on") if "moved_on" in objects_df.columns else lit(None)
    )
    retained_df = evaluated_df.filter(~action.eqNullSafe(EXPIRE)).withColumns(
        {
            "storage_class": coalesce(action, "storage_class"),
            "moved_on": when(action.isNotNull(), as_of).otherwise(previous_moved_on),
        }
    )
    inventory_table.replace(
        inventory_table.n_loads() + 1, retained_df.drop("action"), ["object_id"]
    )
    return inventory_table.read()


class RetainedLog:
    """A per-run copy of a log table, partitioned by ``log_day``, with partition-level expiry."""

    def __init__(self, lines_df: DataFrame) -> None:
        self._reader = lines_df.sparkSession.read.schema(lines_df.schema)
        self._folder = ScratchFolder(lines_df.sparkSession, "retained-log")
        self.path = self._folder.path
        write_gathered(lines_df, self.path, ["log_day"])

    def read(self) -> DataFrame:
        """Read the retained log lines."""
        return self._reader.parquet(self.path)

    def expire(self, as_of: date, retention_days: int = LOG_RETENTION_DAYS) -> None:
        """Delete partitions at least ``retention_days`` old without reading or rewriting rows."""
        partition_dates = {
            name: date.fromisoformat(name.partition("=")[2])
            for name in self._folder.names()
        }
        self._folder.remove(
            {
                name
                for name, day in partition_dates.items()
                if (as_of - day).days >= retention_days
            }
        )
