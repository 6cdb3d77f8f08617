"""Upserts on plain Parquet, for lakes without a table format that supports MERGE."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lead, lit
from pyspark.sql.types import StructType

from tarn.session import cached
from tarn.sources import files

# At this many data directories, the next load compacts the smaller ones into its own. A directory
# is skipped while it is over COMPACTION_RATIO times the combined size of all later ones.
MAX_FOLDERS = 16
COMPACTION_RATIO = 4

Progress = dict[str, Any]


@dataclass(frozen=True)
class _CommitRecord:
    """A snapshot of the table's metadata after a load.

    ``folders`` maps each data directory to its size in bytes, oldest first. ``loads`` lists all
    committed load IDs as [first, last] ranges, so a stream's batches collapse into one entry.
    """

    key: Sequence[str] = ()
    schema: dict[str, Any] | None = None
    folders: dict[str, int] = field(default_factory=dict)
    loads: Sequence[list[int]] = ()
    progress: Progress = field(default_factory=dict)


class KeyedTable:
    """A single-writer, incrementally loaded table with one row per non-null key.

    Each load writes only its changed rows to a new directory, then a commit record listing the
    table's directories. Readers use the latest commit, so partial loads are invisible, and a
    committed load is never applied again. The commit also stores the job's ``progress``, which is
    therefore updated atomically with the data. Nothing is ever deleted; see
    :meth:`superseded_folders`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._n_loads = 0
        self._record = _CommitRecord()

    def n_loads(self) -> int:
        """Return the number of committed loads."""
        self._latest()
        return self._n_loads

    def has_load(self, load_id: int) -> bool:
        """Return whether ``load_id`` has been committed."""
        return any(first <= load_id <= last for first, last in self._latest().loads)

    def progress(self) -> Progress:
        """Return the job progress from the latest commit; empty before the first load."""
        return self._latest().progress

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return _get_current_rows(self._parts(), self._record.key)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``df``."""
        matched_df = _union_numbered_parts(self._parts()).join(
            df, list(self._record.key), "left_semi"
        )
        return _get_latest_per_key(matched_df, self._record.key)

    def superseded_folders(self) -> list[str]:
        """List data directories from earlier loads that the table no longer references."""
        active_dirs = self._latest().folders
        uncommitted_prefix = _folder_prefix(self._n_loads + 1)
        return [
            f"{self._path}/{name}"
            for name in files.list_names(self._spark, self._path)
            if _folder_prefix(0) < name < uncommitted_prefix and name not in active_dirs
        ]

    def replace(
        self,
        load_id: int,
        df: DataFrame,
        key: Sequence[str],
        progress: Progress | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``."""
        if not self.has_load(load_id):
            self._apply(load_id, df, key, 0, progress)

    def upsert(
        self,
        load_id: int,
        df: DataFrame,
        key: Sequence[str],
        progress: Progress | None = None,
    ) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        if self.has_load(load_id):
            return
        sizes = list(self._record.folders.values())
        n_retained = len(sizes)
        if n_retained >= MAX_FOLDERS:
            compactable = (
                i
                for i in range(n_retained)
                if sizes[i] <= COMPACTION_RATIO * sum(sizes[i + 1 :])
            )
            n_retained = next(compactable, n_retained - 1)
            df = _get_current_rows([*self._parts()[n_retained:], df], key)
        self._apply(load_id, df, key, n_retained, progress)

    def merge(
        self,
        load_id: int,
        df: DataFrame,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Combine ``df`` (one row per key) with the matching stored rows and upsert the result.

        ``combine`` must aggregate to one row per key and preserve the columns.
        """
        if self.has_load(load_id):
            return
        if self._n_loads == 0:
            self.replace(load_id, df, key, progress)
            return
        with cached(df):
            self.upsert(
                load_id, combine(df.unionByName(self.matching(df))), key, progress
            )

    def _record_path(self, version: int) -> str:
        return f"{self._path}/_loads/{version:010d}.json"

    def _latest(self) -> _CommitRecord:
        """Find the latest commit by exponential search, which relies on consecutive versions."""
        version, step = self._n_loads, 1
        while step:
            if files.exists(self._spark, self._record_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._n_loads:
            self._record = _CommitRecord(
                **files.read_json(self._spark, self._record_path(version))
            )
            self._n_loads = version
        return self._record

    def _parts(self) -> list[DataFrame]:
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"No load has been applied to {self._path}")
        reader = self._spark.read.schema(StructType.fromJson(commit.schema))
        return [
            reader.parquet(f"{self._path}/{data_dir}") for data_dir in commit.folders
        ]

    def _apply(
        self,
        load_id: int,
        df: DataFrame,
        key: Sequence[str],
        n_retained: int,
        progress: Progress | None,
    ) -> None:
        """Write ``df`` to a new directory and commit it on top of the first ``n_retained`` ones."""
        version = self._n_loads + 1
        data_dir = f"{_folder_prefix(version)}{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self._path}/{data_dir}")
        dir_sizes = dict(list(self._record.folders.items())[:n_retained])
        dir_sizes[data_dir] = files.size_in_bytes(
            self._spark, f"{self._path}/{data_dir}"
        )
        load_ranges = _merge_ranges([*self._record.loads, [load_id, load_id]])
        commit = _CommitRecord(
            list(key), df.schema.jsonValue(), dir_sizes, load_ranges, progress or {}
        )
        files.write_json(self._spark, self._record_path(version), asdict(commit))


def _folder_prefix(version: int) -> str:
    return f"rows-{version:010d}-"


def _merge_ranges(ranges: Sequence[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, last in sorted(ranges):
        if merged and merged[-1][1] + 1 == first:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged


def _union_numbered_parts(parts: Sequence[DataFrame]) -> DataFrame:
    numbered_parts = (part.withColumn("_part", lit(i)) for i, part in enumerate(parts))
    return reduce(DataFrame.unionByName, numbered_parts)


def _get_latest_per_key(numbered_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the highest ``_part``. Keys must be unique within each part."""
    is_latest = lead("_part").over(Window.partitionBy(*key).orderBy("_part")).isNull()
    return (
        numbered_df.withColumn("_is_last", is_latest)
        .filter("_is_last")
        .drop("_part", "_is_last")
    )


def _get_current_rows(parts: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return the latest row per key across ``parts``. The large base part is only anti-joined."""
    base_df, *deltas = parts
    if not deltas:
        return base_df
    changes_df = _union_numbered_parts(deltas)
    latest_df = _get_latest_per_key(changes_df, key) if len(deltas) > 1 else deltas[0]
    return latest_df.unionByName(base_df.join(changes_df, list(key), "left_anti"))
