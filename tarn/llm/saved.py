"""Save and load fitted models as small tables of named arrays on any Spark-supported filesystem."""

import io

import numpy as np
from pyspark.sql import SparkSession

from tarn.session import create_small_dataframe

_ARRAYS_SCHEMA = "kind STRING, name STRING, content BINARY"


def _to_npy_bytes(values: np.typing.ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()


def save_arrays(
    spark: SparkSession, path: str, kind: str, **arrays: np.typing.ArrayLike
) -> None:
    """Write a model's arrays to Parquet, tagged with ``kind``. Fails if ``path`` already exists."""
    rows = [(kind, name, _to_npy_bytes(values)) for name, values in arrays.items()]
    create_small_dataframe(spark, rows, _ARRAYS_SCHEMA).coalesce(1).write.parquet(path)


def load_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Load arrays written by :func:`save_arrays`. Pickle is disabled to prevent code execution."""
    arrays_df = spark.read.schema(_ARRAYS_SCHEMA).parquet(path)
    rows = arrays_df.filter(arrays_df.kind == kind).collect()
    if not rows:
        raise ValueError(f"{path} holds no {kind} model")
    return {
        row.name: np.load(io.BytesIO(row.content), allow_pickle=False) for row in rows
    }
