"""Helpers for applying NumPy functions to a DataFrame column in small Arrow slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tarn.functions.names import unique_column_name
from tarn.session import prepare_workers

# Small enough for a slice's per-character arrays to fit in the CPU cache.
SLICE_BYTES = 128 << 10

ArrayFunction = Callable[[pa.Array], pa.Array]


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Group strings or lists into slices of about ``size`` bytes or items, keeping values whole."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(lengths) - lengths) // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_column(
    spark: SparkSession,
    values: Column,
    func: ArrayFunction,
    data_type: str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a string or array column. Other columns stay in the JVM."""
    prepare_workers(spark)
    result_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(result_type)

    def map_slices(batch: pa.Array) -> pa.Array:
        chunks = [
            func(batch[span]).cast(arrow_type)
            for span in iter_slices(batch, slice_size)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into each filter on its result.
    return arrow_udf(map_slices, result_type).asNondeterministic()(values)


def with_mapped_columns(
    df: DataFrame,
    values: Column,
    func: ArrayFunction,
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace a column for each ``schema`` field of the structs returned by ``func``."""
    result_col = unique_column_name(df, "_result")
    return (
        df.withColumn(
            result_col, map_column(df.sparkSession, values, func, schema, slice_size)
        )
        .withColumns(
            {name: col(result_col)[name] for name in StructType.fromDDL(schema).names}
        )
        .drop(result_col)
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the rows of ``values`` between consecutive ``offsets`` into one binary value each."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * row_bytes)
    buffers = [None, byte_offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    binaries: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``binaries`` into values and offsets. The inverse of :func:`pack_binary`."""
    large_binaries = binaries.cast(pa.large_binary())
    array = (
        large_binaries.combine_chunks()
        if isinstance(large_binaries, pa.ChunkedArray)
        else large_binaries
    )
    _, offsets_buffer, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
