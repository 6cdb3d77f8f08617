"""Column expressions for accessing the contents of MLlib vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrays_zip, lit, unwrap_udt


def sparse_indices(vector: Column) -> Column:
    """Return the indices of a sparse vector's stored values, in ascending order."""
    return unwrap_udt(vector)["indices"]


def stored_values(vector: Column) -> Column:
    """Return a vector's stored values, aligned with :func:`sparse_indices` if it is sparse."""
    return unwrap_udt(vector)["values"]


def sparse_entries(vector: Column) -> Column:
    """Return a sparse vector's (bucket_no, value) pairs, for use with ``F.inline``."""
    return arrays_zip(
        sparse_indices(vector).alias("bucket_no"), stored_values(vector).alias("value")
    )


def vector_sum(vector: Column) -> Column:
    """Return the sum of a vector's elements."""
    return aggregate(stored_values(vector), lit(0.0), lambda acc, x: acc + x)
