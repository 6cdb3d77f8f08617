"""Min-max scaling of plain arrays, which unlike MLlib vectors may differ in length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, forall, posexplode, when

from tarn.functions.numbers import is_finite
from tarn.operators.lookup import join_lookup
from tarn.sources.scratch import stage


def explode_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    """Explode vectors into (key, dim, value) rows, skipping vectors with non-finite elements."""
    double_vector = col(vector_col).cast("array<double>")
    return df.filter(forall(vector_col, is_finite)).select(
        key, posexplode(double_vector).alias("dim", "value")
    )


def compute_dimension_ranges(elements: DataFrame) -> DataFrame:
    """Compute each dimension's min and max, and the number of vectors with that dimension."""
    return elements.groupBy("dim").agg(
        F.min("value").alias("dim_min"),
        F.max("value").alias("dim_max"),
        count("*").alias("n_vectors"),
    )


def scale_to_unit_range(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    """Min-max scale each element to [0, 1] per dimension, using 0.5 for constant dimensions."""
    elements = explode_vectors(df, key, vector_col)
    ranges = stage(compute_dimension_ranges(elements), "dimension-ranges")
    low, high = col("dim_min"), col("dim_max")
    scaled = when(high > low, (col("value") - low) / (high - low)).otherwise(0.5)
    return join_lookup(elements, ranges, "dim", weight="n_vectors").select(
        key, "dim", low, high, scaled.alias("scaled")
    )
