"""Connected components of an edge list, using alternating small-star and large-star steps.

Implements Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii (SoCC 2014). The iteration count
is logarithmic in the component size, and the edge count never increases. Both steps are salted to
handle skew, so a node with a third of all edges is spread across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tarn.operators.salting import salted_join, with_group_totals
from tarn.sources.scratch import stage_with_shuffle_cleanup


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    low, lowest = col("low"), col("lowest")
    return with_group_totals(edges, ["high"], "low", lowest=(F.min, low)).select(
        when(low == lowest, col("high")).otherwise(low).alias("high"),
        lowest.alias("low"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    parents = (
        edges.groupBy("high").agg(F.min("low").alias("parent")).toDF("low", "parent")
    )
    return salted_join(edges, parents, ["low"], "high", "left").select(
        "high", coalesce("parent", "low").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each node ``id``, given edges from ``left`` to ``right``.

    A component is identified by its smallest node id. That root node is omitted from the output,
    as are nodes with no edge to another node.
    """
    endpoints = greatest("left", "right").alias("high"), least("left", "right").alias(
        "low"
    )
    edges = stage_with_shuffle_cleanup(
        input_edges.select(*endpoints).filter(col("high") > col("low")).distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = stage_with_shuffle_cleanup(
            _large_star(_small_star(edges)).distinct(), "edges"
        )
    return edges.toDF("id", "component")
