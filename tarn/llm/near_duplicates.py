"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

Exact duplicates are collapsed first. Distinct texts that share a MinHash band fall into the same
LSH bucket, and get an edge if their exact weighted Jaccard similarity meets the threshold.

Buckets are never expanded into all pairs. Members are first compared with the bucket's pivot (its
most central text), which connects most of them in linear time. Unmatched members are then compared
with all other members, in bounded-size tiles that emit edges only between unconnected texts. The
resulting clusters are the same as if every pair in every bucket had been verified.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tarn.functions.names import column
from tarn.llm.batches import unpack_binary
from tarn.llm.components import connected_components
from tarn.llm.shingles import ROUNDING_TOLERANCE, SimilarityConfig, sketches
from tarn.operators.salting import salted_join, hash_bucket, with_group_totals
from tarn.sources.scratch import stage_with_shuffle_cleanup

TILE_TEXTS = 256
EDGE_SCHEMA = pa.schema(
    {"left": pa.int64(), "right": pa.int64(), "left_own_share": pa.float64()}
)


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each probe with the tile's texts and emit one edge to each other matching group."""
    shingles, offsets = unpack_binary(tile["shingles"], np.uint64)
    weights = unpack_binary(tile["weights"], np.float32)[0].astype(float)
    unique_shingles, shingle_indices = np.unique_inverse(shingles)
    ids, totals, own_shares = (
        tile[name].to_numpy() for name in ("id", "total", "own_share")
    )
    groups = tile["group"].to_numpy().copy()

    left_indices, right_indices = [], []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        in_other_group = groups != groups[probe]
        if not in_other_group.any():
            break
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights = np.zeros(len(unique_shingles))
        probe_weights[shingle_indices[probe_slice]] = weights[probe_slice]
        intersection = np.add.reduceat(
            np.minimum(probe_weights[shingle_indices], weights), offsets[:-1]
        )
        similarity = intersection / (totals + totals[probe] - intersection)
        matches = np.flatnonzero(
            in_other_group & (similarity >= threshold - ROUNDING_TOLERANCE)
        )
        matched_groups, first_indices = np.unique(groups[matches], return_index=True)
        groups[np.isin(groups, matched_groups)] = groups[probe]
        left_indices += [probe] * len(matched_groups)
        right_indices += matches[first_indices].tolist()
    return pa.table(
        [ids[left_indices], ids[right_indices], own_shares[left_indices]], EDGE_SCHEMA
    )


def _verify_candidate_edges(
    assignments: DataFrame, sketches_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the verified edges within each tile.

    ``assignments`` has the columns ``tile``, ``id``, ``group`` and ``is_probe``.
    """
    edges = (
        salted_join(assignments, sketches_df.drop("bands"), ["id"], "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, threshold),
            from_arrow_schema(EDGE_SCHEMA),
        )
    )
    return stage_with_shuffle_cleanup(edges, "links")


def _n_tiles(n_texts: Column) -> Column:
    return ceil(n_texts / TILE_TEXTS)


def _bucket_members(sketches_df: DataFrame) -> DataFrame:
    """Return each bucket's members except its ``pivot``, the text with the lowest ``own_share``."""
    entries = sketches_df.select("id", "own_share", explode("bands").alias("bucket"))
    pivot_sort_key = struct("own_share", "id")
    members = with_group_totals(
        entries, ["bucket"], "id", size=(F.sum, lit(1)), pivot=(F.min, pivot_sort_key)
    ).withColumn("pivot", col("pivot.id"))
    return stage_with_shuffle_cleanup(
        members.where(col("id") != col("pivot")), "bucket-members"
    )


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that each pivot is compared once with each member of its buckets."""
    candidate_pairs = members.groupBy("pivot", "id").agg(
        _n_tiles(F.max("size")).alias("n_tiles")
    )
    tile = xxhash64("pivot", "n_tiles", hash_bucket(col("n_tiles"), "id"))
    return (
        candidate_pairs.select(
            tile.alias("tile"), posexplode(array("id", "pivot")).alias("place", "id")
        )
        .select(
            "tile",
            "id",
            col("id").alias("group"),
            (col("place") == 1).alias("is_probe"),
        )
        .distinct()
    )


def _assign_unmatched_tiles(members: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Assign tiles that compare members outside a bucket's most central group with all its members.

    A text's group is the most central pivot it has an edge to, or the text itself if there is none.
    Buckets with identical members map to the same tiles, so they are compared only once.
    """
    pivot = struct(col("left_own_share").alias("own_share"), col("left").alias("id"))
    best_pivots = pivot_edges.groupBy(col("right").alias("id")).agg(
        F.min(pivot).alias("linked")
    )
    member_groups = members.join(best_pivots, "id", "left").select(
        "bucket", "id", coalesce("linked", struct("own_share", "id")).alias("group")
    )
    group = col("group")
    multi_group_buckets = (
        with_group_totals(
            member_groups, ["bucket"], "id", first=(F.min, group), last=(F.max, group)
        )
        .where(col("first.id") != col("last.id"))
        .withColumn("strays", group.id != col("first.id"))
        .select("bucket", "id", group.id.alias("group"), "strays")
    )
    members_with_counts = with_group_totals(
        stage_with_shuffle_cleanup(multi_group_buckets, "divided-buckets"),
        ["bucket"],
        "id",
        n_members=(F.sum, lit(1)),
        n_strays=(F.sum, col("strays").cast("long")),
        company=(bit_xor, xxhash64("id")),
    )

    def hash_to_tile_index(count_col: str) -> Column:
        return hash_bucket(_n_tiles(col(count_col)), "id")

    def explode_tile_indices(count_col: str) -> Column:
        return explode(sequence(lit(0).cast("long"), _n_tiles(col(count_col)) - 1))

    def assign_tiles(
        df: DataFrame, tile_row: Column, tile_col: Column, is_probe: bool
    ) -> DataFrame:
        grid_df = df.select(
            "company", "id", "group", tile_row.alias("row"), tile_col.alias("col")
        )
        tile = xxhash64("company", "row", "col").alias("tile")
        return grid_df.select(tile, "id", "group", lit(is_probe).alias("is_probe"))

    probes = assign_tiles(
        members_with_counts.where("strays"),
        hash_to_tile_index("n_strays"),
        explode_tile_indices("n_members"),
        True,
    )
    candidates = assign_tiles(
        members_with_counts,
        explode_tile_indices("n_strays"),
        hash_to_tile_index("n_members"),
        False,
    )
    grouped_assignments = probes.unionByName(candidates).groupBy("tile", "id", "group")
    return stage_with_shuffle_cleanup(
        grouped_assignments.agg(F.max("is_probe").alias("is_probe")), "stray-seats"
    )


def find_near_duplicate_edges(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges (``left``, ``right``) that span each near-duplicate cluster.

    ``texts`` must contain distinct texts, with columns ``id`` and ``text``.
    """
    sketches_df = sketches(texts, similarity)
    members = _bucket_members(sketches_df)
    pivot_edges = _verify_candidate_edges(
        _assign_pivot_tiles(members), sketches_df, similarity.threshold
    )
    remaining_edges = _verify_candidate_edges(
        _assign_unmatched_tiles(members, pivot_edges), sketches_df, similarity.threshold
    )
    return pivot_edges.unionByName(remaining_edges).select("left", "right")


def _find_exact_duplicate_edges(docs: DataFrame) -> DataFrame:
    """Return an edge to each id (``right``) from the lowest id with identical text (``left``)."""
    digests = stage_with_shuffle_cleanup(
        docs.select("id", unhex(sha2("text", 256)).alias("digest")), "digests"
    )
    edges = with_group_totals(digests, ["digest"], "id", left=(F.min, col("id")))
    return edges.select("left", col("id").alias("right"))


def _find_redundant_documents(
    docs: DataFrame, key: str, text_col: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``id`` and ``component`` for all documents except the lowest id in each cluster."""
    keyed_docs = docs.where(column(key).isNotNull()).select(
        column(key).cast("long").alias("id"),
        coalesce(column(text_col), lit("")).alias("text"),
    )
    distinct_texts = keyed_docs.groupBy("text").agg(F.min("id").alias("id"))
    return connected_components(
        find_near_duplicate_edges(distinct_texts, similarity).unionByName(
            _find_exact_duplicate_edges(keyed_docs)
        )
    )


def assign_duplicate_clusters(
    docs: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each ``doc_id``, its ``class_id`` (the lowest id in its cluster) and ``is_duplicate``.

    Clustering is transitive, so two documents in a cluster may be less similar than the threshold.
    Shingles ignore case and punctuation, and document frequencies count each distinct text once. A
    text shorter than the shingle size forms a single shingle. A text with no words matches only its
    exact duplicates, and null text is treated as empty.

    Keys must be integers. Rows with the same key are treated as one document with multiple texts.
    Rows with a null key are excluded. Empty input returns no rows, and other columns are ignored.
    """
    ids = docs.select(column(key).cast("long").alias("id")).dropna().distinct()
    return ids.join(
        _find_redundant_documents(docs, key, text_col, similarity), "id", "left"
    ).select(
        col("id").alias("doc_id"),
        coalesce("component", "id").alias("class_id"),
        col("component").isNotNull().alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep one row per cluster from :func:`assign_duplicate_clusters`, preserving all columns.

    The row with the lowest key is kept, with ties broken by a hash of the text. Rows with a null
    key are always kept.
    """
    first_row = min_by(struct("*"), xxhash64(column(text_col)))
    deduplicated_df = (
        docs.where(column(key).isNotNull())
        .groupBy(column(key).cast("long").alias("id"))
        .agg(first_row.alias("row"))
        .join(
            _find_redundant_documents(docs, key, text_col, similarity),
            "id",
            "left_anti",
        )
        .select("row.*")
    )
    return deduplicated_df.union(docs.where(column(key).isNull()))
