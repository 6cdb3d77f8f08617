"""Exact top-k search by inner product over a bit-sliced index of quantised vectors.

The index is a table with one row per block of vectors. Each (query block, index block) pair is
scored and ranked independently using bitmap arithmetic, emitting the top k rows per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tarn.functions.names import column
from tarn.llm import bit_slices
from tarn.operators.salting import hash_bucket
from tarn.session import SHUFFLE_PARTITIONS_SETTING, prepare_workers
from tarn.sources.scratch import stage_with_shuffle_cleanup

# Queries are ranked in chunks whose bitmaps have about this many 64-bit words per slice.
WORDS_PER_CHUNK = 1 << 16
HITS_SCHEMA = "query_no LONG, query_id LONG, vec_id LONG, score LONG"


def quantise_vectors(
    vectors: DataFrame, key: str, vector: str, scale: float
) -> DataFrame:
    """Quantise valid vectors as ``floor(scale * x)`` and return distinct ``id``, ``levels`` rows."""
    values = column(vector).cast("array<double>")
    is_finite = forall(values, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    levels = transform(values, lambda x: floor(x * scale))
    return (
        vectors.filter(column(key).isNotNull() & is_finite)
        .select(column(key).cast("long").alias("id"), levels.alias("levels"))
        .distinct()
    )


def _to_padded_matrix(levels: pa.Array | pa.ChunkedArray, min_width: int) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(levels).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        levels
    ).to_numpy()
    return matrix


def _index_block(rows: pa.Table) -> pa.Table:
    """Bit-slice one block after sorting by id and subtracting each dimension's minimum."""
    rows = rows.sort_by("id")
    matrix = _to_padded_matrix(rows["levels"], 1)
    min_levels = matrix.min(axis=0)
    slices = bit_slices.to_bit_slices((matrix - min_levels).T.astype(np.uint64))
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["id"].to_numpy()],
            "lows": [min_levels],
            "slices": [slices.tobytes()],
        }
    )


def _search_block(
    block_pair: pa.RecordBatch, k: int, skip_own: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` rows of one index block for each query in one query block."""
    ids, min_levels = (
        block_pair[name].flatten().to_numpy() for name in ("ids", "lows")
    )
    row_bitmap = bit_slices.to_bitmap(np.ones(len(ids), bool))
    slices = np.frombuffer(block_pair["slices"][0].as_py(), np.uint64)
    slices = slices.reshape(-1, len(min_levels), len(row_bitmap))
    magnitude_bounds = np.abs(min_levels.astype(float)) + 2.0 ** len(slices)

    queries = block_pair["queries"].flatten()
    chunk_size = max(WORDS_PER_CHUNK // slices[0].size, 1)
    for start in range(0, len(queries), chunk_size):
        query_chunk = queries[start : start + chunk_size]
        weights = _to_padded_matrix(query_chunk.field("levels"), len(min_levels))[
            :, : len(min_levels)
        ]
        if (np.abs(weights.astype(float)) @ magnitude_bounds).max() >= 2.0**63:
            raise OverflowError("Scores may not fit in 64 bits; choose a smaller scale")
        eligible = np.tile(row_bitmap, (len(query_chunk), 1))
        if skip_own:
            eligible = bit_slices.to_bitmap(
                query_chunk.field("id").to_numpy()[:, None] != ids
            )
        sums, score_offsets = bit_slices.weighted_sums(slices, weights)
        query_indices, row_indices = bit_slices.top_k_rows(sums, eligible, k)
        yield pa.record_batch(
            {
                "query_no": query_chunk.field("query_no").take(query_indices),
                "query_id": query_chunk.field("id").take(query_indices),
                "vec_id": ids[row_indices],
                "score": bit_slices.values_at(sums, query_indices, row_indices)
                + (score_offsets + weights @ min_levels)[query_indices],
            }
        )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


@dataclass(frozen=True)
class BitSlicedIndex:
    """A materialised table of blocks, each holding the sorted ids and bit slices of its vectors.

    Rows with a null id, a null vector, or a null or non-finite component are excluded from both
    queries and candidates. Duplicate rows count once. Shorter vectors are zero-padded, so an empty
    vector scores 0. Other input columns are ignored.
    """

    blocks: DataFrame
    n_blocks: int
    scale: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        scale: float = 64.0,
        block_rows: int = 16_384,
    ) -> "BitSlicedIndex":
        """Index all valid rows, hash-partitioned by id and vector so equal vectors cause no skew."""
        prepare_workers(vectors.sparkSession)
        n_blocks = max(math.ceil(vectors.count() / block_rows), 1)
        blocks = (
            quantise_vectors(vectors, key, vector, scale)
            .withColumn("block", hash_bucket(n_blocks, "id", "levels"))
            .groupBy("block")
            .applyInArrow(
                _index_block,
                "block LONG, ids ARRAY<LONG>, lows ARRAY<LONG>, slices BINARY",
            )
        )
        return cls(stage_with_shuffle_cleanup(blocks, "bit-slices"), n_blocks, scale)

    def search(
        self,
        queries: DataFrame,
        k: int,
        key: str = "vec_id",
        vector: str = "embedding",
        skip_own: bool = True,
        block_queries: int = 256,
    ) -> DataFrame:
        """Find the top ``k`` vectors by inner product for each query.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties are broken by ascending
        ``vec_id``. ``skip_own`` excludes candidates with the query's id. A query returns fewer than
        ``k`` rows if there are too few candidates, and none if the index is empty. Different
        vectors with the same query id are ranked separately.
        """
        spark = queries.sparkSession
        prepare_workers(spark)
        n_query_blocks = max(math.ceil(queries.count() / block_queries), 1)
        query_blocks = (
            quantise_vectors(queries, key, vector, self.scale)
            .withColumn("query_no", xxhash64("levels"))
            .groupBy(hash_bucket(n_query_blocks, "id", "query_no").alias("query_block"))
            .agg(collect_list(struct("query_no", "id", "levels")).alias("queries"))
        )
        # Block pairs are small but CPU-intensive, so partitions must not be coalesced by size.
        n_partitions = min(
            self.n_blocks * n_query_blocks,
            int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
        )
        join_keys = ["block", "query_block"]
        replicated_queries = query_blocks.withColumn(
            "block", _explode_range(self.n_blocks)
        )
        replicated_index = self.blocks.withColumn(
            "query_block", _explode_range(n_query_blocks)
        )
        block_pairs = replicated_queries.repartition(n_partitions, *join_keys).join(
            replicated_index.repartition(n_partitions, *join_keys).hint("merge"),
            join_keys,
        )

        def search_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield pa.concat_batches(
                        list(_search_block(batch.slice(i, 1), k, skip_own))
                    )

        rank_window = Window.partitionBy("query_id", "query_no").orderBy(
            desc("score"), "vec_id"
        )
        return (
            block_pairs.mapInArrow(search_blocks, HITS_SCHEMA)
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )
