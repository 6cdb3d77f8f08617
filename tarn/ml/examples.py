"""Build training examples from labelled reviews with a deterministic train/test split."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tarn.functions.reviews import SENTIMENTS, is_positive
from tarn.session import cached

SEED = 11
TRAIN_FRACTION = 0.7
N_FOLDS = 2
TRAIN = "train"
TEST = "test"

# Each training iteration is a Spark job, so tasks must be large enough to amortise their overhead.
ROWS_PER_TASK = 25_000

_N_SPLIT_BUCKETS = 1_000_000


def assign_split(key: Sequence[str], seed: int = SEED) -> Column:
    """Assign each row to the train or test split by hashing its key.

    Unlike ``randomSplit``, the assignment is deterministic regardless of file layout or task
    retries.
    """
    bucket = pmod(xxhash64(lit(seed), lit("side"), *key), _N_SPLIT_BUCKETS)
    return when(bucket < TRAIN_FRACTION * _N_SPLIT_BUCKETS, TRAIN).otherwise(TEST)


def with_split(df: DataFrame, key: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add the train/test split as ``side`` and an independently hashed ``fold``."""
    fold = pmod(xxhash64(lit(seed), lit("fold"), *key), N_FOLDS)
    return df.withColumns({"side": assign_split(key, seed), "fold": fold.cast("int")})


def filter_split(examples: DataFrame, split: str) -> DataFrame:
    """Return the examples in the given split (train or test)."""
    return examples.filter(col("side") == split)


@contextmanager
def cached_examples(df: DataFrame, key: Sequence[str]) -> Iterator[DataFrame]:
    """Yield the positive and negative rows as (key, sentiment, target, features, side, fold).

    ``target`` is 1 for positive. The examples stay cached inside the ``with`` block because
    training makes many passes over them.
    """
    target = is_positive().cast("double").alias("target")
    labelled = df.filter(col("sentiment").isin(*SENTIMENTS))
    examples = with_split(labelled.select(*key, "sentiment", target, "features"), key)
    with cached(examples):
        n_rows = examples.count()
        if n_rows == 0:
            raise ValueError("There are no positive or negative reviews to learn from")
        yield examples.coalesce(math.ceil(n_rows / ROWS_PER_TASK))
