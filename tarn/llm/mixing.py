"""Mix data sources to target weights using deterministic hash-based sampling.

Each source is repeated for as many full epochs as fit in its token target. The remainder is filled
with documents whose hash is below a threshold. The threshold is found from histograms of tokens per
hash bucket, refining only the bucket that contains the target. Documents are never sorted or
shuffled, and the mix for a smaller budget is a subset of the mix for any larger one.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tarn.functions.names import column, unique_column_name
from tarn.session import create_small_dataframe
from tarn.sources.scratch import stage_with_shuffle_cleanup

# Weights and thresholds are broadcast to every task, so their number is capped.
MAX_QUOTAS = 100_000
HASH_BITS = 60
LEVEL_BITS = 10

Source = str | None


def count_tokens(text: Column) -> Column:
    """Count tokens delimited by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def allocate_token_targets(
    source_sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    token_budget: Fraction,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``token_budget`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources, or dropped once all have reached their cap.
    """
    positive_weights = {
        source: Fraction(weights[source])
        for source in source_sizes
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(source_sizes, Fraction(0))
    for source in sorted(
        positive_weights,
        key=lambda source: source_sizes[source] / positive_weights[source],
    ):
        uncapped_target = token_budget * positive_weights[source] / remaining_weight
        targets[source] = min(
            uncapped_target, Fraction(max_epochs * source_sizes[source])
        )
        token_budget = token_budget - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


@dataclass(frozen=True)
class Quota:
    """The sampling quota for one source under one budget.

    Every document is included ``epochs`` times, plus once more if its hash is below ``threshold``.
    ``missing`` is the target minus the number of tokens selected.
    """

    budget: float
    source: Source
    source_size: int
    target: float
    epochs: int
    threshold: int
    missing: float


@dataclass(frozen=True)
class Mixer:
    """A document sampler configured with input column names and a hash seed.

    Null is treated as a regular source, and null or blank text has no tokens. The hash covers both
    key and text, so null keys are safe and duplicate rows are included or excluded together.
    """

    key: str = "doc_id"
    source: str = "source"
    text: str = "text"
    seed: int = 0

    def _source(self) -> Column:
        return column(self.source).cast("string")

    def _hash(self) -> Column:
        doc_hash = xxhash64(lit(self.seed), column(self.key), column(self.text))
        return shiftrightunsigned(doc_hash, 64 - HASH_BITS)

    def measure(self, docs: DataFrame) -> DataFrame:
        """Compute and stage each row's ``doc_id``, ``source``, ``size`` and ``hash``."""
        doc_stats = docs.select(
            column(self.key).alias("doc_id"),
            self._source().alias("source"),
            count_tokens(column(self.text)).alias("size"),
            self._hash().alias("hash"),
        )
        return stage_with_shuffle_cleanup(doc_stats, "sizes")

    def mix(self, docs: DataFrame, quotas: Sequence[Quota]) -> DataFrame:
        """Sample and repeat ``docs`` according to one budget's quotas, preserving all columns."""
        joined_df, quota_col = _with_quota(docs, self._source(), quotas)
        copy_col = unique_column_name(joined_df, "_copy")
        copies = array_repeat(
            lit(True), _copy_count(col(quota_col), self._hash()).cast("int")
        )
        return joined_df.withColumn(copy_col, explode(copies)).drop(quota_col, copy_col)


def count_tokens_by_source(doc_stats: DataFrame) -> dict[Source, int]:
    """Return token counts by source, sorted by name in code point order with null last."""
    totals = (
        doc_stats.groupBy("source").agg(F.sum("size")).limit(MAX_QUOTAS + 1).collect()
    )
    if len(totals) > MAX_QUOTAS:
        raise ValueError(f"A mix may have at most {MAX_QUOTAS} sources")
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def _refine_threshold_buckets(
    doc_stats: DataFrame, quotas: dict[int, Quota], shift: int
) -> list:
    """Find the hash bucket where the cumulative token count first exceeds each quota's ``missing``.

    Buckets have width ``2 ** shift``. Only the previous level's unresolved bucket, which starts at
    the current threshold, is searched.
    """
    quotas_df = create_small_dataframe(
        doc_stats.sparkSession,
        [
            (quota_idx, q.source, q.threshold, q.missing)
            for quota_idx, q in quotas.items()
        ],
        "number INT, wanted STRING, threshold LONG, missing DOUBLE",
    )
    in_parent_bucket = shiftright("hash", shift + LEVEL_BITS) == shiftright(
        "threshold", shift + LEVEL_BITS
    )
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("number").orderBy("bucket")
    )
    return (
        doc_stats.join(
            broadcast(quotas_df),
            col("source").eqNullSafe(col("wanted")) & in_parent_bucket,
        )
        .groupBy("number", "missing", shiftright("hash", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("tokens"),
            (F.min("hash") == F.max("hash")).alias("is_single"),
        )
        .withColumn("left", col("missing") - (cumulative_tokens - col("tokens")))
        .filter((col("left") >= 0) & (col("left") < col("tokens")))
        .collect()
    )


def plan_quotas(
    doc_stats: DataFrame,
    weights: Mapping[Source, float],
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
) -> dict[float, list[Quota]]:
    """Compute quotas for each budget, given as a multiple of the total tokens in ``doc_stats``.

    Documents are never split, so a source may miss its target by up to half the size of the
    document at its threshold. Sources without a positive weight contribute nothing, and empty input
    produces no quotas.
    """
    source_sizes = count_tokens_by_source(doc_stats)
    if len(source_sizes) * len(budgets) > MAX_QUOTAS:
        raise ValueError(f"Sources times budgets may be at most {MAX_QUOTAS}")
    quotas = []
    for budget in dict.fromkeys(budgets):
        token_budget = Fraction(budget) * sum(source_sizes.values())
        for source, target in allocate_token_targets(
            source_sizes, weights, token_budget, max_epochs
        ).items():
            epochs, remainder = divmod(target, source_sizes[source] or 1)
            missing = min(float(remainder), math.nextafter(source_sizes[source], 0))
            quotas.append(
                Quota(
                    budget,
                    source,
                    source_sizes[source],
                    float(target),
                    epochs,
                    0,
                    missing,
                )
            )

    pending = {
        quota_idx: quota for quota_idx, quota in enumerate(quotas) if quota.missing > 0
    }
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        boundaries = (
            _refine_threshold_buckets(doc_stats, pending, shift) if pending else []
        )
        pending = {}
        for boundary in boundaries:
            round_up = boundary.is_single and boundary.left > boundary.tokens / 2
            quotas[boundary.number] = replace(
                quotas[boundary.number],
                threshold=(boundary.bucket + round_up) << shift,
                missing=boundary.left - round_up * boundary.tokens,
            )
            if not boundary.is_single:
                pending[boundary.number] = quotas[boundary.number]
    return {
        budget: [quota for quota in quotas if quota.budget == budget]
        for budget in budgets
    }


def _with_quota(
    df: DataFrame, source: Column, quotas: Sequence[Quota]
) -> tuple[DataFrame, str]:
    """Join each row to its source's quota struct. Return the result and the new column's name."""
    quota_col = unique_column_name(df, "_quota")
    quotas_df = create_small_dataframe(
        df.sparkSession,
        [(q.source, q.source_size, q.target, q.epochs, q.threshold) for q in quotas],
        "source STRING, source_size LONG, target DOUBLE, epochs LONG, threshold LONG",
    ).select(struct("*").alias(quota_col))
    return (
        df.join(broadcast(quotas_df), source.eqNullSafe(col(quota_col)["source"])),
        quota_col,
    )


def _copy_count(quota: Column, doc_hash: Column) -> Column:
    return quota["epochs"] + (doc_hash < quota["threshold"]).cast("long")


def compute_allocations(doc_stats: DataFrame, quotas: Sequence[Quota]) -> DataFrame:
    """Compute each row's allocation under one budget's quotas, without rereading the text.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.
    """
    joined_df, quota_col = _with_quota(doc_stats, col("source"), quotas)
    quota = col(quota_col)
    copies = _copy_count(quota, col("hash"))
    return joined_df.select(
        "doc_id",
        "size",
        quota["source_size"].alias("source_size"),
        quota["target"].alias("target"),
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )
