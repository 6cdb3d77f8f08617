"""Shared classifier training utilities: bounded sampling of labelled documents and an optimizer."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from tarn.functions.names import column
from tarn.operators.salting import sample_by_hash
from tarn.sources.scratch import stage_with_shuffle_cleanup, settled


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    key_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``label``, full ``text`` and key hash (``lot``) for up to ``max_documents`` keys.

    The labelled keys with the lowest hashes are selected, so the sample is independent of the file
    layout. The sample is broadcast to avoid shuffling text. Null keys, null labels and labels with
    no matching document are dropped. If a key has multiple labels, the maximum is used.
    """
    texts = docs.select(column(key_col).alias("id"), column(text_col).alias("text"))
    labelled_keys = (
        labels.select(
            column(key_col).alias("id"), column(label_col).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .withColumn("lot", xxhash64("id"))
    )
    sampled_keys = stage_with_shuffle_cleanup(
        sample_by_hash(labelled_keys, "lot", max_documents), "sample"
    )
    return texts.join(broadcast(sampled_keys), "id").drop("id")


def collect_examples(examples: DataFrame, max_bytes: int) -> pa.Table:
    """Collect ``label`` and binary ``features`` in ``lot`` order, up to ``max_bytes`` of features.

    Rows with the same key hash (``lot``) are treated as one document and deduplicated.
    """
    deduplicated = examples.groupBy("lot").agg(
        F.max("label").alias("label"), F.max("features").alias("features")
    )
    with settled(deduplicated, "examples") as staged:
        sizes = (
            staged.select("lot", length("features").alias("size"))
            .toArrow()
            .sort_by("lot")
        )
        n_within_limit = np.searchsorted(
            np.cumsum(sizes["size"].to_numpy()), max_bytes, "right"
        )
        if n_within_limit < len(sizes):
            staged = staged.filter(
                col("lot") < sizes["lot"][int(n_within_limit)].as_py()
            )
        return staged.toArrow().sort_by("lot")


class Adam:
    """Adam (Kingma and Ba, ICLR 2015) with linear learning rate decay to 0 over ``n_steps``."""

    MEMORY = (0.9, 0.95)

    def __init__(
        self, parameters: Sequence[np.ndarray], lr: float, n_steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = lr
        self._n_steps = n_steps
        self._moments = [
            np.zeros((2, *param.shape), param.dtype) for param in parameters
        ]
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the parameters in place using the given loss gradients."""
        lr = self._rate * (1 - self._taken / self._n_steps)
        self._taken += 1
        beta1, beta2 = self.MEMORY
        lr *= (1 - beta2**self._taken) ** 0.5 / (1 - beta1**self._taken)
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments
        ):
            exp_avg += (1 - beta1) * (grad - exp_avg)
            exp_avg_sq += (1 - beta2) * (grad**2 - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)
