"""Document quality classifier that learns passage-level attention from document-level labels.

Executors extract passage features from a bounded sample of labelled documents, and a small
attention network is trained on them. Scoring is a single scan of the corpus without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tarn.functions.names import column
from tarn.llm.attention import AttentionNetwork, Weights
from tarn.llm.batches import (
    map_column,
    pack_binary,
    struct_array,
    unpack_binary,
    with_mapped_columns,
)
from tarn.llm.fitting import collect_examples, sample_labelled_documents
from tarn.llm.passages import N_FEATURES, Passages
from tarn.llm.saved import load_arrays, save_arrays

ACCEPTANCE_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Attention network (about 25 kB) over passages of at most ``passage_words`` words."""

    network: AttentionNetwork
    passage_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        key: str = "doc_id",
        text: str = "text",
        passage_words: int = 64,
        max_documents: int = 12_000,
        max_bytes: int = 48 << 20,
        n_steps: int = 1_000,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on documents whose ``label`` is 1 (high quality) or 0 (low quality).

        Documents are sampled by key hash, up to ``max_documents`` documents and ``max_bytes`` of
        features. Null keys, null labels and texts with no words are skipped, and duplicate keys
        count once. With no training examples, any text containing a word scores 0.5.
        """

        def extract_features(texts: pa.Array) -> pa.Array:
            passages = Passages.of(texts, passage_words)
            return pack_binary(passages.features, passages.bounds)

        features_df = (
            sample_labelled_documents(docs, labels, label, max_documents, key, text)
            .withColumn(
                "features",
                map_column(docs.sparkSession, col("text"), extract_features, "BINARY"),
            )
            .filter(length("features") > 0)
        )
        examples = collect_examples(features_df, max_bytes)
        values, offsets = unpack_binary(examples["features"], np.float16)
        is_positive = examples["label"].to_numpy() > 0
        network = AttentionNetwork.fit(
            values.reshape(-1, N_FEATURES),
            offsets // N_FEATURES,
            is_positive,
            n_steps,
            seed,
        )
        return cls(network, passage_words)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, for other jobs to :meth:`load`."""
        scaling = {"centre": self.network.centre, "spread": self.network.spread}
        weights = self.network.weights._asdict()
        save_arrays(
            spark,
            path,
            "quality",
            passage_words=self.passage_words,
            **scaling,
            **weights,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        arrays = load_arrays(spark, path, "quality")
        weights = Weights(*(arrays[name] for name in Weights._fields))
        network = AttentionNetwork(arrays["centre"], arrays["spread"], weights)
        return cls(network, int(arrays["passage_words"]))

    def _judge(self, texts: pa.Array) -> pa.Array:
        passages = Passages.of(texts, self.passage_words)
        output = self.network.run(passages.features, np.unique(passages.bounds))
        scores = np.zeros(len(texts))
        scores[np.diff(passages.bounds) > 0] = output.scores
        return struct_array(
            score=scores,
            predicted=(scores >= ACCEPTANCE_THRESHOLD).astype(np.int32),
            attention=pa.ListArray.from_arrays(
                passages.bounds.astype(np.int32), output.attention
            ),
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` and per-passage ``attention`` weights.

        Texts are not truncated. ``predicted`` is 1 when the score is at least 0.5. Null texts and
        texts with no words have no passages and score 0. All rows are kept, and existing columns
        with the three output names are overwritten.
        """
        output_schema = "score DOUBLE, predicted INT, attention ARRAY<FLOAT>"
        return with_mapped_columns(docs, column(text), self._judge, output_schema)

    def keep_good(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Filter to the rows that :meth:`score` predicts as 1, leaving the columns unchanged."""

        def predict(texts: pa.Array) -> pa.Array:
            return self._judge(texts).field("predicted")

        return docs.filter(
            map_column(docs.sparkSession, column(text), predict, "BOOLEAN")
        )
