"""Toxicity severity grading using ordinal regression on word and stem counts.

Spark selects the terms associated with higher grades and counts them in a bounded sample of
labelled documents; the regression is then fitted on the driver. Weights are non-negative and counts
are not normalised by length, so harmless text around an insult cannot dilute its score.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    sqrt,
    try_divide,
    var_pop,
)

from tarn.functions.names import column
from tarn.llm.batches import (
    sizes_to_offsets,
    map_column,
    offsets_to_segment_ids,
    pack_binary,
    struct_array,
    unpack_binary,
    with_mapped_columns,
)
from tarn.llm.fitting import collect_examples, sample_labelled_documents
from tarn.llm.ordinal import OrdinalRegression, SparseRows
from tarn.llm.saved import load_arrays, save_arrays
from tarn.llm.words import Characters, Words, lookup_sorted
from tarn.sources.scratch import settled

STEM_LENGTH = 4
# A term's upper 32 bits hold the stem hash. The lower 32 hold the word hash, or 0 for a stem.
STEM_MASK = np.int64(-1 << 32)
MAX_TERM_COUNT = 16
# A term is a candidate if its documents' grades are MIN_TREND_SCORE standard errors above the mean
# and it is MIN_RATIO times as common in toxic documents as in others. In a large sample, the trend
# test alone would select ordinary words with a negligible effect size.
MIN_TREND_SCORE = 3.0
MIN_RATIO = 3.0
# A term is considered abusive if this many occurrences alone would exceed the first threshold.
ABUSIVE_OCCURRENCES = 4
SPARSE_ENTRY_DTYPE = np.dtype([("column", np.int32), ("value", np.float32)])


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a stem term and a word term for every word, along with the per-text offsets."""
    words = Words.of(Characters.of(texts))
    stems = words.stem_hashes(STEM_LENGTH).view(np.int64) & STEM_MASK
    word_terms = stems | words.hashes.view(np.int64) & ~STEM_MASK | 1
    return np.column_stack([stems, word_terms]).ravel(), 2 * words.bounds


def _distinct_terms(texts: pa.Array) -> pa.Array:
    terms, term_offsets = _extract_terms(texts)
    term_sets = [
        np.unique_counts(chunk).values for chunk in np.split(terms, term_offsets[1:-1])
    ]
    offsets = sizes_to_offsets([len(term_set) for term_set in term_sets]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(term_sets))


def _term_counts(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Count each term of a sorted vocabulary in each text, capped at ``MAX_TERM_COUNT``."""
    terms, offsets = _extract_terms(texts)
    match_indices, columns = lookup_sorted(vocabulary, terms)
    width = max(len(vocabulary), 1)
    rows = np.searchsorted(offsets, match_indices, "right") - 1
    cells, counts = np.unique_counts(rows * width + columns)
    shape = len(texts), len(vocabulary)
    return SparseRows(
        cells // width, cells % width, np.minimum(counts, MAX_TERM_COUNT), shape
    )


def _select_predictive_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Return the terms with the strongest Cochran-Armitage trend towards higher grades, sorted."""
    n = count("*")
    n_harmless = count_if(col("label") <= 0)
    totals = sample.agg(n, n_harmless, avg("label"), var_pop("label"))
    n_rows, total_harmless, mean, variance = totals.first()
    if not variance:
        return np.zeros(0, np.int64)
    terms = map_column(sample.sparkSession, col("text"), _distinct_terms, "ARRAY<LONG>")
    meets_ratio = (n - n_harmless) * total_harmless >= MIN_RATIO * n_harmless * (
        n_rows - total_harmless
    )
    trend = try_divide(F.sum("label") - n * mean, sqrt(n * (1 - n / n_rows) * variance))
    top_terms = (
        sample.select("label", terms.alias("terms"))
        .select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(trend.alias("trend"), (meets_ratio & (n > 1)).alias("is_apt"))
        .filter((col("trend") >= MIN_TREND_SCORE) & col("is_apt"))
        .orderBy(desc("trend"), "term")
        .limit(max_terms)
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], np.int64))


def _collect_training_data(
    sample: DataFrame, vocabulary: np.ndarray, max_bytes: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's term counts and labels to the driver."""

    def featurize(texts: pa.Array) -> pa.Array:
        counts = _term_counts(texts, vocabulary)
        entries = np.rec.fromarrays([counts.columns, counts.values], SPARSE_ENTRY_DTYPE)
        return pack_binary(
            entries, np.searchsorted(counts.rows, np.arange(len(texts) + 1))
        )

    features = map_column(sample.sparkSession, col("text"), featurize, "BINARY")
    examples = collect_examples(sample.withColumn("features", features), max_bytes)
    entries, offsets = unpack_binary(examples["features"], SPARSE_ENTRY_DTYPE)
    shape = len(examples), len(vocabulary)
    counts = SparseRows(
        offsets_to_segment_ids(offsets),
        entries["column"].astype(int),
        entries["value"],
        shape,
    )
    return counts, examples["label"].to_numpy()


def _flag_abusive_terms(
    vocabulary: np.ndarray, regression: OrdinalRegression
) -> np.ndarray:
    """Return a mask of high-weight terms, excluding words whose stem is already flagged."""
    high_weight = ABUSIVE_OCCURRENCES * regression.weights > max(
        regression.thresholds[0], 0
    )
    stems = vocabulary & STEM_MASK
    return high_weight & (
        (stems == vocabulary) | ~np.isin(stems, vocabulary[high_weight])
    )


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal regression over a sorted ``vocabulary``, with levels that map to ``grades``."""

    vocabulary: np.ndarray
    grades: np.ndarray
    regression: OrdinalRegression

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        key: str = "doc_id",
        text: str = "text",
        escalations: Sequence[int] = (),
        max_documents: int = 50_000,
        max_bytes: int = 48 << 20,
        max_terms: int = 4_096,
        sparsity: float = 0.3,
        n_steps: int = 400,
    ) -> "SeverityModel":
        """Fit on whole documents whose ``label`` is a grade: 0 is harmless, higher is more severe.

        Use ``escalations`` to derive grades from binary labels. An initial fit identifies the
        abusive terms, and a flagged document gains one grade for each of these ascending thresholds
        that its abusive word count reaches. The final fit uses the terms the initial fit retained.

        Documents are sampled by key hash, up to ``max_documents`` documents and ``max_bytes`` of
        term counts. Null keys and labels are ignored, and duplicate keys take their highest label.
        With a single grade the model always predicts that grade; with no labels it predicts 0.
        """
        sampled_docs = sample_labelled_documents(
            docs, labels, label, max_documents, key, text
        )
        # The sample is read twice, so materialise it to avoid scanning the full corpus twice.
        with settled(sampled_docs, "sample-texts") as sample:
            vocabulary = _select_predictive_terms(sample, max_terms)
            counts, targets = _collect_training_data(sample, vocabulary, max_bytes)
        grades, levels = np.unique_inverse(targets)
        regression = OrdinalRegression.fit(counts, levels, sparsity, n_steps)
        if escalations and len(grades) > 1:
            n_abusive = counts.times(_flag_abusive_terms(vocabulary, regression))
            escalated = targets + (targets > 0) * np.searchsorted(
                escalations, n_abusive, "right"
            )
            grades, levels = np.unique_inverse(escalated)
            counts = counts.only(regression.weights > 0)
            regression = OrdinalRegression.fit(counts, levels, sparsity, n_steps)
        nonzero = regression.weights > 0
        pruned = OrdinalRegression(regression.weights[nonzero], regression.thresholds)
        return cls(
            vocabulary[nonzero],
            grades if len(grades) else np.zeros(1, np.int32),
            pruned,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that other jobs can :meth:`load` it."""
        arrays = {
            "vocabulary": self.vocabulary,
            "grades": self.grades,
            **asdict(self.regression),
        }
        save_arrays(spark, path, "severity", **arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SeverityModel":
        """Load a model written by :meth:`save`."""
        arrays = load_arrays(spark, path, "severity")
        regression = OrdinalRegression(arrays["weights"], arrays["thresholds"])
        return cls(arrays["vocabulary"], arrays["grades"], regression)

    def _judge(self, texts: pa.Array) -> pa.Array:
        probabilities = self.regression.probabilities(
            _term_counts(texts, self.vocabulary)
        )
        grades = self.grades[(np.cumsum(probabilities, axis=1) >= 0.5).argmax(axis=1)]
        return struct_array(
            toxic=grades > 0,
            grade=grades,
            severity=probabilities @ self.grades,
            p_toxic=np.minimum(probabilities @ (self.grades > 0), 1),
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``grade`` (median), ``severity`` (expected grade), ``toxic`` and ``p_toxic``.

        ``toxic`` is true if the grade is above 0, and ``p_toxic`` is the probability of that. Ties
        resolve to the lower grade. Texts are not truncated; null or empty text is scored like text
        with no known terms. All rows are kept, and input columns with the same names as the four
        output columns are overwritten.
        """
        schema = "toxic BOOLEAN, grade INT, severity DOUBLE, p_toxic DOUBLE"
        return with_mapped_columns(docs, column(text), self._judge, schema)

    def keep_harmless(
        self, docs: DataFrame, text: str = "text", max_grade: int = 0
    ) -> DataFrame:
        """Filter to rows that :meth:`score` grades at most ``max_grade``, preserving the schema."""

        def predict_grade(texts: pa.Array) -> pa.Array:
            return self._judge(texts).field("grade")

        return docs.filter(
            map_column(docs.sparkSession, column(text), predict_grade, "INT")
            <= max_grade
        )
