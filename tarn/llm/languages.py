"""Language identification for documents that may mix several languages.

Each language is a distribution over hashed character n-grams, estimated from all labelled
documents. A document is modelled as a mixture of languages (Lui, Lau and Baldwin, TACL 2014):
expectation-maximization (EM) estimates the mixture weights, and a language is selected only if it
improves the log-likelihood by more than a penalty.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from tarn.functions.names import column
from tarn.llm.batches import iter_slices, with_mapped_columns
from tarn.llm.saved import load_arrays, save_arrays
from tarn.llm.words import Characters, character_table
from tarn.session import prepare_workers

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MAX_NGRAM_ORDER = 4
BUCKET_BITS = 17
# Sentinel bucket for ignored n-grams, such as two consecutive spaces.
NO_NGRAM = 1 << BUCKET_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Interpolation weight of the cross-language mean in each language's distribution. It prevents a
# single rare n-gram, such as one in a name, from counting as strong evidence.
SMOOTHING_MASS = 0.02
MAX_ITERATIONS = 50
PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"
_LANGUAGE_SHARES_TYPE = pa.list_(
    pa.struct({"lang": pa.string(), "share": pa.float64()})
)
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": _LANGUAGE_SHARES_TYPE,
    }
)


def ngram_buckets(characters: Characters) -> np.ndarray:
    """Return the hash buckets of the 1- to 4-grams starting at each character position.

    N-grams never span words, but may include a word's leading and trailing separator. Case is
    ignored, and digits and punctuation are treated as separators.
    """
    letters = characters.folded()
    letters[character_table(np.strings.isdigit).take(letters)] = 0
    letters = np.pad(letters, (0, MAX_NGRAM_ORDER))
    in_word = letters > 0
    n_chars = len(characters.codes)

    buckets = np.empty((n_chars, MAX_NGRAM_ORDER), np.uint32)
    hashes = np.zeros(n_chars, np.uint32)
    is_valid = in_word[:n_chars]
    for offset in range(MAX_NGRAM_ORDER):
        hashes = (
            hashes + letters[offset : offset + n_chars] + np.uint32(1)
        ) * HASH_MULTIPLIER
        hashes ^= hashes >> 15
        if offset == 1:
            is_valid = is_valid | in_word[1 : 1 + n_chars]
        elif offset > 1:
            is_valid = is_valid & in_word[offset - 1 : offset - 1 + n_chars]
        buckets[:, offset] = np.where(
            is_valid, hashes * HASH_MULTIPLIER >> 32 - BUCKET_BITS, NO_NGRAM
        )
    return buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_language.setdefault(
                language, np.zeros(NO_NGRAM + 1, np.int64)
            )
            for span in iter_slices(texts):
                buckets = ngram_buckets(Characters.of(texts[span]))
                counts += np.bincount(buckets.ravel(), minlength=len(counts))
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts[:NO_NGRAM])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
        )


def fit_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, tolerance: float
) -> tuple[np.ndarray, float]:
    """Fit mixture weights to the n-gram counts by EM and return them with the log-likelihood.

    ``likelihoods`` has a row per n-gram and a column per language. Iteration stops when the
    log-likelihood improves by less than ``tolerance``.
    """
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1], likelihoods.dtype)
    total, loglik = counts.sum(), -math.inf
    for _ in range(MAX_ITERATIONS):
        mixture_likelihoods = likelihoods @ weights
        prev_loglik = loglik
        loglik = float(counts @ np.log(mixture_likelihoods))
        if loglik - prev_loglik < tolerance:
            break
        weights = weights * ((counts / mixture_likelihoods) @ likelihoods) / total
    return weights, loglik


def select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[list[int], np.ndarray, float]:
    """Return a document's language indices, their mixture weights and the confidence in that set.

    Greedy forward selection starts with the best single language. Candidates are tried by
    descending weight in the full mixture, and each must improve the log-likelihood by more than
    ``penalty``. The full mixture gives an upper bound, which allows early stopping.
    """
    single_logliks = counts @ np.log(likelihoods)
    tolerance = penalty / 50
    full_weights, upper_bound = fit_mixture(likelihoods, counts, tolerance)
    selected = [int(single_logliks.argmax())]
    weights = np.ones(1)
    loglik = float(single_logliks.max())
    for candidate in np.argsort(-full_weights, kind="stable").tolist():
        if upper_bound - loglik <= penalty:
            break
        if candidate not in selected:
            new_weights, new_loglik = fit_mixture(
                likelihoods[:, [*selected, candidate]], counts, tolerance
            )
            if new_loglik - loglik > penalty:
                selected = [*selected, candidate]
                weights = new_weights.astype(float)
                loglik = new_loglik
    posterior = np.exp(single_logliks.astype(float) - single_logliks.max())
    return (
        selected,
        weights / weights.sum(),
        min(posterior[selected].sum() / posterior.sum(), 1.0),
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram ``counts``, with a row per bucket and a column per language."""

    languages: tuple[str, ...]
    counts: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, text_col: str = "text", language_col: str = "lang"
    ) -> "LanguageProfiles":
        """Count n-grams over all rows with a non-null text and language, including duplicates.

        The profiles use half a megabyte per language, regardless of corpus size. Raises
        ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
        """
        prepare_workers(docs.sparkSession)
        labelled_docs = docs.select(
            column(language_col).cast("string").alias("lang"),
            column(text_col).alias("text"),
        ).filter(col("lang").isNotNull())
        if labelled_docs.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"A model may have at most {MAX_LANGUAGES} languages")
        profiles = (
            labelled_docs.mapInArrow(_count_ngrams, "lang STRING, bucket LONG, n LONG")
            .groupBy("lang", "bucket")
            .agg(F.sum("n").cast("float").alias("n"))
            .groupBy("lang")
            .agg(collect_list(struct(col("bucket").cast("int"), "n")).alias("seen"))
            .toArrow()
            .sort_by("lang")
        )
        counts = np.zeros((NO_NGRAM, len(profiles)), np.float32)
        for language_index, bucket_counts in enumerate(profiles["seen"]):
            buckets, totals = bucket_counts.values.flatten()
            counts[buckets.to_numpy(), language_index] = totals.to_numpy()
        return cls(tuple(profiles["lang"].to_pylist()), counts)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, for other jobs to :meth:`load`."""
        save_arrays(
            spark, path, "language", languages=self.languages, counts=self.counts
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageProfiles":
        """Load a model written by :meth:`save`."""
        arrays = load_arrays(spark, path, "language")
        return cls(tuple(arrays["languages"].tolist()), arrays["counts"])

    @cached_property
    def likelihoods(self) -> np.ndarray:
        """Smoothed per-language n-gram probabilities, divided by their mean across languages."""
        totals = self.counts.sum(axis=0, dtype=float).astype(np.float32)
        probs = self.counts / totals + np.float32(0.5) / totals.min()
        return (1 - SMOOTHING_MASS) * probs / probs.mean(
            axis=1, keepdims=True
        ) + SMOOTHING_MASS

    def _mixture(
        self, buckets: np.ndarray, penalty_per_letter: float
    ) -> tuple[str, float, list]:
        unique_buckets, bucket_counts = np.unique(buckets, return_counts=True)
        # Each letter contributes one n-gram per order but should count as a single observation.
        counts = bucket_counts[:-1].astype(np.float32) / MAX_NGRAM_ORDER
        n_letters = float(counts.sum())
        penalty = math.log(n_letters + math.e) + penalty_per_letter * n_letters
        likelihoods = self.likelihoods.take(unique_buckets[:-1], axis=0)
        selected, weights, confidence = select_languages(likelihoods, counts, penalty)
        names = [self.languages[language_index] for language_index in selected]
        mixture = sorted(
            zip(names, weights.tolist()), key=lambda pair: (-pair[1], pair[0])
        )
        return mixture[0][0], mixture[0][1] * confidence, mixture

    def mixtures(self, texts: pa.Array, penalty_per_letter: float) -> pa.Array:
        """Compute the output fields of :meth:`identify` for a slice of texts."""
        characters = Characters.of(texts)
        buckets = ngram_buckets(characters)
        is_letter = character_table(np.strings.isalpha).take(characters.codes)
        offsets = characters.bounds.tolist()
        predictions = [
            (
                self._mixture(buckets[start:end], penalty_per_letter)
                if self.languages and is_letter[start:end].any()
                else (UNDETERMINED, 0.0, [])
            )
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    def identify(
        self, docs: DataFrame, text_col: str = "text", penalty_per_letter: float = 0.01
    ) -> DataFrame:
        """Add ``languages`` with their shares, the top language ``lang_pred`` and its ``score``.

        The score, from 0 to 1, is the top language's share times the confidence in the language
        set. Each additional language must improve the log-likelihood by the log of the text length
        plus ``penalty_per_letter`` for each letter. Ties are broken by name, in code point order.

        Texts that are null or contain no letters get ``und``, a score of 0 and no languages, as do
        all texts if the model is empty. All rows are preserved and scored without truncation.
        Existing columns with the same names as the three outputs are replaced.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.mixtures(texts, penalty_per_letter)

        return with_mapped_columns(docs, column(text_col), predict, PREDICTION_SCHEMA)
