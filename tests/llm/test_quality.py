"""Test the quality classifier's gradients, attention weights and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import encode, lit

from tarn.llm.attention import ForwardPass, Weights
from tarn.llm.fitting import collect_examples, sample_labelled_documents
from tarn.llm.passages import Passages
from tarn.llm.quality import QualityModel
from tarn.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_label_df,
    generate_text,
    create_text_df,
    generate_words,
)
from tests.support import read_table_rows

PASSAGE_WORDS = 16


def generate_passage_bags(seed, n_docs):
    """Yield (eight-passage text, corrupt index or None), corrupting one passage in every other text."""
    rng = random.Random(seed)
    for doc_id in range(n_docs):
        passages = [generate_text(rng, PASSAGE_WORDS) for _ in range(8)]
        corrupt_index = rng.randrange(8) if doc_id % 2 else None
        if corrupt_index is not None:
            passages[corrupt_index] = "$$ ".join(generate_words(rng, PASSAGE_WORDS))
        yield " ".join(passages), corrupt_index


@pytest.fixture(scope="module")
def model(spark):
    texts, corrupt_indices = zip(*generate_passage_bags(20, 300))
    labels = create_label_df(
        spark,
        [*(int(index is None) for index in corrupt_indices), 1, 0, None],
        "quality",
    )
    docs = create_text_df(spark, [*texts, None, "", "unlabelled"])
    return QualityModel.fit(
        docs.union(docs), labels.union(labels), passage_words=PASSAGE_WORDS
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, path := str(tmp_path / "model"))
    docs = create_text_df(
        spark, [*EDGE_CASE_TEXTS, *(text for text, _ in generate_passage_bags(30, 10))]
    )
    assert collect_sorted(QualityModel.load(spark, path).score(docs)) == collect_sorted(
        model.score(docs)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(*(rng.normal(0, 0.4, w.shape) for w in Weights.initial(5, rng)))
    features = rng.normal(size=(9, 5))
    bounds = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(perturbed_weights):
        scores = ForwardPass(perturbed_weights, features, bounds).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        ForwardPass(weights, features, bounds).gradients(labels)._asdict().items()
    ):
        step, values = rng.normal(0, 1e-6, gradient.shape), getattr(weights, name)
        loss_plus, loss_minus = (
            compute_loss(weights._replace(**{name: values + s})) for s in (step, -step)
        )
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_features_are_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(21), 100),
        "a a",
        "a a a!",
        *EDGE_CASE_TEXTS,
    ]
    per_text_features = [
        Passages.of(pa.array([text], pa.string()), 16).features for text in texts
    ]
    assert np.array_equal(
        Passages.of(pa.array(texts), 16).features, np.vstack(per_text_features)
    )


def test_attention_peaks_on_corrupt_passage_in_unseen_texts(spark, model):
    texts, corrupt_indices = zip(*generate_passage_bags(22, 100))
    for row, corrupt_index in zip(
        collect_sorted(model.score(create_text_df(spark, texts))), corrupt_indices
    ):
        assert row.predicted == int(corrupt_index is None) == int(row.score >= 0.5)
        assert sum(row.attention) == pytest.approx(1, abs=1e-5)
        assert corrupt_index is None or np.argmax(row.attention) == corrupt_index


def test_scoring_handles_edge_cases_duplicates_and_column_conflicts(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(23), 160_000)]
    docs = create_text_df(spark, texts).withColumns(
        {"score": lit("x"), "_result": lit(1)}
    )
    rows = collect_sorted(model.score(docs.union(docs)))
    assert [row.score for row in rows[::2]] == pytest.approx(
        [row.score for row in rows[1::2]]
    )
    assert [(row.score, row.attention) for row in rows[:8]] == [(0.0, [])] * 8
    assert (
        all(0 <= row.score <= 1 for row in rows) and len(rows[-1].attention) == 10_000
    )
    filtered_rows = collect_sorted(model.keep_good(docs))
    assert filtered_rows == [
        (row.doc_id, row.text, "x", 1) for row in rows[::2] if row.predicted
    ]


@pytest.mark.parametrize(("labels", "predicted"), [([], 1), ([1], 1), ([0], 0)])
def test_fit_handles_fewer_than_two_classes(spark, labels, predicted):
    docs = create_text_df(spark, ["tako mira"])
    fitted_model = QualityModel.fit(
        docs, create_label_df(spark, labels, "quality"), n_steps=50
    )
    assert fitted_model.score(docs).first().predicted == predicted
    assert fitted_model.score(create_text_df(spark, [])).collect() == []


def test_sampling_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = create_text_df(spark, [f"text {doc_id:05}" for doc_id in range(100)])
    labels = create_label_df(spark, [1] * 500, "quality")

    def collect_sample(df, max_bytes):
        sample = sample_labelled_documents(df, labels, "quality", 30, "doc_id", "text")
        return collect_examples(
            sample.withColumn("features", encode("text", "utf-8")), max_bytes
        )

    assert len(collect_sample(docs, 10_000)) == 30
    assert collect_sample(docs.repartition(5), 125).equals(
        collect_sample(docs, 10_000)[:12]
    )


def test_held_out_accuracy_on_sample_data(spark, sample_tables):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(sample_tables, "labels")
    }
    rows = quality_scores(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.97
    )
