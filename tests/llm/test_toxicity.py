"""Tests for ordinal regression and toxicity severity grading. The insults are synthetic tokens."""

import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import avg, col, lit

from tarn.llm.fitting import sigmoid
from tarn.llm.ordinal import OrdinalRegression, SparseRows, nll_gradients
from tarn.llm.quality import QualityModel
from tarn.llm.queries import (
    SEVERITY_ESCALATIONS,
    read_documents,
    in_fold,
    toxicity_grades,
)
from tarn.llm.toxicity import SeverityModel
from tarn.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_label_df,
    generate_text,
    create_text_df,
)

INSULT_BY_GRADE = ["", "blorp", "gruzzle", "vexnog"]


def generate_graded_texts(seed, count):
    rng = random.Random(seed)
    grades = rng.choices(range(4), [6, 2, 1, 1], k=count)
    return [
        f"{generate_text(rng, 20)} {INSULT_BY_GRADE[g]} {generate_text(rng, 20)}"
        for g in grades
    ], grades


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = generate_graded_texts(24, 600)
    docs_df = create_text_df(spark, [*texts, None, "unlabelled"])
    labels_df = create_label_df(spark, [*grades, 0, None], "toxic")
    return SeverityModel.fit(docs_df.union(docs_df), labels_df.union(labels_df))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    thresholds = np.array([-1, 0.5, 2])
    scores = rng.normal(size=40)
    levels = rng.integers(0, 4, 40)

    def loss(cutpoints, latent_scores):
        probabilities = np.diff(
            sigmoid(cutpoints - latent_scores[:, None]), prepend=0, append=1
        )
        return -np.log(probabilities[np.arange(40), levels]).sum()

    score_grad, threshold_grad = nll_gradients(thresholds, scores, levels)
    threshold_step = rng.normal(0, 1e-6, 3)
    score_step = rng.normal(0, 1e-6, 40)
    loss_delta = loss(thresholds + threshold_step, scores + score_step) - loss(
        thresholds, scores
    )
    assert threshold_grad @ threshold_step + score_grad @ score_step == pytest.approx(
        loss_delta, rel=1e-4
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    matrix = rng.poisson(0.4, (20_000, 3))
    weights = [2.0, 0.7, 0.0]
    thresholds = [0.5, 2.0, 4.0]
    levels = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = SparseRows(*np.nonzero(matrix), matrix[matrix > 0], matrix.shape)
    fitted_model = OrdinalRegression.fit(features, levels, sparsity=0.3, n_steps=400)
    assert fitted_model.weights == pytest.approx(weights, abs=0.1)
    assert fitted_model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_predicts_grade_and_expected_severity_for_unseen_texts(spark, model):
    texts, grades = generate_graded_texts(25, 200)
    rows = collect_sorted(model.score(create_text_df(spark, texts)))
    assert [(row.grade, row.toxic) for row in rows] == [
        (grade, grade > 0) for grade in grades
    ]
    assert [row.severity for row in rows] == pytest.approx(grades, abs=0.25)
    assert model.keep_harmless(
        create_text_df(spark, texts), max_grade=1
    ).count() == sum(grade <= 1 for grade in grades)


def test_persistence_round_trips_and_rejects_overwrite_and_wrong_model_type(
    spark, model, tmp_path
):
    model.save(spark, path := str(tmp_path / "model"))
    docs_df = create_text_df(
        spark, [*EDGE_CASE_TEXTS, *generate_graded_texts(28, 40)[0]]
    )
    assert collect_sorted(
        SeverityModel.load(spark, path).score(docs_df)
    ) == collect_sorted(model.score(docs_df))
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, path)
    with pytest.raises(ValueError, match="no quality model"):
        QualityModel.load(spark, path)


def test_handles_edge_cases_long_texts_duplicates_and_column_collisions(spark, model):
    long_text = generate_text(random.Random(26), 150_000)
    docs_df = create_text_df(
        spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text} VEXNOG!"]
    ).withColumn("grade", lit("x"))
    rows = collect_sorted(model.score(docs_df.union(docs_df)))
    assert rows[::2] == rows[1::2]
    assert [row.grade for row in rows[::2]] == [0] * (len(EDGE_CASE_TEXTS) + 1) + [3]
    assert collect_sorted(model.keep_harmless(docs_df)) == collect_sorted(docs_df)[:-1]


def test_binary_labels_are_graded_by_abusive_word_count_across_inflections(spark):
    rng = random.Random(27)

    def make_text(n_insults):
        insults = (f"gruz{rng.randrange(10**6)}" for _ in range(n_insults))
        return " ".join([generate_text(rng, 30), *insults])

    insult_counts = [rng.choice([0, rng.randint(1, 14)]) for _ in range(600)]
    labels_df = create_label_df(
        spark, [min(count, 1) for count in insult_counts], "toxic"
    )
    fitted_model = SeverityModel.fit(
        create_text_df(spark, map(make_text, insult_counts)),
        labels_df,
        escalations=(4, 10),
    )
    rows = collect_sorted(
        fitted_model.score(
            create_text_df(spark, map(make_text, [0, 1, 3, 4, 9, 10, 99]))
        )
    )
    assert [row.grade for row in rows] == [0, 1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize(
    ("labels", "grade"), [([], 0), ([0, 0], 0), ([2, 2], 2), ([0, 1], 0)]
)
def test_fit_handles_degenerate_labels(spark, labels, grade):
    docs_df = create_text_df(spark, ["tako", "tako"])
    fitted_model = SeverityModel.fit(
        docs_df, create_label_df(spark, labels, "toxic"), escalations=(4,)
    )
    assert fitted_model.score(docs_df).first().grade == grade
    assert fitted_model.score(create_text_df(spark, [])).collect() == []


def test_holdout_accuracy_on_sample_data(spark, sample_tables):
    docs_df = read_documents(spark, sample_tables)
    labels_df = read_table(spark, sample_tables, "labels")
    fitted_model = SeverityModel.fit(
        docs_df, labels_df.filter(~in_fold(0, 3)), escalations=SEVERITY_ESCALATIONS
    )
    holdout_df = labels_df.filter(in_fold(0, 3)).select(
        "doc_id", col("toxic").alias("flag")
    )
    scored_df = fitted_model.score(docs_df).join(holdout_df, "doc_id")
    positive_rates = dict(
        scored_df.groupBy("flag").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.5


def test_sample_data_yields_multiple_grades(spark, sample_tables):
    rows = toxicity_grades(spark, sample_tables).collect()
    assert len(rows) == read_documents(spark, sample_tables).count()
    assert len({row.grade for row in rows}) > 2
    assert all(
        row.toxic == (row.p_toxic > 0.5) and row.p_toxic <= row.severity for row in rows
    )
