"""Train sentiment models and publish them with their predictions and evaluation metrics."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import chain
from threading import BoundedSemaphore
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarn.functions.log_text import ACCURACY_MESSAGE, FEATURES_PREFIX
from tarn.functions.reviews import SENTIMENTS, is_trainable
from tarn.ml.evaluation import overall_scores
from tarn.ml.examples import TEST, TRAIN, cached_examples, assign_split
from tarn.ml.recipe import STANDARD_RECIPE, Recipe
from tarn.ml.text_model import fit_text_model, score_text
from tarn.ml.training import (
    PARALLEL_FITS,
    TUNED_LOGISTIC,
    Classifier,
    Tuned,
    predict,
    tune,
)
from tarn.operators.csv_records import CsvMode, read_csv_lines
from tarn.plans.features import csv_to_features, write_feature_tables
from tarn.plans.ingest import RECORD_KEY
from tarn.session import run_concurrently, create_small_dataframe
from tarn.sources.lake import Lake
from tarn.sources.run_log import RunLog
from tarn.sources.sinks import save_model, write_table

REVIEW_KEY = ("record_id",)
# Path of the raw-text model, relative to the curated layer.
TEXT_MODEL = "models/text_model"
RESULT_TABLES = ("model_results", "test_predictions")

_MODEL_KEY = ["feature_set", "classifier"]
_MODEL_METADATA_SCHEMA = (
    "feature_set STRING, classifier STRING, n_rows BIGINT, max_iter INT"
)


class _TrainedModel(NamedTuple):
    test_predictions: DataFrame
    facts: tuple[str, str, int, int | None]


def model_path(base_dir: str, classifier: Classifier, feature_set: str) -> str:
    """Return the model path under ``base_dir`` for a classifier and feature set."""
    return f"{base_dir}/models/{classifier.name}_{feature_set}"


def _train_classifiers(
    classifiers: Sequence[Classifier],
    features_df: DataFrame,
    feature_set: str,
    key_cols: Sequence[str],
    output_dir: str,
    log: RunLog,
) -> list[_TrainedModel]:
    """Fit the classifiers concurrently and save the models. Only the training split is cached."""
    spark = features_df.sparkSession
    labelled_df = features_df.filter(col("sentiment").isin(*SENTIMENTS))
    n_rows = labelled_df.count()
    with cached_examples(
        labelled_df.filter(assign_split(key_cols) == TRAIN), key_cols
    ) as examples:
        tuned_models = run_concurrently(
            spark, (partial(tune, clf, examples) for clf in classifiers)
        )

    def save_and_predict(classifier: Classifier, tuned: Tuned) -> _TrainedModel:
        if len(classifier.grid) > 1 and not tuned.trials:
            log.note(
                f"A fold is empty, so {classifier.name} on {feature_set} was not tuned"
            )
        save_model(spark, tuned.model, model_path(output_dir, classifier, feature_set))
        predictions_df = predict(
            tuned.model, labelled_df.filter(assign_split(key_cols) == TEST)
        ).select(
            lit(feature_set).alias("feature_set"),
            lit(classifier.name).alias("classifier"),
            *key_cols,
            "sentiment",
            "p_positive",
            "predicted",
        )
        max_iter = tuned.settings.get("maxIter")
        return _TrainedModel(
            predictions_df, (feature_set, classifier.name, n_rows, max_iter)
        )

    return [
        save_and_predict(classifier, tuned)
        for classifier, tuned in zip(classifiers, tuned_models)
    ]


def train_and_publish(
    feature_tables: Mapping[str, DataFrame],
    key_cols: Sequence[str],
    output_dir: str,
    log: RunLog,
    classifiers: Sequence[Classifier] = (TUNED_LOGISTIC,),
    parallel_fits: int = PARALLEL_FITS,
) -> DataFrame:
    """Fit each classifier on each feature table's training split and evaluate on the test split.

    Overwrites ``models``, ``test_predictions`` and ``model_results`` in ``output_dir`` and returns
    the results. The split is derived from ``key_cols``, so it is the same for every model.
    """
    spark = next(iter(feature_tables.values())).sparkSession
    fit_semaphore = BoundedSemaphore(parallel_fits)
    classifiers = [
        replace(classifier, turn=fit_semaphore) for classifier in classifiers
    ]

    def train(feature_set: str) -> list[_TrainedModel]:
        return _train_classifiers(
            classifiers,
            feature_tables[feature_set],
            feature_set,
            key_cols,
            output_dir,
            log,
        )

    log.stage("Fitting models")
    models_per_feature_set = run_concurrently(
        spark, (partial(train, name) for name in feature_tables)
    )
    prediction_dfs, metadata_rows = zip(*chain.from_iterable(models_per_feature_set))
    predictions_df = write_table(
        reduce(DataFrame.unionByName, prediction_dfs), f"{output_dir}/test_predictions"
    )

    metadata_df = create_small_dataframe(spark, metadata_rows, _MODEL_METADATA_SCHEMA)
    metrics_df = overall_scores(predictions_df, _MODEL_KEY).withColumnRenamed(
        "n_rows", "n_test"
    )
    results_df = write_table(
        metadata_df.join(metrics_df, _MODEL_KEY, "left").fillna(
            0, ["n_test", "n_correct"]
        ),
        f"{output_dir}/model_results",
    )
    for result in sorted(results_df.collect()):
        log.note(FEATURES_PREFIX + result.feature_set)
        log.note(
            ACCURACY_MESSAGE.format(
                classifier=result.classifier, accuracy=result.accuracy
            )
        )
    return results_df


def processed_to_curated(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    stop_words: Sequence[str],
    log: RunLog,
    recipe: Recipe = STANDARD_RECIPE,
) -> DataFrame:
    """Build features from the processed reviews and publish models for each feature set."""
    log.stage("Building features")
    reviews_df = spark.read.parquet(source_path).filter(is_trainable())
    feature_tables = write_feature_tables(
        reviews_df, REVIEW_KEY, stop_words, output_dir, recipe
    )
    return train_and_publish(
        feature_tables,
        REVIEW_KEY,
        output_dir,
        log,
        recipe.classifiers,
        recipe.parallel_fits,
    )


def lines_to_models(
    lines_df: DataFrame,
    stop_words: Sequence[str],
    lake: Lake,
    log: RunLog,
    mode: CsvMode = CsvMode.SINGLE_LINE,
    recipe: Recipe = STANDARD_RECIPE,
) -> DataFrame:
    """Build and write features, models and evaluation results from review CSV lines."""
    feature_tables = csv_to_features(lines_df, stop_words, lake, log, mode, recipe)
    return train_and_publish(
        feature_tables,
        RECORD_KEY,
        lake.folder("curated"),
        log,
        recipe.classifiers,
        recipe.parallel_fits,
    )


def csv_to_models(
    spark: SparkSession,
    lake_root: str,
    stop_words: Sequence[str],
    mode: CsvMode = CsvMode.SINGLE_LINE,
    recipe: Recipe = STANDARD_RECIPE,
) -> DataFrame:
    """Run the end-to-end batch job on the files in ``raw/review_csv`` under ``lake_root``.

    If a stage fails, the error is logged and raised, and no later stage runs.
    """
    lake = Lake(lake_root)
    with RunLog(spark, lake.run_log, "sentiment") as log:
        lines_df = read_csv_lines(spark, lake.raw("review_csv"))
        return lines_to_models(lines_df, stop_words, lake, log, mode, recipe)


def publish_text_model(
    reviews_df: DataFrame,
    stop_words: Sequence[str],
    path: str,
    classifier: Classifier = TUNED_LOGISTIC,
) -> PipelineModel:
    """Fit a raw-text model on the trainable reviews and save it, overwriting any existing model."""
    model = fit_text_model(reviews_df, REVIEW_KEY, stop_words, classifier)
    save_model(reviews_df.sparkSession, model, path)
    return model


def score_reviews(
    reviews_df: DataFrame,
    saved_model_path: str,
    target_path: str,
    passthrough_cols: Sequence[str] = REVIEW_KEY,
) -> DataFrame:
    """Score raw reviews with a saved model and write only ``passthrough_cols`` and predictions."""
    scored_df = score_text(PipelineModel.load(saved_model_path), reviews_df)
    return write_table(
        scored_df.select(*passthrough_cols, "p_positive", "predicted"), target_path
    )
