"""Unregularised logistic regression on hashed counts: convergence, loss and coefficients."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    struct,
)

from tarn.functions.vectors import sparse_entries
from tarn.ml.hashing import bucket_contrast
from tarn.ml.training import TUNED_LOGISTIC, Tuned
from tarn.session import create_small_dataframe

INTERCEPT_BUCKET = -1
GRADIENT_TOLERANCE = 1e-3
# The optimiser has its own stopping criterion. Try these in order until our gradient check passes.
SOLVER_SCHEDULE = ({"maxIter": 100, "tol": 1e-6}, {"maxIter": 2_000, "tol": 1e-12})
# Replaces the infinite intercept that results from single-class training data.
MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class FitDiagnostics:
    """A model's mean log loss on its examples and largest gradient relative to feature scale."""

    n_rows: int
    log_loss: float
    gradient: float


def finite_intercept(model: LogisticRegressionModel) -> float:
    """Return the intercept, capping the infinite value MLlib gives for single-class data."""
    intercept = model.intercept
    return (
        intercept
        if math.isfinite(intercept)
        else math.copysign(MAX_LOG_ODDS, intercept)
    )


def compute_fit_diagnostics(
    model: LogisticRegressionModel, examples: DataFrame
) -> FitDiagnostics:
    """Compute loss and gradient in one pass, treating the intercept as a constant feature of 1."""
    if math.isfinite(model.intercept):
        log_odds = vector_to_array("rawPrediction")[1]
    else:
        log_odds = lit(finite_intercept(model))
    z = col("log_odds")
    target = col("target")
    value = col("value")
    bias_entry = struct(
        lit(INTERCEPT_BUCKET).alias("bucket_no"), lit(1.0).alias("value")
    )
    entries = array_append(sparse_entries(col("features")), bias_entry)
    buckets = (
        model.transform(examples)
        .withColumn("log_odds", log_odds)
        .select(
            "features",
            (1 / (1 + exp(-z)) - target).alias("error"),
            (greatest(z, lit(0.0)) - z * target + log1p(exp(-F.abs(z)))).alias("loss"),
        )
        .select("error", "loss", inline(entries))
        .groupBy("bucket_no")
        .agg(
            count("*").alias("n_rows"),
            avg("loss").alias("log_loss"),
            F.sum(col("error") * value).alias("slope"),
            F.sum(value * value).alias("squares"),
        )
        .collect()
    )
    overall = next(row for row in buckets if row.bucket_no == INTERCEPT_BUCKET)
    gradient = max(
        abs(row.slope) / math.sqrt(row.squares * overall.n_rows) for row in buckets
    )
    return FitDiagnostics(overall.n_rows, overall.log_loss, gradient)


def fit_until_converged(
    examples: DataFrame, tolerance: float = GRADIENT_TOLERANCE
) -> DataFrame:
    """Fit until every relative gradient is within ``tolerance``; the intercept is bucket -1."""
    for params in SOLVER_SCHEDULE:
        model = TUNED_LOGISTIC.fit(examples, params)
        diagnostics = compute_fit_diagnostics(model, examples)
        if diagnostics.gradient <= tolerance:
            weights = [finite_intercept(model), *model.coefficients.toArray()]
            return create_small_dataframe(
                examples.sparkSession,
                (
                    (bucket, weight, diagnostics.n_rows, diagnostics.log_loss)
                    for bucket, weight in enumerate(weights, start=INTERCEPT_BUCKET)
                ),
                "bucket_no INT, weight DOUBLE, n_rows BIGINT, log_loss DOUBLE",
            )
    raise RuntimeError(
        f"The fit did not converge: a relative gradient of {diagnostics.gradient} remains"
    )


def loss_curve(examples: DataFrame, max_iterations: int) -> DataFrame:
    """Return the mean loss of the initial intercept-only model and after each iteration."""
    losses = TUNED_LOGISTIC.fit(
        examples, {"maxIter": max_iterations}
    ).summary.objectiveHistory
    n_rows = examples.count()
    return create_small_dataframe(
        examples.sparkSession,
        ((iteration, n_rows, losses[0], loss) for iteration, loss in enumerate(losses)),
        "iteration INT, n_rows BIGINT, start_loss DOUBLE, log_loss DOUBLE",
    )


def explain_coefficients(tuned: Tuned, examples: DataFrame) -> DataFrame:
    """Join each bucket's weight with its prevalence gap between positive and negative examples."""
    intercept = finite_intercept(tuned.model)
    max_iter = tuned.settings["maxIter"]
    weights = create_small_dataframe(
        examples.sparkSession,
        (
            (bucket, weight, intercept, max_iter)
            for bucket, weight in enumerate(tuned.model.coefficients.toArray())
        ),
        "bucket_no INT, weight DOUBLE, intercept DOUBLE, max_iter INT",
    )
    return weights.join(bucket_contrast(examples), "bucket_no")
