"""A self-contained MLlib pipeline that predicts sentiment from raw text."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, SQLTransformer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarn.functions.reviews import SENTIMENTS, is_trainable
from tarn.functions.text import words_sql
from tarn.ml.examples import cached_examples
from tarn.ml.hashing import build_hashing_tf, fit_idf, apply_idf
from tarn.ml.training import TUNED_LOGISTIC, Classifier, tune
from tarn.operators.terms import with_terms


def fit_text_model(
    reviews: DataFrame,
    key: Sequence[str],
    stop_words: Sequence[str],
    classifier: Classifier = TUNED_LOGISTIC,
) -> PipelineModel:
    """Fit IDF weights and a probabilistic classifier on the trainable ``reviews`` only.

    The pipeline stores the cleaning rules, stop words, weights and label names as standard MLlib
    stages, so any Spark application can load it without this library.
    """
    term_counts = build_hashing_tf().transform(
        with_terms(reviews.filter(is_trainable()), stop_words)
    )
    with cached_examples(term_counts, key) as examples:
        idf = fit_idf(examples)
        model = tune(classifier, apply_idf(examples, idf)).model
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {words_sql('review')} AS words FROM __THIS__"
            ),
            StopWordsRemover(
                inputCol="words",
                outputCol="terms",
                stopWords=list(stop_words),
                caseSensitive=True,
            ),
            build_hashing_tf(output=idf.getInputCol()),
            idf,
            model,
            IndexToString(
                inputCol="prediction", outputCol="predicted", labels=list(SENTIMENTS)
            ),
        ]
    )


def score_text(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add ``p_positive`` and ``predicted``, dropping null reviews. Supports streaming input."""
    scored = model.transform(reviews.filter(col("review").isNotNull()))
    p_positive = vector_to_array("probability")[1]
    return scored.select(*reviews.columns, p_positive.alias("p_positive"), "predicted")
