"""Feature vector queries: hashed term frequencies, TF-IDF and word vectors."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, col, size

from tarn.functions.reviews import is_complete
from tarn.functions.vectors import sparse_indices, stored_values, vector_sum
from tarn.ml import hashing
from tarn.ml.word_vectors import WordVectors, with_scaled_vectors
from tarn.operators.labels import with_labels
from tarn.operators.scaling import scale_to_unit_range
from tarn.plans.features import csv_to_features, write_features
from tarn.plans.ingest import RECORD_KEY
from tarn.plans.models import REVIEW_KEY
from tarn.plans.quality import index_kept_classes
from tarn.queries.inputs import read_documents, stop_words, temporary_run
from tarn.sources.lake import Lake
from tarn.sources.scratch import stage
from tarn.sources.tables import read_table


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's term counts and TF-IDF weights over 250 hash buckets, in long format."""
    return hashing.bucket_weights(read_documents(spark, data_dir), "record_id")


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct terms and the most frequent term in each hash bucket."""
    return hashing.bucket_collisions(read_documents(spark, data_dir))


def feature_layer_read_by_label(
    spark: SparkSession, data_dir: str, label: float = 1.0
) -> DataFrame:
    """Write a feature table partitioned by label and read back one label's count vectors."""
    with temporary_run(spark, "features") as (lake, log):
        label_index = index_kept_classes(
            read_table(spark, data_dir, "reviews"), is_complete(), log
        )
        tf_df = hashing.build_hashing_tf().transform(
            with_labels(read_documents(spark, data_dir), label_index)
        )
        features_df = tf_df.select(*REVIEW_KEY, "sentiment", "label", "features")
        stored_df = write_features(features_df, lake.folder("processed"), "htf")
    features = col("features")
    return stored_df.filter(col("label") == label).select(
        "record_id",
        "sentiment",
        "label",
        sparse_indices(features).alias("buckets"),
        stored_values(features).cast("array<int>").alias("counts"),
    )


def review_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three feature tables and summarize their vectors for each valid CSV record."""
    with temporary_run(spark, "features") as (lake, log):
        lines_df = read_table(spark, data_dir, "review_lines", spread=True)
        feature_tables = csv_to_features(
            lines_df, stop_words(spark, data_dir), lake, log
        )
    join_keys = list(RECORD_KEY)
    features = col("features")
    htf_stats_df = feature_tables["htf"].select(
        *join_keys,
        "label",
        size(sparse_indices(features)).alias("htf_buckets"),
        vector_sum(features).alias("htf_sum"),
    )
    tfidf_stats_df = feature_tables["tfidf"].select(
        *join_keys, vector_sum(features).alias("tfidf_sum")
    )
    w2v_stats_df = (
        feature_tables["w2v"]
        .withColumn("values", vector_to_array(features))
        .select(
            *join_keys,
            size("values").alias("w2v_size"),
            array_min("values").alias("w2v_min"),
            array_max("values").alias("w2v_max"),
        )
    )
    return htf_stats_df.join(tfidf_stats_df, join_keys).join(w2v_stats_df, join_keys)


def _stage_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(read_documents(spark, data_dir).select(*REVIEW_KEY, "terms"), "terms")


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a 250-dimensional vector for each term that occurs at least five times."""
    target_path = Lake.temporary(spark).curated("models/word_vectors")
    return WordVectors.learn(_stage_terms(spark, data_dir), target_path).table


def scaled_review_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's mean word vector, min-max scaled to [0, 1] per dimension."""
    reviews_df = _stage_terms(spark, data_dir)
    lake = Lake.temporary(spark)
    vectors = WordVectors.learn(reviews_df, lake.curated("models/word_vectors"))
    scaled_df = with_scaled_vectors(
        reviews_df, vectors, lake.curated("models/vector_ranges")
    )
    return scaled_df.select(
        "record_id",
        size("terms").alias("n_terms"),
        "n_known",
        vector_to_array("features").alias("features"),
    )


def vector_min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding element, min-max scaled to [0, 1] per dimension."""
    return scale_to_unit_range(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
