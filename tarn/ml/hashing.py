"""Hashed term counts and their TF-IDF weights."""

from pyspark.ml.feature import IDF, HashingTF, IDFModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from tarn.functions.numbers import ratio_or_null, ratio_or_zero
from tarn.functions.reviews import is_negative, is_positive
from tarn.functions.vectors import sparse_entries, sparse_indices
from tarn.operators.terms import inverse_document_frequency, count_terms
from tarn.sources.scratch import stage

N_BUCKETS = 250


def build_hashing_tf(
    terms: str = "terms", output: str = "features", n_buckets: int = N_BUCKETS
) -> HashingTF:
    """Build a ``HashingTF`` that buckets terms by 32-bit MurmurHash3 (seed 42) mod ``n_buckets``."""
    return HashingTF(inputCol=terms, outputCol=output, numFeatures=n_buckets)


def fit_idf(term_counts: DataFrame) -> IDFModel:
    """Fit per-bucket IDF weights on the term counts in ``features``."""
    estimator = IDF(inputCol="rawfeatures", outputCol="features")
    return estimator.fit(term_counts.select(col("features").alias("rawfeatures")))


def apply_idf(term_counts: DataFrame, idf: IDFModel) -> DataFrame:
    """Replace ``features`` with TF-IDF weights, keeping the counts as ``rawfeatures``."""
    return idf.transform(term_counts.withColumnRenamed("features", "rawfeatures"))


def _fill_missing_buckets(bucket_stats: DataFrame) -> DataFrame:
    buckets = bucket_stats.sparkSession.range(N_BUCKETS, numPartitions=1)
    return buckets.select(col("id").cast("int").alias("bucket_no")).join(
        bucket_stats, "bucket_no", "left"
    )


def bucket_weights(documents: DataFrame, key: str) -> DataFrame:
    """Return tf, df and the TF-IDF weight, with one row per document and non-empty bucket."""
    entries = sparse_entries(col("features")).alias("entries")
    term_counts = stage(
        build_hashing_tf().transform(documents).select(key, entries), "bucket-counts"
    )
    doc_buckets = term_counts.select(key, inline("entries"))
    # Safe to broadcast: at most N_BUCKETS rows.
    doc_frequencies = broadcast(
        doc_buckets.groupBy("bucket_no").agg(count("*").alias("df"))
    )
    weight = col("value") * inverse_document_frequency(col("df"), term_counts.count())
    return doc_buckets.join(doc_frequencies, "bucket_no").select(
        key,
        "bucket_no",
        col("value").cast("bigint").alias("tf"),
        "df",
        weight.alias("tfidf"),
    )


def bucket_collisions(documents: DataFrame) -> DataFrame:
    """Return each bucket's distinct term count and its top term's share of occurrences."""
    terms = count_terms(documents).withColumn("terms", array("term"))
    top_term = F.min(struct((-col("n_occurrences")).alias("minus_count"), "term"))
    bucket_stats = (
        build_hashing_tf()
        .transform(terms)
        .groupBy(sparse_indices(col("features"))[0].alias("bucket_no"))
        .agg(
            count("*").alias("n_terms"),
            F.sum("n_occurrences").alias("n_occurrences"),
            top_term["term"].alias("top_term"),
            ratio_or_null(-top_term["minus_count"], F.sum("n_occurrences")).alias(
                "top_share"
            ),
        )
    )
    return _fill_missing_buckets(bucket_stats).fillna(0, ["n_terms", "n_occurrences"])


def bucket_contrast(examples: DataFrame) -> DataFrame:
    """Return the share of positive examples using each bucket minus the share of negative ones."""
    counts = (
        count_if(is_positive()).alias("up"),
        count_if(is_negative()).alias("down"),
    )
    totals = examples.agg(*counts).first()
    pos_share, neg_share = (
        ratio_or_zero(col(name), lit(totals[name])) for name in ("up", "down")
    )
    bucket_no = explode(sparse_indices(col("features"))).alias("bucket_no")
    bucket_stats = (
        examples.select("sentiment", bucket_no).groupBy("bucket_no").agg(*counts)
    )
    return _fill_missing_buckets(bucket_stats).select(
        "bucket_no", (pos_share - neg_share).alias("share_gap")
    )
