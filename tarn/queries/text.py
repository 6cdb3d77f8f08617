"""Queries for text cleaning, tokenization and term statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tarn.functions import text
from tarn.functions.reviews import is_complete, is_trainable
from tarn.operators import terms
from tarn.plans.incremental import merge_vocabulary, read_vocabulary
from tarn.queries.inputs import read_documents, read_review_texts, stop_words
from tarn.queries.schedule import split_monthly_loads
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.lake import Lake

N_TOP_TERMS = 100
MIN_TERM_SHARE = 0.001


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard cleaning to each review and count the characters removed by tag stripping."""
    review_col = col("review")
    return read_review_texts(spark, data_dir).select(
        "record_id",
        text.clean_text(review_col).alias("clean_review"),
        (length(review_col) - length(text.strip_tags(review_col))).alias("tag_chars"),
    )


def clean_text_keep_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews without dropping or merging words and compare word counts to standard cleaning."""
    review_col = col("review")
    cleaned_col = text.clean_text_keeping_words(review_col)
    return (
        read_review_texts(spark, data_dir)
        .filter(review_col.isNotNull())
        .select(
            "record_id",
            cleaned_col.alias("clean_review"),
            size(text.split_words(cleaned_col)).alias("n_words"),
            size(text.words(review_col)).alias("n_words_standard"),
        )
    )


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of each complete review, before and after stop word removal."""
    filtered_tokens = text.remove_stop_words(col("words"), stop_words(spark, data_dir))
    return (
        read_review_texts(spark, data_dir)
        .filter(is_complete())
        .select("record_id", text.words(col("review")).alias("words"))
        .withColumn("filtered", filtered_tokens)
    )


def term_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights in long format, with one row per review and unhashed term."""
    return terms.compute_tfidf(read_documents(spark, data_dir), "record_id")


def incremental_term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three monthly loads into the vocabulary table and return it with IDF weights."""
    table = KeyedTable(spark, Lake.temporary(spark).curated("vocabulary"))
    stop_list = stop_words(spark, data_dir)
    for load_no, batch_df in split_monthly_loads(read_review_texts(spark, data_dir)):
        merge_vocabulary(batch_df, table, load_no, stop_list)
    return read_vocabulary(table)


def class_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most discriminative terms for each of the positive and negative classes."""
    return terms.find_discriminative_terms(
        read_documents(spark, data_dir).filter(is_trainable()), N_TOP_TERMS
    )


def frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms that make up at least 0.1% of the corpus."""
    return terms.find_frequent_terms(read_documents(spark, data_dir), MIN_TERM_SHARE)


def vocabulary_growth_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly vocabulary growth for sizing hashed features and word vectors."""
    return terms.estimate_vocabulary_growth(read_documents(spark, data_dir))
