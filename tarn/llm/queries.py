"""Queries that run each corpus operator on its full input table, given ``(spark, data_dir)``."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from tarn.llm import byte_pairs, mixing
from tarn.llm.languages import LanguageProfiles
from tarn.llm.licenses import scan_licenses
from tarn.llm.near_duplicates import assign_duplicate_clusters
from tarn.llm.perspectives import rotate_perspectives
from tarn.llm.quality import QualityModel
from tarn.llm.top_k import BitSlicedIndex
from tarn.llm.toxicity import SeverityModel
from tarn.sources.tables import read_table

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
# Toxicity labels are binary. Severity escalates to moderate at 4 abusive words and severe at 10.
SEVERITY_ESCALATIONS = (4, 10)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, partitioned for text processing."""
    return read_table(spark, data_dir, "documents", spread=True)


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether a document is in ``fold``, using a CRC32 of its id that any tool can compute."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def plan_round_robin_quotas(token_counts: DataFrame) -> list[mixing.Quota]:
    """Plan quotas for a corpus-sized mix, with at most three epochs per source."""
    weights = dict(
        zip(mixing.count_tokens_by_source(token_counts), cycle(SOURCE_WEIGHTS))
    )
    return mixing.plan_quotas(token_counts, weights, budgets=[1.0], max_epochs=3)[1.0]


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one loss-masked training example per participant."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find the top 20 other embeddings by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return BitSlicedIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's languages, holding out a quarter of the corpus from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    predictions = LanguageProfiles.fit(docs.filter(~col("held_out"))).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "languages")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return byte_pairs.round_trip(
        read_documents(spark, data_dir), byte_pairs.Vocabulary.load()
    ).select(
        "doc_id",
        "n_tokens",
        byte_pairs.ids_digest(spark, col("ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences named or quoted in each document, with their coverage and spans."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.select("doc_id", "licenses", "coverage", "matches")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return assign_duplicate_clusters(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document word allocations for a mix with round-robin source weights 1, 2, 3."""
    token_counts = mixing.Mixer().measure(read_documents(spark, data_dir))
    return mixing.compute_allocations(
        token_counts, plan_round_robin_quotas(token_counts)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the corpus from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "attention"
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's severity grade, 0 (harmless) to 3 (severe), and expected grade."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = SeverityModel.fit(docs, labels, escalations=SEVERITY_ESCALATIONS)
    return model.score(docs).select("doc_id", "toxic", "grade", "severity", "p_toxic")
