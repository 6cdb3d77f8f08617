"""Term statistics without feature hashing. A document is a row with a ``terms`` column."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    transform,
    trunc,
    when,
    zeroifnull,
)

from tarn.functions import text
from tarn.functions.reviews import SENTIMENTS, landed_on
from tarn.operators.lookup import join_lookup
from tarn.operators.sketches import (
    distinct_sketch,
    find_frequent_values,
    sketch_merge_bucket,
)
from tarn.sources.scratch import stage


def with_terms(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add a ``terms`` column with the tokens of the cleaned review, excluding stop words."""
    return reviews.withColumn("terms", text.extract_terms(col("review"), stop_words))


def explode_terms(documents: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per term occurrence, along with ``keep_cols``.

    An inner explode would make Spark compute the terms twice more to filter out empty arrays.
    """
    return documents.select(*keep_cols, explode_outer("terms").alias("term")).dropna(
        subset="term"
    )


def inverse_document_frequency(doc_freq: Column, n_documents: int) -> Column:
    """Compute the smoothed IDF weight: ``ln((n_documents + 1) / (doc_freq + 1))``."""
    return log((n_documents + 1) / (doc_freq + 1))


def count_terms(documents: DataFrame) -> DataFrame:
    """Count the occurrences of each term across all documents."""
    return (
        explode_terms(documents).groupBy("term").agg(count("*").alias("n_occurrences"))
    )


def vocabulary(documents: DataFrame) -> DataFrame:
    """Compute each term's document frequency (``df``) and total count (``n_occurrences``).

    Each document's distinct terms are prepended to its full term array, so both counts come from
    one map-side aggregation and no (document, term) pairs are shuffled.
    """
    exploded = documents.select(
        "terms", array_distinct("terms").alias("distinct")
    ).select(
        size("distinct").alias("n_distinct"),
        posexplode(concat("distinct", "terms")).alias("place", "term"),
    )
    in_prefix = col("place") < col("n_distinct")
    return exploded.groupBy("term").agg(
        count_if(in_prefix).alias("df"), count_if(~in_prefix).alias("n_occurrences")
    )


def _run_length_encode_terms(documents: DataFrame, key: str) -> DataFrame:
    """Run-length encode each document's sorted terms as distinct ``terms`` and ``run_ends``.

    Each run's length is the term frequency, so no shuffle is needed to count it.
    """
    terms = col("sorted")
    run_ends = transform(
        terms, lambda term, i: when(term == get(terms, i + 1), 0).otherwise(i + 1)
    )
    return documents.select(key, sort_array("terms").alias("sorted")).select(
        key,
        array_distinct(terms).alias("terms"),
        array_remove(run_ends, 0).alias("run_ends"),
    )


def compute_tfidf(documents: DataFrame, key: str) -> DataFrame:
    """Compute tf, df and the TF-IDF weight for each distinct term in each document."""
    encoded = stage(_run_length_encode_terms(documents, key), "term-frequencies")
    run_length = get("run_ends", "run") - zeroifnull(get("run_ends", col("run") - 1))
    term_freqs = encoded.select(
        key, "run_ends", posexplode("terms").alias("run", "term")
    ).select(key, "term", run_length.cast("bigint").alias("tf"))
    doc_freqs = stage(
        term_freqs.groupBy("term").agg(count("*").alias("df")), "document-frequencies"
    )
    weight = col("tf") * inverse_document_frequency(col("df"), encoded.count())
    return join_lookup(term_freqs, doc_freqs, "term", weight="df").select(
        key, "term", "tf", "df", weight.alias("tfidf")
    )


def find_discriminative_terms(documents: DataFrame, n_terms: int) -> DataFrame:
    """Find the terms whose document share in each sentiment most exceeds that in the other.

    Shares are compared as exact fractions, and ties are broken alphabetically.
    """
    # Append an empty sentinel term to every document so that its counts give the class sizes.
    exploded_term = explode(array_append(array_distinct("terms"), "")).alias("term")
    counts = stage(
        documents.select("sentiment", exploded_term)
        .groupBy("term")
        .agg(*(count_if(col("sentiment") == name).alias(name) for name in SENTIMENTS)),
        "class-terms",
    )
    sizes = counts.filter(col("term") == "").first()

    def get_top_terms(target: str, other: str) -> DataFrame:
        target_size, other_size = (
            max(sizes[name], 1) if sizes else 1 for name in (target, other)
        )
        n_target, n_other = col(target), col(other)
        margin = (
            n_target.cast("decimal(19)") * other_size
            - n_other.cast("decimal(19)") * target_size
        )
        order = [desc("lead"), "term"]
        top_terms = (
            counts.withColumn("lead", margin)
            .filter((col("term") != "") & (col("lead") > 0))
            .orderBy(*order)
            .limit(n_terms)
        )
        return top_terms.select(
            lit(target).alias("sentiment"),
            "term",
            row_number().over(Window.orderBy(*order)).alias("place"),
            n_target.alias("n_with"),
            n_other.alias("n_other"),
            (n_target / target_size - n_other / other_size).alias("share_gap"),
        )

    return reduce(
        DataFrame.unionByName, map(get_top_terms, SENTIMENTS, reversed(SENTIMENTS))
    )


def find_frequent_terms(documents: DataFrame, min_share: float) -> DataFrame:
    """Find terms that make up at least ``min_share`` of all occurrences, with estimated counts."""
    return find_frequent_values(explode_terms(documents), "term", min_share)


def estimate_vocabulary_growth(documents: DataFrame) -> DataFrame:
    """Count documents and estimate weekly and cumulative distinct terms per landing week."""
    weekly_stats = (
        documents.select(
            trunc(landed_on(), "week").alias("week_start"),
            posexplode_outer("terms").alias("place", "term"),
        )
        .groupBy("week_start", sketch_merge_bucket())
        .agg(
            count_if(zeroifnull("place") == 0).alias("n_documents"),
            distinct_sketch(col("term")).alias("sketch"),
        )
        .groupBy("week_start")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    # The unpartitioned window holds only one fixed-size sketch per calendar week.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("week_start"))
    return weekly_stats.select(
        "week_start",
        "n_documents",
        hll_sketch_estimate("sketch").alias("approx_terms"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_terms_so_far"),
    )
