"""Masking audits and analytics that only require masked data."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tarn.functions import masks
from tarn.functions.names import column
from tarn.functions.numbers import ratio_or_null
from tarn.functions.reviews import is_positive, is_trainable
from tarn.operators.masking import (
    PERSONAL_DATA_POLICY,
    DEFAULT_MASK_OPTIONS,
    MaskOptions,
    Policy,
    build_mask_functions,
)
from tarn.session import create_small_dataframe


def count_mask_outcomes(
    df: DataFrame,
    policy: Policy = PERSONAL_DATA_POLICY,
    options: MaskOptions = DEFAULT_MASK_OPTIONS,
) -> DataFrame:
    """Count the values in each policy column that are already null, unchanged, nulled or masked.

    Rows are grouped by value first, so each distinct value is masked only once.
    """
    mask_fns = build_mask_functions(df.sparkSession, options)
    string_values = df.select(
        *(column(name).cast("string").alias(name) for name in policy)
    )
    before, after = col("before"), col("after")
    source = col("column_name")
    masked_value = coalesce(
        *(
            when(source == name, mask_fns[mask_type](before))
            for name, mask_type in policy.items()
        )
    )
    value_counts = (
        string_values.unpivot([], None, "column_name", "before")
        .groupBy("column_name", "before")
        .agg(count("*").alias("n_rows"))
        .withColumn("after", masked_value)
    )
    zero_counts = create_small_dataframe(
        df.sparkSession,
        [(name, 0) for name in policy],
        "column_name STRING, n_rows BIGINT",
    )
    outcomes = {
        "n_null": before.isNull(),
        "n_unchanged": before == after,
        "n_lost": before.isNotNull() & after.isNull(),
        "n_masked": before != after,
    }
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                F.sum(when(condition, col("n_rows")).otherwise(0)).alias(name)
                for name, condition in outcomes.items()
            ),
            count(before).alias("distinct_before"),
            count_distinct(after).alias("distinct_after"),
        )
    )


def find_unmasked_cpf_keys(people: DataFrame) -> DataFrame:
    """Return only the keys of records whose tax ID the default mask leaves in plaintext."""
    cpf = col("cpf")
    return (
        people.filter(masks.mask_cpf(cpf) == cpf)
        .select("person_id", "revision")
        .distinct()
    )


def find_pseudonym_collisions(
    people: DataFrame, length: int = masks.PSEUDONYM_LENGTH
) -> DataFrame:
    """Find pseudonyms shared by different names, with distinct name and person counts for each."""
    pseudonyms = (
        people.filter(col("nome").isNotNull())
        .select("nome", "person_id")
        .withColumn("pseudonym", masks.pseudonym(col("nome"), length=length))
    )
    return (
        pseudonyms.groupBy("pseudonym")
        .agg(
            count_distinct("nome").alias("n_names"),
            count_distinct("person_id").alias("n_people"),
        )
        .filter(col("n_names") > 1)
    )


def measure_reidentification_risk(
    masked_people: DataFrame, quasi_identifiers: Sequence[str], min_crowd: int
) -> DataFrame:
    """Measure k-anonymity for each combination of the masked ``quasi_identifiers`` columns.

    People whose latest revisions match on those columns, including nulls, form an equivalence
    class. ``n_alone`` counts people in a class of one, and ``n_exposed`` counts people in a class
    smaller than ``min_crowd``.
    """
    combination_structs = (
        struct(lit("+".join(names)).alias("known_columns"), array(*names).alias("seen"))
        for size in range(1, len(quasi_identifiers) + 1)
        for names in combinations(quasi_identifiers, size)
    )
    class_size = col("count")
    return (
        masked_people.groupBy("person_id")
        .agg(max_by(struct(*quasi_identifiers), "revision").alias("current"))
        .select("current.*")
        .select(inline(array(*combination_structs)))
        .groupBy("known_columns", "seen")
        .count()
        .groupBy("known_columns")
        .agg(
            F.sum(class_size).alias("n_people"),
            count("*").alias("n_crowds"),
            count_if(class_size == 1).alias("n_alone"),
            F.sum(when(class_size < min_crowd, class_size).otherwise(0)).alias(
                "n_exposed"
            ),
        )
    )


def link_by_email(masked_reviews: DataFrame, masked_people: DataFrame) -> DataFrame:
    """For each email hash in the reviews, count its reviews and the people who ever used it.

    Both sides are aggregated to one row per hash before the join, so a shared placeholder address
    causes no fan-out. ``person_id`` is set only when the hash matches exactly one person.
    """
    has_email = col("email").isNotNull()
    email_hash = col("email").alias("email_hash")
    review_counts = (
        masked_reviews.filter(has_email)
        .groupBy(email_hash)
        .agg(count("*").alias("n_reviews"), count_if(is_positive()).alias("n_positive"))
    )
    people_by_email = masked_people.groupBy(email_hash).agg(
        count_distinct("person_id").alias("n_people"),
        F.min("person_id").alias("person_id"),
    )
    return review_counts.join(people_by_email, "email_hash", "left").withColumns(
        {
            "n_people": zeroifnull("n_people"),
            "person_id": when(col("n_people") == 1, col("person_id")),
        }
    )


def aggregate_sentiment_by_salary_band(
    reviews: DataFrame, masked_people: DataFrame
) -> DataFrame:
    """Count people, authors and trainable reviews by each person's latest salary band.

    People without a band are grouped under 'unknown' and reviews without a known author under
    'no_person'. Both sides are aggregated to one row per person before the join.
    """
    band = coalesce(max_by("salario", "revision"), lit("unknown"))
    salary_bands = masked_people.groupBy("person_id").agg(band.alias("band"))
    review_counts = (
        reviews.filter(is_trainable())
        .groupBy("person_id")
        .agg(count("*").alias("written"), count_if(is_positive()).alias("positive"))
    )
    return (
        salary_bands.join(review_counts, "person_id", "full")
        .groupBy(coalesce("band", lit("no_person")).alias("salary_band"))
        .agg(
            count("band").alias("n_people"),
            count_if(col("band").isNotNull() & (col("written") > 0)).alias("n_authors"),
            F.sum(zeroifnull("written")).alias("n_reviews"),
            F.sum(zeroifnull("positive")).alias("n_positive"),
        )
        .withColumn(
            "positive_share", ratio_or_null(col("n_positive"), col("n_reviews"))
        )
    )
