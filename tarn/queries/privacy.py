"""Queries for PII masking, masking audits and analysis of masked data."""

from pyspark.sql import DataFrame, SparkSession

from tarn.operators import privacy
from tarn.operators.masking import MaskOptions, mask_columns
from tarn.plans.incremental import merge_people
from tarn.plans.processed import mask_table
from tarn.queries.inputs import temporary_run
from tarn.queries.schedule import split_monthly_loads
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.lake import Lake
from tarn.sources.sinks import write_table
from tarn.sources.tables import read_with_merged_schema, read_table, resolve_table_path

MASKED_PERSON_COLUMNS = (
    "person_id",
    "revision",
    "nome",
    "cpf",
    "cnpj",
    "email",
    "telefone",
    "salario",
)
# Columns that stay partially visible after masking, and the minimum group size for k-anonymity.
QUASI_IDENTIFIERS = ("cpf", "telefone", "salario")
K_ANONYMITY_THRESHOLD = 5
# This salt is public, so it is only suitable for demos.
DEMO_SALT = "demo-salt:"
# The last two columns are not in the customer table, so they are skipped and logged.
CUSTOMER_POLICY = {
    "c_name": "nome",
    "c_nationkey": "email",
    "c_acctbal": "financeiro",
    "c_phone": "telefone",
    "c_mktsegment": "endereco",
}


def mask_people_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the six PII columns of the people table and write it to the processed layer."""
    with temporary_run(spark, "mask") as (lake, log):
        people_df = read_with_merged_schema(
            spark, resolve_table_path(spark, data_dir, "people")
        )
        masked_df = mask_table(people_df, lake.processed("people"), log)
    return masked_df.select(*MASKED_PERSON_COLUMNS)


def mask_people_strict(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Mask identifiers with longer, salted pseudonyms and fully redact malformed tax IDs."""
    masked_df = mask_columns(
        read_table(spark, data_dir, "people"), options=MaskOptions.strict(salt)
    )
    return masked_df.select("person_id", "revision", "nome", "email", "cpf")


def mask_policy_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the customer table with a policy that covers numeric columns and only partly applies."""
    with temporary_run(spark, "mask") as (_, log):
        return mask_columns(
            read_table(spark, data_dir, "customer"), CUSTOMER_POLICY, report=log.note
        )


def mask_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each PII column that standard masking leaves unchanged or sets to null.

    Also writes the keys of records with an unmasked tax ID for follow-up.
    """
    people_df = read_table(spark, data_dir, "people")
    write_table(
        privacy.find_unmasked_cpf_keys(people_df),
        Lake.temporary(spark).curated("clear_cpf_keys"),
    )
    return privacy.count_mask_outcomes(people_df)


def pseudonym_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find short pseudonyms shared by different names, which would merge people in analyses."""
    return privacy.find_pseudonym_collisions(read_table(spark, data_dir, "people"))


def mask_reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people who can be re-identified from the digits and bands visible after masking."""
    masked_df = mask_columns(read_table(spark, data_dir, "people"))
    return privacy.measure_reidentification_risk(
        masked_df, QUASI_IDENTIFIERS, K_ANONYMITY_THRESHOLD
    )


def masked_people_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three monthly loads and return the latest masked revision of each person."""
    with temporary_run(spark, "merge-people") as (lake, log):
        table = KeyedTable(spark, lake.processed("current_people"))
        for load_no, batch_df in split_monthly_loads(
            read_table(spark, data_dir, "people")
        ):
            merge_people(batch_df, table, load_no, log)
    return table.read().select(
        "person_id", "revision", "nome", "email", "cpf", "inserted_load", "updated_load"
    )


def masked_email_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reviews to people on the email hash alone, revealing shared addresses."""
    reviews_df, people_df = (
        read_table(spark, data_dir, table) for table in ("reviews", "people")
    )
    return privacy.link_by_email(mask_columns(reviews_df), mask_columns(people_df))


def sentiment_by_salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate people, reviews and sentiment by salary band and write to the curated layer."""
    reviews_df, people_df = (
        read_table(spark, data_dir, table) for table in ("reviews", "people")
    )
    summary_df = privacy.aggregate_sentiment_by_salary_band(
        reviews_df, mask_columns(people_df)
    )
    return write_table(
        summary_df, Lake.temporary(spark).curated("sentiment_by_salary_band")
    )
