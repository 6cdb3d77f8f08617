"""Column masking driven by a policy that maps column names to mask types."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from tarn.functions import masks
from tarn.functions.names import column
from tarn.session import create_small_dataframe

logger = logging.getLogger(__name__)

Policy = Mapping[str, str]

PERSONAL_DATA_POLICY: Policy = {
    "nome": "nome",
    "cpf": "cpf",
    "cnpj": "cnpj",
    "email": "email",
    "telefone": "telefone",
    "salario": "financeiro",
}


@dataclass(frozen=True)
class MaskOptions:
    """Options that control masking strictness.

    The defaults use unsalted hashes, which let anyone confirm a guessed name or email address, and
    leave malformed tax IDs in plaintext.
    """

    salt: str = field(default="", repr=False)
    pseudonym_length: int = masks.PSEUDONYM_LENGTH
    redact_malformed_cpf: bool = False

    @classmethod
    def strict(cls, salt: str) -> "MaskOptions":
        """Return options that salt hashes, lengthen pseudonyms and redact malformed tax IDs."""
        if not salt:
            raise ValueError("Strict masking needs a salt")
        return cls(salt, pseudonym_length=16, redact_malformed_cpf=True)


DEFAULT_MASK_OPTIONS = MaskOptions()


def build_mask_functions(
    spark: SparkSession, options: MaskOptions = DEFAULT_MASK_OPTIONS
) -> dict[str, Callable[[Column], Column]]:
    """Return the masking function for each supported mask type."""
    # Use a scalar subquery: a literal salt leaks into query plans, event logs and error messages.
    salt = (
        create_small_dataframe(spark, [(options.salt,)], "salt STRING").scalar()
        if options.salt
        else None
    )
    return {
        "cpf": lambda text: masks.mask_cpf(text, options.redact_malformed_cpf),
        "cnpj": masks.hide_digits,
        "nome": lambda text: masks.pseudonym(text, salt, options.pseudonym_length),
        "email": lambda text: masks.digest(text, salt),
        "telefone": masks.mask_phone,
        "financeiro": masks.amount_band,
    }


def mask_columns(
    df: DataFrame,
    policy: Policy = PERSONAL_DATA_POLICY,
    options: MaskOptions = DEFAULT_MASK_OPTIONS,
    report: Callable[[str], None] = logger.info,
) -> DataFrame:
    """Apply a masking policy to a batch or streaming DataFrame in a single projection.

    Masked columns become strings. Column names are case-insensitive, as in Spark. Entries with a
    missing column or an unknown mask type are skipped; ``report`` is called for every entry.
    """
    mask_fns = build_mask_functions(df.sparkSession, options)
    masked = {}
    for name, mask_type in policy.items():
        matches = [
            col_name for col_name in df.columns if col_name.lower() == name.lower()
        ]
        if not matches:
            report(f"Skipped column {name}: the table has no such column")
        elif mask_type not in mask_fns:
            report(f"Skipped column {name}: {mask_type} is no mask kind")
        else:
            masked |= {
                match: mask_fns[mask_type](column(match).cast("string"))
                for match in matches
            }
            report(f"Masked column {name} as {mask_type}")
    return df.select(
        *(masked.get(name, column(name)).alias(name) for name in df.columns)
    )
