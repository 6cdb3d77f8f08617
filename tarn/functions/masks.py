"""PII masking functions. Each mask takes and returns a string column and preserves nulls.

Parsed values are kept out of ``when`` branches, where Spark would re-parse them on each reference.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    substring,
    when,
)

PSEUDONYM_PREFIX = "ID_"
PSEUDONYM_LENGTH = 8
REDACTED_CPF = "***.***.***-**"

# Amount bands as (inclusive upper bound, label). Larger values and NaN fall into the top band.
AMOUNT_BANDS = (
    (0, "0"),
    (100, "1-100"),
    (500, "101-500"),
    (1_000, "501-1000"),
    (2_000, "1001-2000"),
    (5_000, "2001-5000"),
    (10_000, "5001-10000"),
)
TOP_BAND = "10000+"

# Unicode decimal digits, including three scripts missing from Java 17's older Unicode tables.
_UNICODE_DIGIT_PATTERN = (
    r"[\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}]"
)
_DECIMAL_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?\d++)?"
# Exclude a sign before 'nan' from the capture group because the cast would reject it.
_AMOUNT_PATTERN = (
    rf"(?i)\A\s*+(?:[+-](?=nan))?(nan|[+-]?(?:{_DECIMAL_PATTERN}|inf(?:inity)?))\s*+\z"
)


def _extract_ascii_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def hide_digits(text: Column) -> Column:
    """Replace every Unicode decimal digit with '*'. Used to mask company tax IDs."""
    return regexp_replace(text, _UNICODE_DIGIT_PATTERN, "*")


def mask_cpf(text: Column, redact_malformed: bool = False) -> Column:
    """Mask a CPF (personal tax ID), leaving only digits 7 to 9 visible.

    Values without exactly 11 ASCII digits are left unmasked unless ``redact_malformed`` is set.
    """
    digits = _extract_ascii_digits(text)
    prefix = when(F.length(digits) == 11, "***.***.")
    masked = concat(prefix, substring(digits, 7, 3), lit("-**"))
    return coalesce(
        masked, when(text.isNotNull(), REDACTED_CPF) if redact_malformed else text
    )


def mask_phone(text: Column) -> Column:
    """Mask all digits, except the area code and last four of a 10- or 11-digit phone number."""
    digits = _extract_ascii_digits(text)
    infix = when(F.length(digits) == 11, ") ****-").when(
        F.length(digits) == 10, ") ***-"
    )
    masked = concat(lit("("), substring(digits, 1, 2), infix, substring(digits, -4, 4))
    return coalesce(masked, hide_digits(text))


def digest(text: Column, salt: Column | None = None) -> Column:
    """Return the lowercase hex SHA-256 of the unnormalized text, prefixed with an optional salt."""
    return sha2(text if salt is None else concat(salt, text), 256)


def pseudonym(
    text: Column, salt: Column | None = None, length: int = PSEUDONYM_LENGTH
) -> Column:
    """Hash a name to a stable pseudonym. At the default length, expect collisions by 77k names."""
    return concat(lit(PSEUDONYM_PREFIX), substring(digest(text, salt), 1, length))


def parse_amount(text: Column) -> Column:
    """Parse an ASCII decimal, NaN or infinity as a double; return null otherwise.

    A plain cast would also accept Java literals such as '1.0d' and '0x1p3'.
    """
    return regexp_extract(text, _AMOUNT_PATTERN, 1).try_cast("double")


def amount_band(text: Column) -> Column:
    """Replace an amount with its band label, or null if it is not numeric."""
    amount = parse_amount(text)
    band_index = sum((amount > bound).cast("int") for bound, _ in AMOUNT_BANDS)
    return get(lit([*(label for _, label in AMOUNT_BANDS), TOP_BAND]), band_index)
