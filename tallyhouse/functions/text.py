"""String predicates, normalization and hashing.

*Missing* means null or empty; *blank* means missing after trimming. Trimming removes only the space
character (U+0020), so tabs and non-breaking spaces count as content.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    to_json,
    trim,
    unhex,
    xxhash64,
)

# A well-formed email address.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def is_missing(text: Column) -> Column:
    """Check whether the string is null or empty. A string of only spaces is not missing."""
    return text.isNull() | (text == "")


def is_present(text: Column) -> Column:
    """Return the negation of :func:`is_missing`, in a form that supports Parquet predicate pushdown."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column | str) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return is_missing(trim(text))


def trim_to_null(text: Column | str) -> Column:
    """Trim the string, returning null if it is blank."""
    return nullif(trim(text), lit(""))


def normalize_business_id(business_id: Column | str) -> Column:
    """Trim and lowercase a business ID for comparison. Accents are preserved."""
    return lower(trim(business_id))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_email(text: Column) -> Column:
    """Check whether the string is a well-formed email address."""
    return is_full_match(text, EMAIL_PATTERN)


def shape_of(text: Column | str) -> Column:
    """Return a value's format mask: ``9`` for each ASCII digit and one ``A`` for each run of ASCII letters."""
    return regexp_replace(regexp_replace(text, "[0-9]", "9"), "[A-Za-z]+", "A")


def checksum(*columns: Column | str) -> Column:
    """Compute a fast 64-bit row hash for change detection. Null, empty and padded values hash differently."""
    return xxhash64(*(expr for column in columns for expr in (isnull(column), column)))


def fingerprint(*columns: Column | str) -> Column:
    """Compute a SHA-256 digest of string columns, collision-resistant enough to use as a hash key at any scale."""
    return unhex(sha2(to_json(array(*columns)), 256))
