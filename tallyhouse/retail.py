"""The four retail source entities, with their defaults, quality scoring and audit rules."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, lit, lower, trim, upper, when

from tallyhouse.entity import AuditRule, Entity, ColumnTransform, Field, Verdict
from tallyhouse.functions.numbers import (
    is_digits,
    is_positive_digits,
    read_money,
    read_whole_number,
)
from tallyhouse.functions.text import is_email, is_missing, is_present
from tallyhouse.operators.repairs import (
    DEFAULT_EMAIL,
    GENDER_SPELLINGS,
    Age,
    Choice,
    Money,
    Text,
    WholeNumber,
)

# Defaults for blank values.
UNKNOWN = "UNKNOWN"
DEFAULT_DATE = "2023-01-01"
DEFAULT_INCOME = "30000"
DEFAULT_ORDERS = "1"
DEFAULT_CATEGORY = "GENERAL"
DEFAULT_BRAND = "GENERIC"

# The join key for a defaulted ID.
UNKNOWN_KEY = UNKNOWN.lower()

# Issue types and severities for field-level findings.
MISSING_VALUE = Verdict("MissingValue", "HIGH")
INVALID_FORMAT = Verdict("InvalidFormat", "HIGH")
OUT_OF_RANGE_LOW = Verdict("OutOfRangeLow", "HIGH")
OUT_OF_RANGE_HIGH = Verdict("OutOfRangeHigh", "HIGH")
STANDARDIZED = Verdict("Standardized", "LOW")
STANDARDIZED_VALUE = Verdict("StandardizedValue", "LOW")
DEFAULTED_VALUE = Verdict("DefaultedValue", "MEDIUM")
STANDARDIZED_CASE = Verdict("StandardizedCase", "LOW")
DEFAULTED_PRICE = Verdict("DefaultedValue", "HIGH")
INVALID_NUMBER = Verdict("InvalidNumber", "HIGH")
INVALID_EMAIL = Verdict("InvalidEmail", "MEDIUM")

AGE_REPAIR = Age()
PRICE_REPAIR = Money()
QUANTITY_REPAIR = WholeNumber()

# Values are compared as strings, so even a valid price is reported unless it has exactly two decimal places.
_LIST_PRICE_AUDIT = AuditRule(INVALID_NUMBER, cases=((is_missing, DEFAULTED_PRICE),))

_AGE_AUDIT = AuditRule(
    STANDARDIZED,
    cases=(
        (is_missing, MISSING_VALUE),
        (lambda age: ~is_digits(age), INVALID_FORMAT),
        (lambda age: ~is_positive_digits(age), OUT_OF_RANGE_LOW),
        (lambda age: ~AGE_REPAIR.accepts(age), OUT_OF_RANGE_HIGH),
    ),
)

_GENDER_AUDIT = AuditRule(
    STANDARDIZED_VALUE, staged_form=lambda gender: upper(trim(gender))
)


def _normalize_valid_email(email: Column) -> Column:
    normalized = lower(trim(email))
    return when(is_email(normalized), normalized)


_EMAIL_AUDIT = AuditRule(
    INVALID_EMAIL, staged_form=_normalize_valid_email, exempt=isnull
)


def _build_numeric_audit_rule(parse: ColumnTransform) -> AuditRule:
    """Build a numeric audit rule. Reformatting or replacing a parseable number, even zero, is low severity."""
    unparseable_case = (lambda text: parse(text).isNull(), INVALID_NUMBER)
    return AuditRule(
        STANDARDIZED, cases=((is_missing, MISSING_VALUE), unparseable_case)
    )


def _identifier_field(name: str, refers_to: Entity | None = None) -> Field:
    """Build an ID or name field that is trimmed during staging and scored for completeness."""
    return Field(
        name, Text(UNKNOWN), trimmed=True, scored=is_present, refers_to=refers_to
    )


def _label(
    name: str,
    default: str,
    if_missing: Verdict | None = None,
    scored: ColumnTransform | None = None,
) -> Field:
    """Build an uppercase label field. The audit reports empty strings, but not case changes or defaulted nulls."""
    audit_rule = AuditRule(
        STANDARDIZED_CASE,
        cases=((is_missing, if_missing),) if if_missing else (),
        staged_form=lambda text: coalesce(upper(trim(text)), lit(default)),
    )
    return Field(name, Text(default, upper), scored=scored, audit=audit_rule)


def _date_text_field(name: str) -> Field:
    """Build a date field that remains an unvalidated string until the fact table is built."""
    return Field(
        name,
        Text(DEFAULT_DATE),
        audit=AuditRule(DEFAULTED_VALUE, staged_form=lower, cleansed_form=lower),
    )


CUSTOMERS = Entity(
    "customers",
    (
        _identifier_field("customer_id"),
        _identifier_field("first_name"),
        _identifier_field("last_name"),
        Field("age", AGE_REPAIR, scored=is_positive_digits, audit=_AGE_AUDIT),
        Field(
            "gender",
            Choice(GENDER_SPELLINGS, "OTHER"),
            scored=is_present,
            audit=_GENDER_AUDIT,
        ),
        _label("city", UNKNOWN, if_missing=DEFAULTED_VALUE),
        _label("state", UNKNOWN, if_missing=DEFAULTED_VALUE),
        _date_text_field("registration_date"),
        Field("annual_income", Text(DEFAULT_INCOME)),
        Field("total_orders", Text(DEFAULT_ORDERS)),
    ),
)

PRODUCTS = Entity(
    "products",
    (
        _identifier_field("product_id"),
        _identifier_field("product_name"),
        _label("category", DEFAULT_CATEGORY, scored=is_present),
        _label("brand", DEFAULT_BRAND),
        Field(
            "price", PRICE_REPAIR, scored=PRICE_REPAIR.accepts, audit=_LIST_PRICE_AUDIT
        ),
    ),
)

TRANSACTIONS = Entity(
    "transactions",
    (
        _identifier_field("transaction_id"),
        _identifier_field("customer_id", refers_to=CUSTOMERS),
        _identifier_field("product_id", refers_to=PRODUCTS),
        Field(
            "quantity",
            QUANTITY_REPAIR,
            scored=QUANTITY_REPAIR.accepts,
            audit=_build_numeric_audit_rule(read_whole_number),
        ),
        Field("unit_price", PRICE_REPAIR, audit=_build_numeric_audit_rule(read_money)),
        _date_text_field("transaction_date"),
    ),
)

SUPPLIERS = Entity(
    "suppliers",
    (
        _identifier_field("supplier_id"),
        _identifier_field("supplier_name"),
        Field(
            "email",
            Text(DEFAULT_EMAIL, lower),
            scored=lambda email: email.contains("@"),
            audit=_EMAIL_AUDIT,
        ),
        _label("city", UNKNOWN),
    ),
)

ENTITIES = (CUSTOMERS, PRODUCTS, TRANSACTIONS, SUPPLIERS)
SALES_ENTITIES = (CUSTOMERS, PRODUCTS, TRANSACTIONS)


def is_contactable_email(email: Column) -> Column:
    """Check that a cleansed email is well formed and is not the default placeholder."""
    return is_email(email) & (email != DEFAULT_EMAIL)
