"""Numeric parsing and monetary aggregations.

Every string cast is guarded by a regex, because a plain cast also accepts padding, signs and non-ASCII digits.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_extract,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import DecimalType

from tallyhouse.functions.text import is_full_match

# Formats that cleansing accepts for integers and monetary amounts.
DIGITS_PATTERN = "[0-9]+"
MONEY_PATTERN = r"[0-9]++\.?+[0-9]*+"

# Positive integers, and amounts that round to zero cents.
POSITIVE_DIGITS_PATTERN = "0*+[1-9][0-9]*+"
ZERO_MONEY_PATTERN = r"0++\.?+(?:0*+|00[0-4][0-9]*+)"

# Any decimal number, with optional sign, exponent and surrounding whitespace.
DECIMAL_PATTERN = r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*"

PRICE_TYPE = DecimalType(10, 2)
AMOUNT_TYPE = DecimalType(14, 2)
MONEY_TOTAL_TYPE = DecimalType(24, 2)


def is_digits(text: Column) -> Column:
    """Check whether the untrimmed string consists only of ASCII digits."""
    return is_full_match(text, DIGITS_PATTERN)


def is_positive_digits(text: Column) -> Column:
    """Check whether the untrimmed string is a digits-only positive integer of any length."""
    return is_full_match(text, POSITIVE_DIGITS_PATTERN)


def read_whole_number(text: Column) -> Column:
    """Parse a string of digits as a 32-bit integer; return null on malformed input or overflow."""
    return when(is_digits(text), text.try_cast("int"))


def parse_positive_integer(text: Column) -> Column:
    """Parse like :func:`read_whole_number`, but also return null for zero."""
    return when(is_positive_digits(text), text.try_cast("int"))


def read_money(text: Column) -> Column:
    """Parse digits with an optional fraction as a price, rounding half up; return null if malformed or out of range."""
    return when(is_full_match(text, MONEY_PATTERN), text.try_cast(PRICE_TYPE))


def parse_positive_money(text: Column) -> Column:
    """Parse like :func:`read_money`, but also return null for amounts that round to zero.

    Zero is excluded in the regex, because checking the result would make Spark evaluate the match and cast twice.
    """
    return when(
        is_full_match(text, rf"(?!{ZERO_MONEY_PATTERN}\z){MONEY_PATTERN}"),
        text.try_cast(PRICE_TYPE),
    )


def parse_decimal(text: Column, target_type: DecimalType) -> Column:
    """Parse any decimal number as ``target_type``, rounding half up; return null if malformed or out of range."""
    number = regexp_extract(text, rf"\A{DECIMAL_PATTERN}\z", 1)
    # Short-circuit extreme exponents using a double; rescaling 1e-99999999 as a decimal takes minutes.
    magnitude = F.abs(number.try_cast("double"))
    underflows = magnitude < 10.0 ** -(target_type.scale + 1)
    may_fit = magnitude <= 10.0 ** (target_type.precision - target_type.scale)
    return when(underflows, lit(0).cast(target_type)).when(
        may_fit, number.try_cast(target_type)
    )


def lookup_integer(key: Column, mapping: Mapping[int, int], default: int) -> Column:
    """Look up an integer key in a small mapping, embedded in the query plan as a map literal."""
    entries = ", ".join(
        f"{int(map_key)}L, {int(value)}L" for map_key, value in mapping.items()
    )
    lookup_map = expr(f"map({entries})").cast("map<long, long>")
    return coalesce(try_element_at(lookup_map, key.cast("long")), lit(default))


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def total(count: Column | str) -> Column:
    """Sum the non-null counts in a group, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, rounded half up to two decimals, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("decimal(20,0)") * 100, denominator).cast(
        "decimal(5,2)"
    )
