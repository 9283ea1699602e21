"""Repair rules for dirty string columns, and operators that apply them to any DataFrame.

Each rule defines both which values are valid and the fallback for invalid ones, so that reports can
always distinguish a defaulted value from a real value that happens to equal the default.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, trim, upper, when
from pyspark.sql.types import DataType, DateType, IntegerType, StringType

from tallyhouse.functions.dates import read_date
from tallyhouse.functions.numbers import (
    PRICE_TYPE,
    is_positive_digits,
    parse_positive_money,
    parse_positive_integer,
    read_whole_number,
)
from tallyhouse.functions.text import trim_to_null

# Canonical gender values with their accepted spellings, and the default for a blank email.
GENDER_SPELLINGS = {
    "MALE": ("M", "MALE"),
    "FEMALE": ("F", "FEMALE"),
    "OTHER": ("OTHER",),
}
DEFAULT_EMAIL = "unknown@company.com"


class RepairRule(ABC):
    """Base class for rules that cleanse a string column. A repaired value is never null."""

    data_type: ClassVar[DataType] = StringType()
    default: object

    @abstractmethod
    def read(self, text: Column) -> Column:
        """Return the normalized value, or null if it is invalid."""

    def stand_in(self, text: Column) -> Column:
        """Return the fallback for an invalid value."""
        return lit(str(self.default)).cast(self.data_type.simpleString())

    def accepts(self, text: Column) -> Column:
        """Return true if the value is valid and false if it needs the fallback."""
        return self.read(text).isNotNull()

    def apply(self, text: Column) -> Column:
        """Return the normalized value, or the fallback if it is invalid."""
        return coalesce(self.read(text), self.stand_in(text))


@dataclass(frozen=True)
class Text(RepairRule):
    """Accepts any non-blank string, trimming it and optionally normalizing its case."""

    default: str
    case: Callable[[Column], Column] | None = None

    def read(self, text: Column) -> Column:
        trimmed = trim_to_null(text)
        return self.case(trimmed) if self.case else trimmed


@dataclass(frozen=True)
class Choice(RepairRule):
    """Maps known spellings, listed in upper case, to a fixed set of canonical values."""

    spellings: Mapping[str, Sequence[str]]
    default: str

    def read(self, text: Column) -> Column:
        spelling = upper(trim(text))
        return coalesce(
            *(
                when(spelling.isin(*variants), value)
                for value, variants in self.spellings.items()
            )
        )


@dataclass(frozen=True)
class Age(RepairRule):
    """Accepts digit strings from 1 to ``oldest`` unchanged. Larger values fall back to ``too_high``."""

    oldest: int = 100
    default: str = "25"
    too_high: str = "65"

    def read(self, text: Column) -> Column:
        return when(read_whole_number(text).between(1, self.oldest), text)

    def stand_in(self, text: Column) -> Column:
        return when(is_positive_digits(text), self.too_high).otherwise(self.default)


@dataclass(frozen=True)
class Money(RepairRule):
    """Accepts a plain decimal that is at least 0.01 after half-up rounding and fits the price type."""

    data_type: ClassVar[DataType] = PRICE_TYPE
    default: Decimal = Decimal("10.00")

    def read(self, text: Column) -> Column:
        return parse_positive_money(text)


@dataclass(frozen=True)
class WholeNumber(RepairRule):
    """Accepts digit strings that fit a 32-bit integer. Zero is valid only if ``allow_zero`` is set."""

    data_type: ClassVar[DataType] = IntegerType()
    default: int = 1
    allow_zero: bool = False

    def read(self, text: Column) -> Column:
        return (
            read_whole_number(text) if self.allow_zero else parse_positive_integer(text)
        )


@dataclass(frozen=True)
class CalendarDate(RepairRule):
    """Accepts a date in any format supported by :func:`~tallyhouse.functions.dates.read_date`."""

    data_type: ClassVar[DataType] = DateType()
    default: date

    def read(self, text: Column) -> Column:
        return read_date(trim(text))


def repair_columns(df: DataFrame, rules: Mapping[str, RepairRule]) -> DataFrame:
    """Replace each named column with its repaired value."""
    return df.withColumns({name: rule.apply(col(name)) for name, rule in rules.items()})


def fill_blanks(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Trim the named columns and replace blanks with each column's default."""
    return repair_columns(
        df, {name: Text(default) for name, default in defaults.items()}
    )


def standardize_case(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Trim and fill columns like :func:`fill_blanks`, and convert the result to upper case."""
    return repair_columns(
        df, {name: Text(default.upper(), upper) for name, default in defaults.items()}
    )


def normalize_email(
    df: DataFrame, column: str, default: str = DEFAULT_EMAIL
) -> DataFrame:
    """Trim and lower-case email addresses, replacing blanks with ``default``. Malformed addresses are kept."""
    return repair_columns(df, {column: Text(default, lower)})


def repair_age(df: DataFrame, column: str, rule: Age = Age()) -> DataFrame:
    """Keep valid ages unchanged and replace the rest with the rule's fallback values."""
    return repair_columns(df, {column: rule})


def map_gender(
    df: DataFrame,
    column: str,
    spellings: Mapping[str, Sequence[str]] = GENDER_SPELLINGS,
    other: str = "OTHER",
) -> DataFrame:
    """Map known spellings to their canonical value, and everything else, including null, to ``other``."""
    return repair_columns(df, {column: Choice(spellings, other)})


def repair_money(
    df: DataFrame, column: str, default: Decimal = Money.default
) -> DataFrame:
    """Parse a string column as a positive ``decimal(10,2)``, using ``default`` for invalid values."""
    return repair_columns(df, {column: Money(default)})


def repair_quantity(
    df: DataFrame, column: str, default: int = WholeNumber.default
) -> DataFrame:
    """Parse a string column as a positive integer, using ``default`` for invalid values."""
    return repair_columns(df, {column: WholeNumber(default)})
