"""Built-in jobs that preview each warehouse layer for the extract directory ``source``. Nothing is persisted.

The rule and scoring jobs run a single cleansing step in isolation, so that a rule change can be
tested on real data before it is used in a load.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse import retail
from tallyhouse.entity import Entity
from tallyhouse.functions.text import is_blank
from tallyhouse.operators import repairs
from tallyhouse.operators.cleansing import ods_defaults, score
from tallyhouse.operators.conform import conform
from tallyhouse.operators.ordering import assign_surrogate_keys
from tallyhouse.retail import CUSTOMERS, PRODUCTS, SUPPLIERS, TRANSACTIONS, UNKNOWN
from tallyhouse.run import DEFAULT_RUN, Run
from tallyhouse.sources.extracts import Extract

# Customer columns that the load leaves as unvalidated strings, mapped to their cast rule and flag column.
CUSTOMER_CAST_RULES = {
    "annual_income": (
        repairs.Money(Decimal(retail.DEFAULT_INCOME)),
        "income_defaulted",
    ),
    "total_orders": (
        repairs.WholeNumber(int(retail.DEFAULT_ORDERS), allow_zero=True),
        "orders_defaulted",
    ),
    "registration_date": (
        repairs.CalendarDate(date.fromisoformat(retail.DEFAULT_DATE)),
        "date_defaulted",
    ),
}


def raw_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw transactions, validated against their declared schema."""
    return Extract.from_folder(spark, source).raw(TRANSACTIONS)


def stage_customers(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Stage customers that have a business ID: trim the ID and names, and add the load timestamp and source."""
    return Extract.from_folder(spark, source).staged(CUSTOMERS, run)


def stage_products(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Stage products that have a business ID: trim the ID and name, and add the load timestamp and source."""
    return Extract.from_folder(spark, source).staged(PRODUCTS, run)


def stage_transactions(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Stage transactions that have a business ID: trim all IDs, and add the load timestamp and source."""
    return Extract.from_folder(spark, source).staged(TRANSACTIONS, run)


def stage_suppliers(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Stage suppliers that have a business ID: trim the ID and name, and add the load timestamp and source."""
    return Extract.from_folder(spark, source).staged(SUPPLIERS, run)


def build_ods_customers(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Cleanse and score customers: fill blanks, repair age, standardize gender and uppercase locations."""
    return Extract.from_folder(spark, source).cleansed(CUSTOMERS, run=run)


def ods_products(spark: SparkSession, source: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Cleanse and score products: fill blanks, uppercase labels and coerce the price to a positive decimal."""
    return Extract.from_folder(spark, source).cleansed(PRODUCTS, run=run)


def ods_transactions(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Cleanse and score transactions: fill blanks, and cast the quantity and unit price."""
    return Extract.from_folder(spark, source).cleansed(TRANSACTIONS, run=run)


def ods_suppliers(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Cleanse and score suppliers: fill blanks, lowercase the email and uppercase the city."""
    return Extract.from_folder(spark, source).cleansed(SUPPLIERS, run=run)


def typed_customers(spark: SparkSession, source: str) -> DataFrame:
    """Cast customer income, order count and registration date, flagging values that fall back to a default."""
    typed_cols = [
        rule.apply(col(name)).alias(name)
        for name, (rule, _) in CUSTOMER_CAST_RULES.items()
    ]
    flag_cols = [
        (~rule.accepts(col(name))).alias(flag)
        for name, (rule, flag) in CUSTOMER_CAST_RULES.items()
    ]
    customers_df = (
        Extract.from_folder(spark, source)
        .staged(CUSTOMERS)
        .where(~is_blank("customer_id"))
    )
    return customers_df.select("id", "customer_id", *typed_cols, *flag_cols)


def conform_products(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Conform raw products to the ODS schema: cast types and add missing columns, without applying repair rules."""
    return conform(
        Extract.from_folder(spark, source).raw(PRODUCTS),
        PRODUCTS.ods_schema,
        ods_defaults(run),
    )


def add_transaction_row_keys(spark: SparkSession, source: str) -> DataFrame:
    """Add a sequential ``row_key`` (1 to N) to the cleansed transactions, for consumers that need gapless IDs."""
    return assign_surrogate_keys(ods_transactions(spark, source), "row_key")


def fill_customer_blanks(spark: SparkSession, source: str) -> DataFrame:
    """Trim the raw customers' free-text columns and fill blanks with defaults."""
    columns = (
        "customer_id",
        "first_name",
        "last_name",
        "registration_date",
        "annual_income",
        "total_orders",
    )
    customers_df = (
        Extract.from_folder(spark, source).raw(CUSTOMERS).select("id", *columns)
    )
    return repairs.fill_blanks(
        customers_df, {name: CUSTOMERS[name].repair.default for name in columns}
    )


def standardize_locations(spark: SparkSession, source: str) -> DataFrame:
    """Trim and uppercase the raw customers' cities and states, filling blanks with a default."""
    locations_df = (
        Extract.from_folder(spark, source).raw(CUSTOMERS).select("id", "city", "state")
    )
    return repairs.standardize_case(locations_df, {"city": UNKNOWN, "state": UNKNOWN})


def normalize_emails(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw supplier email alongside its trimmed and lowercased value, or the default."""
    return repairs.normalize_email(
        _select_with_raw_value(spark, source, SUPPLIERS, "email"), "email"
    )


def repair_ages(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw customer age alongside its repaired value."""
    return repairs.repair_age(
        _select_with_raw_value(spark, source, CUSTOMERS, "age"), "age"
    )


def standardize_genders(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw customer gender alongside its standardized value."""
    return repairs.map_gender(
        _select_with_raw_value(spark, source, CUSTOMERS, "gender"), "gender"
    )


def repair_unit_prices(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw unit price alongside its repaired value, a positive decimal."""
    return repairs.repair_money(
        _select_with_raw_value(spark, source, TRANSACTIONS, "unit_price"), "unit_price"
    )


def repair_quantities(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw quantity alongside its repaired value, a positive integer."""
    return repairs.repair_quantity(
        _select_with_raw_value(spark, source, TRANSACTIONS, "quantity"), "quantity"
    )


def score_customers(spark: SparkSession, source: str) -> DataFrame:
    """Compute a data quality score out of 10 for staged customers, based on ID, names, age and gender."""
    return score(stage_customers(spark, source), CUSTOMERS)


def score_products(spark: SparkSession, source: str) -> DataFrame:
    """Compute a data quality score out of 8 for staged products, based on ID, name, category and price."""
    return score(stage_products(spark, source), PRODUCTS)


def score_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Compute a data quality score out of 8 for staged transactions, based on their three IDs and quantity."""
    return score(stage_transactions(spark, source), TRANSACTIONS)


def score_suppliers(spark: SparkSession, source: str) -> DataFrame:
    """Compute a data quality score out of 6 for staged suppliers, based on ID, name and email."""
    return score(stage_suppliers(spark, source), SUPPLIERS)


def _select_with_raw_value(
    spark: SparkSession, source: str, entity: Entity, name: str
) -> DataFrame:
    return (
        Extract.from_folder(spark, source)
        .raw(entity)
        .select("id", col(name).alias(f"raw_{name}"), name)
    )
