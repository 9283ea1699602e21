"""Entity resolution jobs that read the extract folder ``source``. IDs are returned in lower case."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.matching import identities
from tallyhouse.retail import AGE_REPAIR, CUSTOMERS, SUPPLIERS
from tallyhouse.sources.extracts import Extract


def similar_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return pairs of customer IDs that are probable duplicates."""
    return identities.similar_customers(_load_cleansed_customers(spark, source))


def customer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Resolve customer IDs into identity groups by transitively linking probable duplicates."""
    return identities.resolve_customer_groups(_load_cleansed_customers(spark, source))


def customer_golden_records(spark: SparkSession, source: str) -> DataFrame:
    """Build one golden record per identity group from the latest valid value of each attribute."""
    staged = Extract.from_folder(spark, source).staged(CUSTOMERS)
    return identities.build_golden_customers(
        staged, customer_identity_groups(spark, source)
    )


def supplier_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Resolve supplier IDs into identity groups by transitively linking shared email addresses."""
    return identities.resolve_supplier_groups(
        Extract.from_folder(spark, source).cleansed(SUPPLIERS)
    )


def _load_cleansed_customers(spark: SparkSession, source: str) -> DataFrame:
    return Extract.from_folder(spark, source).cleansed(
        CUSTOMERS, AGE_REPAIR.accepts(col("age")).alias("age_kept")
    )
