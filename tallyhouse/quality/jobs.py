"""Predefined data quality reports over the extract folder ``source`` and its control history tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entity import Entity
from tallyhouse.operators.audit import audit_foreign_key, audit_repairs
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import repartition_small_table
from tallyhouse.quality import history, profiling, views
from tallyhouse.retail import CUSTOMERS, ENTITIES, PRODUCTS, SUPPLIERS, TRANSACTIONS
from tallyhouse.sources.extracts import PRIOR, Extract, read_history

# Columns that store numbers or dates as strings.
FORMATTED_COLUMNS = {
    CUSTOMERS: ("age", "registration_date", "annual_income", "total_orders"),
    PRODUCTS: ("price",),
    TRANSACTIONS: ("quantity", "unit_price", "transaction_date"),
}


def audit_fields(
    spark: SparkSession, source: str, entity: Entity, *field_names: str
) -> DataFrame:
    """Return audit findings for the given fields (all by default) without persisting them."""
    staged_df = Extract.from_folder(spark, source).staged(entity)
    return audit_repairs(staged_df, entity, [entity[name] for name in field_names])


def audit_foreign_keys(
    spark: SparkSession, source: str, entity: Entity, *field_names: str
) -> DataFrame:
    """Return orphan record findings for the given foreign keys without persisting them."""
    parents = {name: entity[name].refers_to for name in field_names}
    extract = Extract.from_folder(spark, source).open([entity, *parents.values()])
    staged_df = extract.staged(entity)
    return union_all(
        audit_foreign_key(staged_df, extract.cleansed(parents[name]), entity, name)
        for name in parents
    )


def audit_customer_age(spark: SparkSession, source: str) -> DataFrame:
    """Report customer ages that are missing, malformed, out of range or different from the cleansed age."""
    return audit_fields(spark, source, CUSTOMERS, "age")


def audit_customer_gender(spark: SparkSession, source: str) -> DataFrame:
    """Report customer genders that do not match a standard value."""
    return audit_fields(spark, source, CUSTOMERS, "gender")


def audit_customer_city(spark: SparkSession, source: str) -> DataFrame:
    """Report cities that are empty or inconsistent across rows for the same customer."""
    return audit_fields(spark, source, CUSTOMERS, "city")


def audit_customer_state(spark: SparkSession, source: str) -> DataFrame:
    """Report states that are empty or inconsistent across rows for the same customer."""
    return audit_fields(spark, source, CUSTOMERS, "state")


def audit_customer_registration_date(spark: SparkSession, source: str) -> DataFrame:
    """Report registration dates that are blank, padded or inconsistent across rows for the same customer."""
    return audit_fields(spark, source, CUSTOMERS, "registration_date")


def audit_customer_details(spark: SparkSession, source: str) -> DataFrame:
    """Report customer genders, cities, states and registration dates that cleansing standardised or defaulted."""
    return audit_fields(
        spark, source, CUSTOMERS, "gender", "city", "state", "registration_date"
    )


def audit_product_price(spark: SparkSession, source: str) -> DataFrame:
    """Report list prices that are invalid or not formatted with exactly two decimal places."""
    return audit_fields(spark, source, PRODUCTS, "price")


def audit_product_category(spark: SparkSession, source: str) -> DataFrame:
    """Report categories that are empty or inconsistent across rows for the same product."""
    return audit_fields(spark, source, PRODUCTS, "category")


def audit_product_brand(spark: SparkSession, source: str) -> DataFrame:
    """Report brands that are empty or inconsistent across rows for the same product."""
    return audit_fields(spark, source, PRODUCTS, "brand")


def audit_products(spark: SparkSession, source: str) -> DataFrame:
    """Report product prices, categories and brands that cleansing replaced, reformatted or defaulted."""
    return audit_fields(spark, source, PRODUCTS)


def audit_transaction_quantity(spark: SparkSession, source: str) -> DataFrame:
    """Report quantities that are missing, malformed, zero or reformatted by cleansing."""
    return audit_fields(spark, source, TRANSACTIONS, "quantity")


def audit_transaction_unit_price(spark: SparkSession, source: str) -> DataFrame:
    """Report unit prices that are missing, malformed, zero or reformatted by cleansing."""
    return audit_fields(spark, source, TRANSACTIONS, "unit_price")


def audit_transaction_date(spark: SparkSession, source: str) -> DataFrame:
    """Report transaction dates that are blank, padded or inconsistent across rows for the same transaction."""
    return audit_fields(spark, source, TRANSACTIONS, "transaction_date")


def audit_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Report transaction quantities, unit prices and dates that cleansing replaced, reformatted or defaulted."""
    return audit_fields(spark, source, TRANSACTIONS)


def audit_orphan_customer(spark: SparkSession, source: str) -> DataFrame:
    """Report staged transactions with no matching cleansed customer."""
    return audit_foreign_keys(spark, source, TRANSACTIONS, "customer_id")


def audit_orphan_product(spark: SparkSession, source: str) -> DataFrame:
    """Report staged transactions with no matching cleansed product."""
    return audit_foreign_keys(spark, source, TRANSACTIONS, "product_id")


def audit_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Report staged transactions with no matching cleansed customer or product."""
    return audit_foreign_keys(spark, source, TRANSACTIONS, "customer_id", "product_id")


def audit_supplier_email(spark: SparkSession, source: str) -> DataFrame:
    """Report emails that are malformed or inconsistent across rows for the same supplier."""
    return audit_fields(spark, source, SUPPLIERS, "email")


def audit_supplier_city(spark: SparkSession, source: str) -> DataFrame:
    """Report cities that are empty or inconsistent across rows for the same supplier."""
    return audit_fields(spark, source, SUPPLIERS, "city")


def audit_suppliers(spark: SparkSession, source: str) -> DataFrame:
    """Report malformed or changed supplier emails, and supplier cities that cleansing defaulted."""
    return audit_fields(spark, source, SUPPLIERS)


def raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile missing values, padding, cardinality, length and mode for every source string column."""
    extract = Extract.from_folder(spark, source).open(ENTITIES)
    tables = {
        entity.name: extract.raw(entity).select(*entity.field_names)
        for entity in ENTITIES
    }
    return profiling.profile_columns(tables).drop("total_length")


def value_format_census(spark: SparkSession, source: str) -> DataFrame:
    """Profile the number and date formats found in the source data."""
    extract = Extract.from_folder(spark, source).open(FORMATTED_COLUMNS)
    return profiling.profile_formats(
        _select_formatted_columns(
            lambda entity: repartition_small_table(extract.raw(entity))
        )
    )


def format_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure number and date format drift between the prior extract and newly added rows."""
    prior = Extract.from_folder(spark, source, PRIOR).open(FORMATTED_COLUMNS)
    current = Extract.from_folder(spark, source).open(FORMATTED_COLUMNS)
    new_tables = _select_formatted_columns(
        lambda entity: current.raw(entity).join(prior.raw(entity), "id", "left_anti")
    )
    return profiling.compute_format_drift(
        _select_formatted_columns(prior.raw), new_tables
    )


def repeated_id_report(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate business IDs, which cause join fan-out in findings and sales."""
    extract = Extract.from_folder(spark, source).open(ENTITIES)
    return union_all(
        profiling.find_duplicate_ids(extract.raw(entity), entity) for entity in ENTITIES
    )


def repair_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count cleansing outcomes per column, including repairs that the audit does not report."""
    extract = Extract.from_folder(spark, source).open(ENTITIES)
    return union_all(
        profiling.count_repairs(extract.raw(entity), entity) for entity in ENTITIES
    )


def dq_issues_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Register and return the view of finding counts by run, table, issue type and severity."""
    return views.ISSUES_BY_TYPE.register(read_history(spark, source, "audit_history"))


def dq_trend(spark: SparkSession, source: str) -> DataFrame:
    """Register and return the view of each table's finding counts across runs."""
    return views.TREND.register(read_history(spark, source, "audit_history"))


def dq_latest_summary(spark: SparkSession, source: str) -> DataFrame:
    """Register and return the view of each table's latest quality summary."""
    return views.LATEST_SUMMARY.register(read_history(spark, source, "summary_history"))


def finding_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    """Count new, still open, reopened and resolved defects in each run."""
    return history.compute_defect_lifecycle(
        read_history(spark, source, "audit_history")
    )


def quality_change_by_run(spark: SparkSession, source: str) -> DataFrame:
    """Compare each run's clean record percentage with the previous run and flag sharp drops."""
    return history.compute_quality_changes(
        read_history(spark, source, "summary_history")
    )


def stage_run_times(spark: SparkSession, source: str) -> DataFrame:
    """Summarise outcomes, durations and overlapping executions per stage and month."""
    return history.compute_stage_statistics(
        read_history(spark, source, "control_log_history")
    )


def approx_flagged_records(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct records flagged in each run."""
    return history.estimate_flagged_records(
        read_history(spark, source, "audit_history")
    )


def finding_review_sample(spark: SparkSession, source: str, seed: int = 1) -> DataFrame:
    """Return a reproducible stratified sample of findings for manual review."""
    findings_df = read_history(spark, source, "audit_history").drop(
        "audit_timestamp", "process_name"
    )
    return history.sample_findings(findings_df, seed=seed)


def _select_formatted_columns(
    read_table: Callable[[Entity], DataFrame],
) -> dict[str, DataFrame]:
    return {
        entity.name: read_table(entity).select(*columns)
        for entity, columns in FORMATTED_COLUMNS.items()
    }
