"""Quarantine tables for rows that the load rejects or that fail the quality gate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, zeroifnull

from tallyhouse.entity import SERIOUS_SEVERITIES, Entity
from tallyhouse.functions.text import is_blank, is_missing, normalize_business_id
from tallyhouse.operators.skew import lookup
from tallyhouse.operators.tallies import (
    finding_count,
    severity_from_rank,
    worst_severity_rank,
)
from tallyhouse.plans.load import SOURCE_TO_STAGING, STAGING_TO_ODS
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.schemas import LONG, TEXT, build_schema
from tallyhouse.sources.tables import Table, overwrite_tables

# Destinations that the quality gate routes rows to.
PUBLISHED = "PUBLISHED"
QUARANTINE = "QUARANTINE"


def find_rejects(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the raw rows dropped before the ODS, with the rejection ``reason`` and the ``dropped_in`` stage."""
    business_id = col(entity.business_id)
    reason = (
        when(business_id.isNull(), "NULL_ID")
        .when(business_id == "", "EMPTY_ID")
        .otherwise("SPACES_ID")
    )
    stage = when(is_missing(business_id), SOURCE_TO_STAGING).otherwise(STAGING_TO_ODS)
    return raw_df.where(is_blank(business_id)).withColumns(
        {"reason": reason, "dropped_in": stage}
    )


def quarantine_rejects(
    warehouse: Warehouse, raw_df: DataFrame, entity: Entity
) -> Table:
    """Write an entity's rejected rows with all their raw values, so they can be corrected and resubmitted."""
    schema = build_schema(entity.raw_schema, reason=TEXT, dropped_in=TEXT)
    table = Table(
        warehouse.spark,
        warehouse.layer("quarantine"),
        f"rejected_{entity.name}",
        schema,
    )
    table.replace(find_rejects(raw_df, entity))
    return table


def classify_rows_by_severity(
    cleansed_df: DataFrame, tallies: DataFrame, entity: Entity
) -> DataFrame:
    """Add ``finding_count``, ``worst_severity`` and ``destination`` to cleansed rows.

    Findings are keyed by business ID rather than by row, so rows with the same ID get the same destination.
    """
    worst_severity = severity_from_rank(worst_severity_rank()).alias("worst_severity")
    severity_df = tallies.where(col("table_name") == entity.name).select(
        "record_key", finding_count(), worst_severity
    )
    joined_df = lookup(
        cleansed_df.withColumn("record_key", normalize_business_id(entity.business_id)),
        materialize(severity_df),
        "record_key",
    )
    destination = when(
        col("worst_severity").isin(*SERIOUS_SEVERITIES), QUARANTINE
    ).otherwise(PUBLISHED)
    return joined_df.drop("record_key").withColumns(
        {"finding_count": zeroifnull("finding_count"), "destination": destination}
    )


def publish_or_quarantine_rows(
    warehouse: Warehouse, cleansed_df: DataFrame, tallies: DataFrame, entity: Entity
) -> dict[str, Table]:
    """Write cleansed rows with a serious finding to the quarantine table and the rest to the published table."""
    schema = build_schema(entity.ods_schema, finding_count=LONG, worst_severity=TEXT)
    published_table, quarantine_table = (
        Table(
            warehouse.spark, warehouse.layer("gate"), f"{prefix}_{entity.name}", schema
        )
        for prefix in ("published", "held")
    )
    table_name = when(col("destination") == PUBLISHED, published_table.name).otherwise(
        quarantine_table.name
    )
    overwrite_tables(
        [published_table, quarantine_table],
        classify_rows_by_severity(cleansed_df, tallies, entity),
        table_name,
    )
    return {PUBLISHED: published_table, QUARANTINE: quarantine_table}
