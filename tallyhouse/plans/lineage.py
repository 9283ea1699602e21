"""Row-level lineage for published sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, zeroifnull

from tallyhouse.entity import Entity
from tallyhouse.functions.text import normalize_business_id
from tallyhouse.operators.audit import Layer
from tallyhouse.operators.ordering import assign_surrogate_keys
from tallyhouse.operators.skew import lookup, join_lookup_tables
from tallyhouse.operators.tallies import (
    finding_count,
    severity_from_rank,
    worst_severity_rank,
)
from tallyhouse.plans.star import with_date_and_amount
from tallyhouse.retail import CUSTOMERS, PRODUCTS, TRANSACTIONS
from tallyhouse.sources.folders import materialize

_ENTITIES_BY_ROLE = {
    "transaction": TRANSACTIONS,
    "customer": CUSTOMERS,
    "product": PRODUCTS,
}


def trace_sales(cleansed: Layer, finding_counts_df: DataFrame) -> DataFrame:
    """Return each fact's ``sale_key`` and ``amount``, its three source row IDs, and a summary of their findings.

    Dimension keys increase with the source IDs, so ordering by source ID reproduces the fact table's surrogate
    keys without assigning dimension keys. Rows with the same business ID share the same findings.
    """
    finding_stats_df = materialize(
        finding_counts_df.select(
            "table_name", "record_key", finding_count(), worst_severity_rank()
        )
    )

    def with_findings(
        role: str, entity: Entity, df: DataFrame, *extra_cols: str
    ) -> DataFrame:
        entity_stats_df = finding_stats_df.where(col("table_name") == entity.name).drop(
            "table_name"
        )
        joined_df = lookup(
            df.withColumn("record_key", normalize_business_id(entity.business_id)),
            entity_stats_df,
            "record_key",
        )
        aliased_cols = (
            f"id as {role}_row",
            f"finding_count as {role}_findings",
            f"worst_rank as {role}_rank",
        )
        return joined_df.selectExpr(*aliased_cols, *extra_cols)

    join_keys = {
        role: normalize_business_id(f"{role}_id") for role in ("customer", "product")
    }
    sales_df = with_date_and_amount(cleansed[TRANSACTIONS]).withColumns(join_keys)
    lookup_dfs = {
        role: materialize(
            with_findings(
                role,
                _ENTITIES_BY_ROLE[role],
                cleansed[_ENTITIES_BY_ROLE[role]],
                f"record_key as {role}",
            )
        )
        for role in join_keys
    }
    enriched_sales_df = with_findings(
        "transaction", TRANSACTIONS, sales_df, "id", "amount", *join_keys
    )
    facts_df = materialize(
        join_lookup_tables(
            enriched_sales_df, lookup_dfs, keys_from=sales_df, keys_repeat=True
        ).drop("id", *join_keys)
    )
    source_id_cols = [f"{role}_row" for role in _ENTITIES_BY_ROLE]
    return assign_surrogate_keys(facts_df, "sale_key", source_id_cols).select(
        "sale_key",
        "amount",
        *source_id_cols,
        *(
            zeroifnull(f"{role}_findings").alias(f"{role}_findings")
            for role in _ENTITIES_BY_ROLE
        ),
        severity_from_rank(
            greatest(*(f"{role}_rank" for role in _ENTITIES_BY_ROLE))
        ).alias("worst_severity"),
    )
