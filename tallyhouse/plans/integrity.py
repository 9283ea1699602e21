"""Integrity checks for the invariants that a warehouse must satisfy after every completed load.

Parquet has no key constraints or transactions. These checks compensate by detecting partial loads,
concurrent loads, and files that were lost or added manually.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnotnull, lit

from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import checksum, is_present
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.retail import CUSTOMERS, PRODUCTS, TRANSACTIONS
from tallyhouse.sources.literals import create_dataframe
from tallyhouse.sources.tables import StoredTable

# Check names.
MATCHES_SOURCE = "matches_source"
KEYS_ARE_GAPLESS = "keys_are_gapless"
HOLDS_FACT_KEYS = "holds_fact_keys"


def check_integrity(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return the number of ``violations`` per ``table_name`` and ``check_name``, all 0 after a successful load.

    ``run_id`` identifies the latest run, whose summary is reconciled with its findings.
    """
    checks = list(_generate_checks(warehouse, run_id))
    check_keys = [(table.name, name) for table, name, _ in checks]
    violation_dfs = (
        df.withColumns({"table_name": lit(t.name), "check_name": lit(name)})
        for t, name, df in checks
    )
    results_df = union_all(
        [
            create_dataframe(
                warehouse.spark, check_keys, "table_name string, check_name string"
            ),
            *violation_dfs,
        ]
    )
    return results_df.groupBy("table_name", "check_name").agg(
        total("violations").alias("violations")
    )


def _generate_checks(
    warehouse: Warehouse, run_id: str
) -> Iterator[tuple[StoredTable, str, DataFrame]]:
    staged = warehouse.staged_layer()
    cleansed = warehouse.cleansed_layer()
    facts_df = warehouse.fact_sales.read()
    for entity, table in warehouse.ods.items():
        valid_df = staged[entity].where(is_present(col(entity.business_id)))
        yield table, MATCHES_SOURCE, _find_row_mismatches(
            valid_df.select("id"), cleansed[entity].select("id")
        )

    for entity, table in (
        (CUSTOMERS, warehouse.dim_customer),
        (PRODUCTS, warehouse.dim_product),
    ):
        dim_df = table.read()
        key_col = table.schema.names[0]
        business_id = entity.business_id
        yield table, MATCHES_SOURCE, _find_row_mismatches(
            cleansed[entity].select(business_id), dim_df.select(business_id)
        )
        yield table, KEYS_ARE_GAPLESS, _find_key_violations(dim_df, key_col)
        foreign_key_counts_df = (
            facts_df.where(isnotnull(key_col))
            .groupBy(key_col)
            .agg(count("*").alias("violations"))
        )
        yield table, HOLDS_FACT_KEYS, foreign_key_counts_df.join(
            dim_df, key_col, "left_anti"
        ).select("violations")

    # Duplicate master IDs fan a sale out into several facts, so compare only the distinct transaction IDs.
    ods_ids_df, fact_ids_df = (
        df.select("transaction_id").distinct()
        for df in (cleansed[TRANSACTIONS], facts_df)
    )
    yield warehouse.fact_sales, MATCHES_SOURCE, _find_row_mismatches(
        ods_ids_df, fact_ids_df
    )
    yield warehouse.fact_sales, KEYS_ARE_GAPLESS, _find_key_violations(
        facts_df, "sale_key"
    )

    for mart, source in zip(warehouse.marts, warehouse.mart_sources):
        yield mart, MATCHES_SOURCE, _find_row_mismatches(source.read(), mart.read())

    finding_counts_df = (
        warehouse.findings.read_run(run_id)
        .groupBy(concat(lit("staging_"), "table_name").alias("name"))
        .count()
    )
    summary_df = (
        warehouse.summary.read_run(run_id)
        .where("issues_found > 0")
        .select("table_name", "issues_found")
    )
    yield warehouse.summary, MATCHES_SOURCE, _find_row_mismatches(
        finding_counts_df, summary_df
    )


def _find_row_mismatches(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Count one violation per missing or extra row, including duplicates. Only checksums are shuffled."""
    signed_df = union_all(
        df.select(checksum(*df.columns).alias("row"), lit(sign).alias("sign"))
        for df, sign in ((expected_df, 1), (actual_df, -1))
    )
    return (
        signed_df.groupBy("row")
        .agg(F.abs(F.sum("sign")).alias("violations"))
        .select("violations")
    )


def _find_key_violations(df: DataFrame, key_col: str) -> DataFrame:
    """Count one violation per row with a duplicate, null or non-positive key, and per key missing from the sequence."""
    key_counts_df = df.groupBy(col(key_col).alias("number")).count()
    return key_counts_df.selectExpr(
        "sum(count) + greatest(max(number), 0) - 2 * count_if(number > 0) as violations"
    )
