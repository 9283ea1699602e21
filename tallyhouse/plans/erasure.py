"""Customer data erasure. Sales are unlinked from erased customers but retained, so revenue is unchanged."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tallyhouse.functions.text import normalize_business_id
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.incremental import DELETED, IncrementalStarSchema
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.retail import CUSTOMERS, TRANSACTIONS, UNKNOWN, UNKNOWN_KEY
from tallyhouse.session import map_concurrently
from tallyhouse.sources.folders import materialize, scratch_scope
from tallyhouse.sources.literals import create_dataframe
from tallyhouse.sources.schemas import DIM_CUSTOMER
from tallyhouse.sources.tables import DerivedPartitionTable, Table


@dataclass(frozen=True)
class _ErasureRule:
    """Deletes rows of ``table`` whose ``link`` key is in ``erased``, or updates them with ``instead`` if given."""

    table: Table | DerivedPartitionTable
    link: Column
    erased: DataFrame
    instead: Mapping[str, object] | None = None

    def apply(self) -> tuple[str, int, int]:
        """Rewrite the affected table or partitions. Return the table name and the deleted and updated row counts."""
        table = self.table
        if not table.exists():
            return table.name, 0, 0
        affected = self._marked(table.read()).where("_erased")
        if isinstance(table, Table):
            if count := affected.count():
                table.replace(self._cleared(table.read()))
        else:
            counts_by_partition = dict(affected.groupBy(table.part).count().collect())
            if count := sum(counts_by_partition.values()):
                table.replace_parts(
                    self._cleared(table.read(counts_by_partition)), counts_by_partition
                )
        return (table.name, 0, count) if self.instead else (table.name, count, 0)

    def _marked(self, df: DataFrame) -> DataFrame:
        erased_keys = self.erased.toDF("_link").withColumn("_erased", lit(True))
        return lookup(
            df.withColumn("_link", self.link),
            erased_keys,
            "_link",
            spread_by=df.columns[:2],
        )

    def _cleared(self, df: DataFrame) -> DataFrame:
        if not self.instead:
            return self._marked(df).where("_erased is null")
        updates = {
            name: when(col("_erased"), value).otherwise(col(name))
            for name, value in self.instead.items()
        }
        return self._marked(df).withColumns(updates)


def find_deleted_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the normalized ``customer_id`` values present in ``before`` but missing from ``after``."""
    old_ids, new_ids = (
        df.select(normalize_business_id("customer_id").alias("customer_id"))
        for df in (before, after)
    )
    return old_ids.distinct().join(new_ids.distinct(), "customer_id", "left_anti")


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Erase each ``customer_id`` in ``customers`` from staging, ODS, star schema, marts and all runs' findings.

    Blank IDs and their placeholder identify no customer and are skipped. The versioned dimension and the
    incremental star schema tables are also purged. Surrogate keys are not renumbered. Dimensions are erased last
    because they are needed to locate the facts, so a failed erasure can safely be retried.

    Returns ``deleted_rows`` and ``changed_rows`` per ``table_name``, for full-load tables that can hold customer data.
    """
    dwh = warehouse
    spark = warehouse.spark
    incremental = IncrementalStarSchema(warehouse)
    customer_id = normalize_business_id("customer_id")
    key = col("customer_key")
    subject_id = expr(
        "if(table_name = 'customers', record_id, if(field_name = 'customer_id', original_value, null))"
    )
    unknown_id = {"customer_id": UNKNOWN}
    null_key = {"customer_key": None}
    tombstone = dict.fromkeys(DIM_CUSTOMER.names[1:]) | {"last_change": DELETED}

    with scratch_scope(spark):
        incremental.customers.settle()
        incremental.facts.settle()
        ids = materialize(
            customers.where(~customer_id.isin("", UNKNOWN_KEY))
            .select(customer_id.alias("erased"))
            .distinct()
        )

        def find_surrogate_keys(dimension: Table | DerivedPartitionTable) -> DataFrame:
            members = dimension.read().withColumn("erased", customer_id)
            return materialize(
                lookup(members, ids, "erased", "left_semi", ["customer_key"]).select(
                    key
                )
            )

        dimensions = (dwh.dim_customer, dwh.marketing_mart, incremental.customers.table)
        star_keys, mart_keys, incremental_keys = map_concurrently(
            spark, dimensions, find_surrogate_keys
        )
        reference_rules = [
            _ErasureRule(dwh.staging[TRANSACTIONS], customer_id, ids, unknown_id),
            _ErasureRule(dwh.ods[TRANSACTIONS], customer_id, ids, unknown_id),
            _ErasureRule(dwh.fact_sales, key, star_keys, null_key),
            _ErasureRule(dwh.finance_mart, key, mart_keys, null_key),
            _ErasureRule(
                incremental.facts.table,
                key,
                incremental_keys,
                null_key | {"last_change": DELETED, "changed_by": None},
            ),
            _ErasureRule(dwh.findings, normalize_business_id(subject_id), ids),
        ]
        customer_tables = (
            dwh.staging[CUSTOMERS],
            dwh.ods[CUSTOMERS],
            *dimensions[:2],
            dwh.customer_history,
        )
        customer_rules = [
            _ErasureRule(table, customer_id, ids) for table in customer_tables
        ]
        customer_rules.append(
            _ErasureRule(incremental.customers.table, customer_id, ids, tombstone)
        )
        counts = [
            count
            for rules in (reference_rules, customer_rules)
            for count in map_concurrently(spark, rules, _ErasureRule.apply)
        ]
    dwh.refresh_catalog()
    report_rows = [
        count
        for rule, count in zip(reference_rules + customer_rules, counts)
        if rule.table in dwh.tables
    ]
    return create_dataframe(
        spark, report_rows, "table_name string, deleted_rows long, changed_rows long"
    )
