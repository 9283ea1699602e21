"""Predefined ETL jobs. Each reads the extract folder ``source`` and reports on the data it wrote.

If no ``warehouse`` folder is given, a job uses an empty temporary one that lasts until the application exits.
A single-stage job writes that stage's tables. It reads the upstream layer from the warehouse if it exists,
and otherwise computes that layer from the source on the fly.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import is_missing
from tallyhouse.operators.audit import Layer, audit
from tallyhouse.operators.cleansing import cleanse
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import join_lookup_tables
from tallyhouse.operators.tallies import tally_findings, tally_load
from tallyhouse.plans import (
    corrections,
    erasure,
    incremental,
    lineage,
    quarantine,
    star,
)
from tallyhouse.plans.integrity import check_integrity
from tallyhouse.plans.load import (
    DWH_TO_DM,
    ODS_TO_DWH,
    POPULATE_DQ_AUDIT,
    SUMMARIZE,
    Load,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.retail import (
    CUSTOMERS,
    ENTITIES,
    PRODUCTS,
    SALES_ENTITIES,
    SUPPLIERS,
    TRANSACTIONS,
)
from tallyhouse.run import DEFAULT_NEXT_RUN, DEFAULT_PRIOR_RUN, DEFAULT_RUN, Run
from tallyhouse.session import map_concurrently
from tallyhouse.sources.extracts import PRIOR, Extract, read_history
from tallyhouse.sources.tables import Table


def warehouse_full_run(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run a full load and return the size of each stored table."""
    wh = Warehouse.open(spark, warehouse)
    Load(wh, run).run_all(Extract.from_folder(spark, source))
    return wh.describe()


def warehouse_audit_first_runs(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the prior extract and then the current one, auditing before cleansing, and return both summaries.

    The first audit runs against an empty ODS, so it reports only orphan records.
    """
    wh = Warehouse.open(spark, warehouse)
    Load(wh, DEFAULT_PRIOR_RUN).run_all(
        Extract.from_folder(spark, source, PRIOR), audit_order="before"
    )
    Load(wh, DEFAULT_RUN).run_all(
        Extract.from_folder(spark, source), audit_order="before"
    )
    return wh.summary.read().drop("id")


def warehouse_incremental_run(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Load the current extract incrementally, preserving surrogate keys, and return each fact with its change type.

    An empty warehouse is first initialized with a full load of the prior extract.
    """
    wh = _ensure_warehouse_loaded(
        spark, warehouse, Extract.from_folder(spark, source, PRIOR), DEFAULT_PRIOR_RUN
    )
    star_schema = incremental.IncrementalStarSchema(wh)
    star_schema.load(Extract.from_folder(spark, source), run)
    return star_schema.facts.changes(run)


def ods_correction_run(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run: Run = DEFAULT_NEXT_RUN,
) -> DataFrame:
    """Replace defaulted unit prices in the ODS with list prices, re-audit, republish, and trace each correction.

    An empty warehouse is first initialized with a full load of the current extract.
    """
    wh = _ensure_warehouse_loaded(
        spark, warehouse, Extract.from_folder(spark, source), DEFAULT_RUN
    )
    corrected = corrections.correct_unit_prices(wh)
    for stage_name in (POPULATE_DQ_AUDIT, SUMMARIZE, ODS_TO_DWH, DWH_TO_DM):
        Load(wh, run).run_stage(stage_name)
    return corrections.trace_corrections(wh, corrected, run.run_id)


def customer_erasure(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Erase the customers deleted from the source since the prior extract, and report the impact on each table.

    An empty warehouse is first initialized with a full load of the prior extract and the imported audit history.
    """
    prior = Extract.from_folder(spark, source, PRIOR)
    current = Extract.from_folder(spark, source)
    wh = Warehouse.open(spark, warehouse)
    if not wh.fact_sales.exists():
        Load(wh, DEFAULT_PRIOR_RUN).run_all(prior)
        wh.findings.import_runs(read_history(spark, source, "audit_history"))
    counts_df = erasure.erase_customers(
        wh, erasure.find_deleted_customers(prior.raw(CUSTOMERS), current.raw(CUSTOMERS))
    )
    table_names = {row.table_name for row in counts_df.collect()}
    return counts_df.join(
        wh.describe(table for table in wh.tables if table.name in table_names),
        "table_name",
    )


def warehouse_integrity(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run a full load, then the key and reconciliation checks, and return the violation count per check."""
    wh = Warehouse.open(spark, warehouse)
    Load(wh, run).run_all(Extract.from_folder(spark, source))
    return check_integrity(wh, run.run_id)


def source_to_staging(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write the staging tables and return row counts that reconcile each table with its source."""
    extract = Extract.from_folder(spark, source)
    wh = Warehouse.open(spark, warehouse)
    Load(wh, run).stage(extract)
    source_count_dfs = [
        extract.raw(entity).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("raw_rows"),
            count_if(is_missing(col(entity.business_id))).alias("dropped_rows"),
        )
        for entity, table in wh.staging.items()
    ]
    staged_ids_df = union_all(
        table.read().selectExpr(
            f"'{table.name}' as table_name",
            f"lower({entity.business_id}) as business_id",
        )
        for entity, table in wh.staging.items()
    )
    id_counts_df = staged_ids_df.groupBy("table_name", "business_id").count()
    staged_counts_df = id_counts_df.selectExpr(
        "table_name",
        "count as staged_rows",
        "if(business_id = '', count, 0) as empty_id_rows",
        "if(business_id = '', 0, 1) as distinct_ids",
    )
    metrics_df = union_all([*source_count_dfs, staged_counts_df])
    return metrics_df.groupBy("table_name").agg(
        *(total(name).alias(name) for name in metrics_df.columns[1:])
    )


def staging_to_ods(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write the cleansed tables and return row counts by table and data quality score."""
    extract = Extract.from_folder(spark, source)
    wh = Warehouse.open(spark, warehouse)
    Load(wh, run).cleanse(
        None
        if _all_tables_exist(wh.staging.values())
        else extract.staged_layer(wh.entities, run)
    )
    scores_df = union_all(
        table.read().selectExpr(
            f"'{table.name}' as table_name",
            "int(data_quality_score) as data_quality_score",
        )
        for table in wh.ods.values()
    )
    return scores_df.groupBy("table_name", "data_quality_score").agg(
        count("*").alias("row_count")
    )


def audit_all(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Audit the staged rows against the cleansed tables and return the stored findings."""
    wh = Warehouse.open(spark, warehouse)
    Load(wh, run).audit(*_get_audit_layers(wh, Extract.from_folder(spark, source), run))
    return wh.findings.read_run(run.run_id).drop("id")


def audit_before_cleanse(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Audit the current extract against the prior extract's ODS, then overwrite the ODS and return the findings."""
    prior = Extract.from_folder(spark, source, PRIOR)
    current = Extract.from_folder(spark, source)
    wh = Warehouse.open(spark, warehouse)
    Load(wh, DEFAULT_PRIOR_RUN).cleanse(
        prior.staged_layer(wh.entities, DEFAULT_PRIOR_RUN)
    )
    load = Load(wh, DEFAULT_RUN)
    staged = current.staged_layer(wh.entities)
    load.audit(staged)
    load.cleanse(staged)
    return wh.findings.read_run(DEFAULT_RUN.run_id).drop("id")


def dq_summary(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write and return the summary of the run's findings. If none are stored, count them without writing them."""
    wh = Warehouse.open(spark, warehouse)
    staged, cleansed, is_same_load = _get_audit_layers(
        wh, Extract.from_folder(spark, source), run
    )
    if wh.findings.has_run(run.run_id):
        finding_counts_df = None
    else:
        finding_counts_df = (
            tally_load(staged, cleansed)
            if is_same_load
            else tally_findings(audit(staged, cleansed))
        )
    Load(wh, run).summarize(staged, finding_counts_df)
    return wh.summary.read_run(run.run_id).drop("id")


def dim_customer(spark: SparkSession, source: str) -> DataFrame:
    """Build the customer dimension."""
    return star.customer_dimension(
        Extract.from_folder(spark, source).cleansed(CUSTOMERS)
    )


def dim_product(spark: SparkSession, source: str) -> DataFrame:
    """Build the product dimension."""
    return star.product_dimension(Extract.from_folder(spark, source).cleansed(PRODUCTS))


def fact_sales(spark: SparkSession, source: str) -> DataFrame:
    """Build the sales fact table."""
    extract = Extract.from_folder(spark, source).open(SALES_ENTITIES)
    return star.sales_facts(
        extract.cleansed(TRANSACTIONS), *star.build_dimensions(extract)
    )


def sale_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Return each sales fact with its source rows and their audit findings."""
    extract = Extract.from_folder(spark, source)
    cleansed = extract.cleansed_layer(SALES_ENTITIES)
    return lineage.trace_sales(
        cleansed, tally_load(extract.staged_layer(SALES_ENTITIES), cleansed)
    )


def fact_sales_deduplicated(spark: SparkSession, source: str) -> DataFrame:
    """Build the sales fact table, deduplicated to one row per transaction."""
    extract = Extract.from_folder(spark, source).open(SALES_ENTITIES)
    return star.build_deduplicated_facts(
        extract.cleansed(TRANSACTIONS, "created_timestamp"),
        *star.build_dimensions(extract),
    )


def dim_customer_history(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 customer dimension: one row per version, with its validity period."""
    versions_df = star.build_customer_scd2(
        Extract.from_folder(spark, source).cleansed(CUSTOMERS, "created_timestamp")
    )
    return _refresh_table(
        Warehouse.open(spark, warehouse).customer_history, versions_df
    )


def fact_sales_as_of(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension and return each sale with the version valid on its date."""
    sales_df = Extract.from_folder(spark, source).cleansed(TRANSACTIONS)
    return star.build_point_in_time_facts(
        sales_df, dim_customer_history(spark, source, warehouse)
    )


def ods_to_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write the star schema and return the stored facts joined to their dimensions."""
    extract = Extract.from_folder(spark, source)
    wh = Warehouse.open(spark, warehouse)
    Load(wh, run).build_star(
        None
        if _all_tables_exist(wh.ods.values())
        else extract.cleansed_layer(SALES_ENTITIES, run)
    )
    customers_df = wh.dim_customer.read().select(
        "customer_key", "customer_id", "age", "state"
    )
    products_df = wh.dim_product.read().select("product_key", "product_id", "category")
    joined_df = join_lookup_tables(
        wh.fact_sales.read(),
        {"customer_key": customers_df, "product_key": products_df},
        ["sale_key"],
    )
    return joined_df.select(
        "sale_key",
        "transaction_id",
        *customers_df.columns,
        *products_df.columns,
        "transaction_date",
        "amount",
    )


def warehouse_to_marts(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write the three marts and return the key and main columns of every stored row."""
    extract = Extract.from_folder(spark, source)
    wh = Warehouse.open(spark, warehouse)
    if _all_tables_exist(wh.mart_sources[:2]):
        sales_df = wh.fact_sales.read()
        customers_df = wh.dim_customer.read()
    else:
        customers_df, products_df = star.build_dimensions(extract.open(ENTITIES))
        sales_df = star.sales_facts(
            extract.cleansed(TRANSACTIONS, run=run), customers_df, products_df
        )
    Load(wh, run).publish_marts(
        [sales_df, customers_df, _get_cleansed_suppliers(wh, extract, run)]
    )
    projections = (
        (
            wh.finance_mart,
            ["sale_key as row_key", "transaction_id as business_id", "amount"],
        ),
        (
            wh.marketing_mart,
            ["customer_key as row_key", "customer_id as business_id", "city"],
        ),
        (wh.hr_mart, ["id as row_key", "supplier_id as business_id", "city", "email"]),
    )
    return union_all(
        mart.read().selectExpr(f"'{mart.name}' as mart", *columns)
        for mart, columns in projections
    )


def mart_finance_sales(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh only the finance mart and return it."""
    wh = Warehouse.open(spark, warehouse)
    facts_df = (
        wh.fact_sales.read() if wh.fact_sales.exists() else fact_sales(spark, source)
    )
    return _refresh_table(wh.finance_mart, facts_df)


def mart_marketing_customers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh only the marketing mart and return it."""
    wh = Warehouse.open(spark, warehouse)
    customers_df = (
        wh.dim_customer.read()
        if wh.dim_customer.exists()
        else dim_customer(spark, source)
    )
    return _refresh_table(wh.marketing_mart, customers_df)


def mart_hr_suppliers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh only the HR mart and return it."""
    wh = Warehouse.open(spark, warehouse)
    return _refresh_table(
        wh.hr_mart,
        _get_cleansed_suppliers(wh, Extract.from_folder(spark, source), DEFAULT_RUN),
    )


def extract_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the row-level changes between the prior and current extracts for all source tables."""
    prior = Extract.from_folder(spark, source, PRIOR).open(ENTITIES)
    current = Extract.from_folder(spark, source).open(ENTITIES)
    return union_all(
        incremental.detect_row_changes(prior.raw(entity), current.raw(entity), entity)
        for entity in ENTITIES
    )


def ods_incremental_merge(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Merge current transactions into the ODS table and return it. A missing table is seeded from the prior extract."""
    table = incremental.get_merged_ods_table(
        Warehouse.open(spark, warehouse), TRANSACTIONS
    )
    if not table.exists():
        prior = Extract.from_folder(spark, source, PRIOR)
        incremental.merge_extract(
            table, prior.raw(TRANSACTIONS), TRANSACTIONS, DEFAULT_PRIOR_RUN
        )
    incremental.merge_extract(
        table,
        Extract.from_folder(spark, source).raw(TRANSACTIONS),
        TRANSACTIONS,
        DEFAULT_RUN,
    )
    return table.read().select(*TRANSACTIONS.ods_schema.names)


def dim_product_upsert(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Upsert current products into the dimension and return it. A missing table is seeded from the prior extract."""
    products = incremental.IncrementalStarSchema(
        Warehouse.open(spark, warehouse)
    ).products
    if not products.table.exists():
        products.start_over(
            Extract.from_folder(spark, source, PRIOR).cleansed(PRODUCTS)
        )
    products.merge(Extract.from_folder(spark, source).cleansed(PRODUCTS), run)
    return products.changes(run)


def rejected_rows(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine the source rows that the load rejects and return them with the rejection stage and reason."""
    extract = Extract.from_folder(spark, source)
    wh = Warehouse.open(spark, warehouse)
    tables = map_concurrently(
        spark,
        ENTITIES,
        lambda entity: quarantine.quarantine_rejects(wh, extract.raw(entity), entity),
    )
    return union_all(
        table.read().selectExpr(
            f"'{entity.name}' as table_name",
            "id",
            "reason",
            "dropped_in",
            "created_timestamp",
        )
        for entity, table in zip(ENTITIES, tables)
    )


def quality_gated_load(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish transactions without severe findings, quarantine the rest, and return each row's destination."""
    extract = Extract.from_folder(spark, source)
    cleansed = extract.cleansed_layer(SALES_ENTITIES)
    finding_counts_df = tally_load(extract.staged_layer([TRANSACTIONS]), cleansed)
    tables = quarantine.publish_or_quarantine_rows(
        Warehouse.open(spark, warehouse),
        cleansed[TRANSACTIONS],
        finding_counts_df,
        TRANSACTIONS,
    )
    return union_all(
        table.read().selectExpr(
            "id",
            "transaction_id",
            "finding_count",
            "worst_severity",
            f"'{name}' as destination",
        )
        for name, table in tables.items()
    )


def _all_tables_exist(tables: Iterable[Table]) -> bool:
    return all(table.exists() for table in tables)


def _ensure_warehouse_loaded(
    spark: SparkSession, warehouse: str | None, extract: Extract, run: Run
) -> Warehouse:
    wh = Warehouse.open(spark, warehouse)
    if not wh.fact_sales.exists():
        Load(wh, run).run_all(extract)
    return wh


def _get_audit_layers(
    wh: Warehouse, extract: Extract, run: Run
) -> tuple[Layer, Layer, bool]:
    """Return the staged and cleansed layers, and whether the cleansed layer is known to derive from the staged one."""
    staged = (
        wh.staged_layer()
        if _all_tables_exist(wh.staging.values())
        else extract.staged_layer(wh.entities, run)
    )
    if _all_tables_exist(wh.ods.values()):
        return staged, wh.cleansed_layer(), False
    return (
        staged,
        {entity: cleanse(df, entity, run) for entity, df in staged.items()},
        True,
    )


def _get_cleansed_suppliers(wh: Warehouse, extract: Extract, run: Run) -> DataFrame:
    return (
        wh.ods[SUPPLIERS].read()
        if wh.ods[SUPPLIERS].exists()
        else extract.cleansed(SUPPLIERS, run=run)
    )


def _refresh_table(table: Table, rows: DataFrame) -> DataFrame:
    table.replace(rows)
    return table.read()
