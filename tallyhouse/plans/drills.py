"""Operational drills that simulate a restart, separately scheduled stages and an audit rerun.

They show the resulting state using real data and the cluster's own storage, before production relies on it.
Each drill runs in a new scratch warehouse.
"""

from copy import copy
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.ordering import assign_surrogate_keys
from tallyhouse.operators.rows import union_all
from tallyhouse.plans import load as stages
from tallyhouse.plans.load import Load
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.views import ISSUES_BY_TYPE, LATEST_SUMMARY, TREND
from tallyhouse.run import DEFAULT_PRIOR_RUN, DEFAULT_RUN, Run
from tallyhouse.sources.extracts import PRIOR, Extract, read_history
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.tables import Table


class InjectedFailure(RuntimeError):
    """Raised by a drill to simulate a failure."""


class _UnwritableTable(Table):
    @classmethod
    def in_place_of(cls, table: Table) -> "_UnwritableTable":
        return cls(table.spark, table.parent, table.name, table.schema)

    def replace(self, rows: DataFrame) -> int:
        raise InjectedFailure("stopped on purpose")


def restart_stopped_run(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Fail a load between the dimensions and the facts, and return table row counts before and after restarting it."""
    extract = Extract.from_folder(spark, source)
    warehouse = Warehouse.open(spark, None)
    failing = copy(warehouse)
    failing.fact_sales = _UnwritableTable.in_place_of(warehouse.fact_sales)
    _run_until_failure(Load(failing, run), extract)

    tables = [table for table in warehouse.tables if table is not warehouse.log]
    counts_at_failure = materialize(
        warehouse.describe(tables).selectExpr("table_name", "row_count as rows_at_stop")
    )
    Load(warehouse, run).run_all(extract)
    return counts_at_failure.join(warehouse.describe(tables), "table_name")


def run_recovery_drill(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Import the control log history, fail a load at the marts, resume it, and return the run's log entries."""
    extract = Extract.from_folder(spark, source)
    warehouse = Warehouse.open(spark, None)
    warehouse.log.import_entries(read_history(spark, source, "control_log_history"))
    failing = copy(warehouse)
    failing.finance_mart, failing.marketing_mart, failing.hr_mart = map(
        _UnwritableTable.in_place_of, warehouse.marts
    )
    _run_until_failure(Load(failing, run), extract)
    Load(warehouse, run).run_all(extract)

    entries = assign_surrogate_keys(
        warehouse.log.read().where(col("audit_run_id") == run.run_id), "number"
    )
    output_cols = (
        "process_name",
        "status",
        "records_processed",
        "error_message",
        "start_time",
        "end_time",
    )
    return entries.selectExpr("int(number) as execution_number", *output_cols)


def stage_by_stage_load(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run individual stages out of order on a populated warehouse, and return stats for the tables each one writes.

    The warehouse is preloaded with the prior extract, so the star schema and marts are first built from the
    prior ODS, and the audit compares the newly staged rows against that ODS.
    """
    warehouse = Warehouse.open(spark, None)
    Load(warehouse, DEFAULT_PRIOR_RUN).run_all(
        Extract.from_folder(spark, source, PRIOR)
    )
    star_step = (
        stages.ODS_TO_DWH,
        [warehouse.dim_customer, warehouse.dim_product, warehouse.fact_sales],
    )
    marts_step = (stages.DWH_TO_DM, warehouse.marts)
    steps = [
        (stages.SOURCE_TO_STAGING, warehouse.staging.values()),
        star_step,
        (stages.POPULATE_DQ_AUDIT, [warehouse.findings]),
        (stages.STAGING_TO_ODS, warehouse.ods.values()),
        (stages.SUMMARIZE, [warehouse.summary]),
        *(marts_step, star_step, marts_step),
    ]
    snapshots = []
    for number, (stage_name, tables) in enumerate(steps, start=1):
        Load(warehouse, run).run_stage(
            stage_name, Extract.from_folder(spark, source) if number == 1 else None
        )
        stats = warehouse.describe(tables).select(lit(number).alias("call_number"), "*")
        if stage_name == stages.SUMMARIZE:
            totals = (
                warehouse.summary.read_run(run.run_id)
                .agg(F.sum("clean_records"), F.sum("issues_found"))
                .first()
            )
            clean_records, issues_found = (lit(total).cast("long") for total in totals)
            stats = stats.withColumns(
                {"clean_records": clean_records, "issues_found": issues_found}
            )
        snapshots.append(materialize(stats))
    return union_all(snapshots)


def live_quality_views(spark: SparkSession, source: str) -> DataFrame:
    """Register the quality views once, then snapshot them after a history import, a new run and a rerun of it."""
    warehouse = Warehouse.open(spark, None)
    warehouse.register_quality_views()
    rerun = replace(DEFAULT_RUN, run_id=DEFAULT_PRIOR_RUN.run_id)
    steps = (
        lambda: _import_quality_history(warehouse, source),
        lambda: _audit_and_summarize(
            warehouse, Extract.from_folder(spark, source, PRIOR), DEFAULT_PRIOR_RUN
        ),
        lambda: _audit_and_summarize(
            warehouse, Extract.from_folder(spark, source), rerun
        ),
    )
    columns_by_view = {
        ISSUES_BY_TYPE.name: ["issue_type", "severity_level", "issues"],
        LATEST_SUMMARY.name: [
            "issues_found as issues",
            "data_quality_percentage",
            "audit_timestamp as run_timestamp",
        ],
        TREND.name: ["issues_found as issues", "run_timestamp"],
    }
    snapshots = []
    for number, step in enumerate(steps, start=1):
        step()
        views = (
            spark.table(view).selectExpr(
                f"{number} as change_number",
                f"'{view}' as view_name",
                "audit_run_id",
                "table_name",
                *columns,
            )
            for view, columns in columns_by_view.items()
        )
        snapshots.append(materialize(union_all(views)))
    return union_all(snapshots)


def run_quality_rerun_drill(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Import historical findings and summaries, audit twice under one run ID, and return the IDs of all stored rows."""
    warehouse = Warehouse.open(spark, None)
    _import_quality_history(warehouse, source)
    for extract in (
        Extract.from_folder(spark, source, PRIOR),
        Extract.from_folder(spark, source),
    ):
        _audit_and_summarize(warehouse, extract, run)
    warehouse.register_quality_views()
    tables = (warehouse.findings, warehouse.summary)
    rows = union_all(
        table.read().withColumn("stored_in", lit(table.name)) for table in tables
    )
    return rows.select(
        "stored_in",
        "id",
        "audit_run_id",
        "table_name",
        "record_id",
        "field_name",
        "issue_type",
    )


def _import_quality_history(warehouse: Warehouse, source: str) -> None:
    warehouse.findings.import_runs(
        read_history(warehouse.spark, source, "audit_history")
    )
    warehouse.summary.import_runs(
        read_history(warehouse.spark, source, "summary_history")
    )


def _audit_and_summarize(warehouse: Warehouse, extract: Extract, run: Run) -> None:
    load = Load(warehouse, run)
    staged = extract.staged_layer(warehouse.entities, run)
    load.audit(staged, extract.cleansed_layer(warehouse.entities, run), same_load=True)
    load.summarize(staged)


def _run_until_failure(load: Load, source: Extract) -> None:
    try:
        load.run_all(source)
    except InjectedFailure:
        return
    raise RuntimeError("The load did not report its failure")
