"""Full load pipeline: raw tables to staging, ODS, data quality audit, star schema and data marts.

Stages exchange data only through persisted tables, so each can be run or rerun independently.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array_position, col, lit

from tallyhouse.entity import Entity
from tallyhouse.operators.audit import Layer, audit, audit_metadata_columns
from tallyhouse.operators.cleansing import cleanse
from tallyhouse.operators.rows import checksums_differ
from tallyhouse.operators.skew import repartition_small_table
from tallyhouse.operators.staging import stage
from tallyhouse.operators.summary import summarize
from tallyhouse.operators.tallies import tally_findings
from tallyhouse.plans.control_log import COMPLETED
from tallyhouse.plans.star import customer_dimension, product_dimension, sales_facts
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.retail import CUSTOMERS, PRODUCTS, TRANSACTIONS
from tallyhouse.run import DEFAULT_DATA_SOURCE, Run
from tallyhouse.session import Item, map_concurrently
from tallyhouse.sources.extracts import Extract
from tallyhouse.sources.folders import scratch_scope
from tallyhouse.sources.tables import Table

# Stage names as recorded in the control log. SUMMARIZE is not logged.
SOURCE_TO_STAGING = "SOURCE_TO_STAGING"
STAGING_TO_ODS = "STAGING_TO_ODS"
POPULATE_DQ_AUDIT = "POPULATE_DQ_AUDIT"
SUMMARIZE = "SUMMARIZE"
ODS_TO_DWH = "ODS_TO_DWH"
DWH_TO_DM = "DWH_TO_DM"

# Auditing after cleansing reports what cleansing changed. Auditing before cleansing compares the new staging
# data with the previous load's ODS, so it also reports values that changed between loads.
AUDIT_ORDERS = {
    "after": (
        SOURCE_TO_STAGING,
        STAGING_TO_ODS,
        POPULATE_DQ_AUDIT,
        SUMMARIZE,
        ODS_TO_DWH,
        DWH_TO_DM,
    ),
    "before": (
        SOURCE_TO_STAGING,
        POPULATE_DQ_AUDIT,
        STAGING_TO_ODS,
        SUMMARIZE,
        ODS_TO_DWH,
        DWH_TO_DM,
    ),
}


class UnsafeRestartError(RuntimeError):
    """Raised when an interrupted load cannot be resumed or restarted without invalidating its audit."""


def run_load(
    spark: SparkSession,
    source: str | Extract,
    warehouse: str | Warehouse,
    run_id: str | None = None,
    audit_order: str = "after",
    *,
    run_time: datetime | None = None,
    data_source: str = DEFAULT_DATA_SOURCE,
    resume: bool = True,
) -> Warehouse:
    """Load ``source`` (a folder of raw tables or an extract) into ``warehouse`` and register the quality views.

    ``run_time`` defaults to the current time, and the default ``run_id`` is derived from it. See
    :meth:`Load.run_all` for audit ordering and failure handling.
    """
    extract = (
        source if isinstance(source, Extract) else Extract.from_folder(spark, source)
    )
    load = Load(Warehouse.open(spark, warehouse), Run.at(run_time, run_id, data_source))
    load.run_all(extract, audit_order, resume)
    return load.warehouse


@dataclass(frozen=True)
class Load:
    """The pipeline stages of a single run. Each stage returns the number of rows written.

    By default, a stage reads the persisted tables of the upstream layer; callers can pass other input instead.
    ``audit_order`` is recorded in the control log. :meth:`run_all` sets it; it is ``None`` for standalone stages.
    """

    warehouse: Warehouse
    run: Run
    audit_order: str | None = None

    def run_all(
        self, source: Extract, audit_order: str = "after", resume: bool = True
    ) -> None:
        """Run all stages, auditing ``"after"`` or ``"before"`` cleansing, and register the quality views.

        If a stage fails, the failure is logged and re-raised, and downstream stages do not run. With ``resume``
        enabled, retrying with the same run ID resumes from that stage, subject to :meth:`restart_point`.
        """
        if audit_order not in AUDIT_ORDERS:
            raise ValueError(
                f"The audit order must be one of {', '.join(AUDIT_ORDERS)}, not {audit_order!r}"
            )
        run, stages = (
            self.restart_point(source, audit_order)
            if resume
            else (self.run, AUDIT_ORDERS[audit_order])
        )
        load = Load(self.warehouse, run, audit_order)
        for name in stages:
            # The ODS is only guaranteed to derive from the current staging rows if this call builds it.
            load.run_stage(
                name,
                source,
                same_load=audit_order == "after" and STAGING_TO_ODS in stages,
            )
        self.warehouse.register_quality_views()

    def run_stage(
        self, name: str, source: Extract | None = None, same_load: bool = False
    ) -> int:
        """Run a single stage by name. Only staging requires ``source``, and only the audit uses ``same_load``."""
        if name == SOURCE_TO_STAGING and source is None:
            raise ValueError(f"{name} needs a source")
        stages = {
            SOURCE_TO_STAGING: lambda: self.stage(source),
            STAGING_TO_ODS: self.cleanse,
            POPULATE_DQ_AUDIT: lambda: self.audit(same_load=same_load),
            SUMMARIZE: self.summarize,
            ODS_TO_DWH: self.build_star,
            DWH_TO_DM: self.publish_marts,
        }
        return stages[name]()

    def stage(self, source: Extract) -> int:
        """Overwrite the staging tables. Fails before any write if the source is missing a column."""
        staging = self.warehouse.staging

        def write_entity(entity: Entity) -> int:
            return staging[entity].replace(
                stage(repartition_small_table(source.raw(entity)), entity, self.run)
            )

        def execute() -> int:
            source.open(staging)
            return self._in_parallel(staging, write_entity)

        return self.logged(SOURCE_TO_STAGING, execute)

    def cleanse(self, staged: Layer | None = None) -> int:
        """Overwrite the ODS tables with the cleansed, typed and quality-scored staging rows."""
        warehouse = self.warehouse

        def write_entity(entity: Entity) -> int:
            staged_df = (
                repartition_small_table(staged[entity])
                if staged
                else warehouse.staging[entity].read()
            )
            return warehouse.ods[entity].replace(cleanse(staged_df, entity, self.run))

        return self.logged(
            STAGING_TO_ODS, lambda: self._in_parallel(warehouse.ods, write_entity)
        )

    def audit(
        self,
        staged: Layer | None = None,
        cleansed: Layer | None = None,
        same_load: bool = False,
    ) -> int:
        """Compare staging with the current ODS and overwrite this run's findings.

        Set ``same_load`` if the ODS was built from the same staging rows, to get identical findings at lower cost.
        """
        warehouse = self.warehouse

        def execute() -> int:
            findings = audit(
                staged or warehouse.staged_layer(),
                cleansed or warehouse.cleansed_layer(),
                same_load,
            )
            return warehouse.findings.replace_run(
                self.run.run_id,
                findings,
                self._table_rank(),
                audit_metadata_columns(self.run),
            )

        return self.logged(POPULATE_DQ_AUDIT, execute)

    def summarize(
        self, staged: Layer | None = None, tallies: DataFrame | None = None
    ) -> int:
        """Aggregate this run's findings against the current staging tables and overwrite its summary."""
        warehouse = self.warehouse
        if tallies is None:
            tallies = tally_findings(warehouse.findings.read_run(self.run.run_id))
        summary = summarize(staged or warehouse.staged_layer(), tallies, self.run)
        row_count = warehouse.summary.replace_run(
            self.run.run_id, summary, self._table_rank("staging_")
        )
        warehouse.refresh_catalog()
        return row_count

    def build_star(self, cleansed: Layer | None = None) -> int:
        """Overwrite both dimensions, then the fact table, which looks up its keys in the persisted dimensions."""
        warehouse = self.warehouse
        dimensions = {
            CUSTOMERS: warehouse.dim_customer,
            PRODUCTS: warehouse.dim_product,
        }
        builders = {CUSTOMERS: customer_dimension, PRODUCTS: product_dimension}

        def execute() -> int:
            ods = cleansed or warehouse.cleansed_layer()
            dim_row_count = self._in_parallel(
                builders,
                lambda entity: dimensions[entity].replace(
                    builders[entity](ods[entity])
                ),
            )
            facts = sales_facts(
                ods[TRANSACTIONS],
                warehouse.dim_customer.read(),
                warehouse.dim_product.read(),
            )
            return dim_row_count + warehouse.fact_sales.replace(facts)

        return self.logged(ODS_TO_DWH, execute)

    def publish_marts(self, source_dfs: Sequence[DataFrame] | None = None) -> int:
        """Overwrite the marts with full copies of the fact table, customer dimension and cleansed suppliers."""
        warehouse = self.warehouse

        def publish(mart_and_source: tuple[Table, DataFrame]) -> int:
            mart, source_df = mart_and_source
            return mart.replace(source_df)

        def execute() -> int:
            dfs = source_dfs or [table.read() for table in warehouse.mart_sources]
            return self._in_parallel(zip(warehouse.marts, dfs, strict=True), publish)

        return self.logged(DWH_TO_DM, execute)

    def restart_point(
        self, source: Extract, audit_order: str
    ) -> tuple[Run, Sequence[str]]:
        """Return the run to execute and its remaining stages.

        An interrupted attempt resumes with its original run time if the audit order is unchanged, staging still
        matches ``source``, and no other run has executed since. Otherwise, or if the last attempt completed, the
        load restarts from the first stage. Once an attempt has started overwriting the ODS, a pre-cleansing audit
        can no longer be run or redone, so a restart that requires either raises :class:`UnsafeRestartError`.
        """
        stages = AUDIT_ORDERS[audit_order]
        attempt = self._stopped_attempt()
        audit_orders = {
            audit_order,
            *(entry.audit_order for entry in attempt.values()),
        } - {None}
        resume_index, last_id = 0, 0
        for name in (name for name in stages if name != SUMMARIZE):
            entry = attempt.get(name)
            if not entry or entry.status != COMPLETED or entry.id < last_id:
                break
            resume_index = stages.index(name) + 1
            last_id = entry.id
        if resume_index and (len(audit_orders) > 1 or not self._is_staged(source)):
            resume_index = 0
        if (
            "before" in audit_orders
            and STAGING_TO_ODS in attempt
            and POPULATE_DQ_AUDIT in stages[resume_index:]
        ):
            raise UnsafeRestartError(
                f"Run {self.run.run_id} has replaced the ODS that an audit before cleansing needs. "
                "Restart it with its own source and audit order, use a new run ID, or turn resuming off."
            )
        return (
            replace(self.run, time=attempt[SOURCE_TO_STAGING].run_time)
            if resume_index
            else self.run
        ), stages[resume_index:]

    def logged(self, process_name: str, stage_fn: Callable[[], int]) -> int:
        """Execute ``stage_fn``, which returns a row count, and log it as a stage of this run."""
        with scratch_scope(self.warehouse.spark):
            row_count = self.warehouse.log.record(
                process_name, self.run, stage_fn, self.audit_order
            )
        self.warehouse.refresh_catalog()
        return row_count

    def _stopped_attempt(self) -> dict[str, Row]:
        """Return each stage's latest log entry from staging onward, if all belong to this run and it is incomplete."""
        latest = self.warehouse.log.latest_per_stage()
        if SOURCE_TO_STAGING not in latest:
            return {}
        entries = [
            entry
            for entry in latest.values()
            if entry.id >= latest[SOURCE_TO_STAGING].id
        ]
        is_finished = (entries[-1].process_name, entries[-1].status) == (
            DWH_TO_DM,
            COMPLETED,
        )
        is_same_run = all(
            entry.audit_run_id == self.run.run_id and entry.run_time
            for entry in entries
        )
        return (
            {entry.process_name: entry for entry in entries}
            if is_same_run and not is_finished
            else {}
        )

    def _is_staged(self, source: Extract) -> bool:
        """Return whether the staging tables match ``source`` by checksum, ignoring ``load_timestamp``."""

        def has_changed(entity: Entity) -> bool:
            dfs = (
                self.warehouse.staging[entity].read(),
                source.staged(entity, self.run),
            )
            return checksums_differ(*(df.drop("load_timestamp") for df in dfs))

        return not self._in_parallel(self.warehouse.entities, has_changed)

    def _table_rank(self, prefix: str = "") -> Column:
        """Return the 1-based position of a row's ``table_name`` in the warehouse's entity list."""
        table_names = [prefix + entity.name for entity in self.warehouse.entities]
        return array_position(lit(table_names), col("table_name"))

    def _in_parallel(self, items: Iterable[Item], fn: Callable[[Item], int]) -> int:
        return sum(map_concurrently(self.warehouse.spark, items, fn))
