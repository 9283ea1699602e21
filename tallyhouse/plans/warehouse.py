"""Table definitions and catalog registration for a warehouse."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.entity import Entity
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.control_log import ControlLog
from tallyhouse.quality.views import ISSUES_BY_TYPE, LATEST_SUMMARY, TREND
from tallyhouse.retail import ENTITIES, SUPPLIERS
from tallyhouse.session import map_concurrently
from tallyhouse.sources import schemas
from tallyhouse.sources.extracts import HISTORY_SCHEMAS, read_history
from tallyhouse.sources.folders import qualify_path, create_scratch_folder
from tallyhouse.sources.tables import RunHistory, StoredTable, SummaryHistory, Table


class Warehouse:
    """The tables under ``root``, in the layers ``staging``, ``ods``, ``dwh``, ``marts`` and ``control``.

    No setup is required: tables are created on first write, and opening a warehouse never modifies
    its history. ``extra_entities`` are staged, cleansed and audited along with the retail entities.
    """

    def __init__(
        self, spark: SparkSession, root: str, extra_entities: Sequence[Entity] = ()
    ) -> None:
        self.spark = spark
        self.root = root
        self.entities = (*ENTITIES, *extra_entities)
        staging, ods, dwh, marts, control = map(
            self.layer, ("staging", "ods", "dwh", "marts", "control")
        )

        self.staging = {
            e: Table(spark, staging, f"staging_{e.name}", e.staging_schema)
            for e in self.entities
        }
        self.ods = {
            e: Table(spark, ods, f"ods_{e.name}", e.ods_schema) for e in self.entities
        }

        self.dim_customer = Table(spark, dwh, "dim_customer", schemas.DIM_CUSTOMER)
        self.dim_product = Table(spark, dwh, "dim_product", schemas.DIM_PRODUCT)
        self.fact_sales = Table(spark, dwh, "fact_sales", schemas.FACT_SALES)
        self.customer_history = Table(
            spark, dwh, "dim_customer_history", schemas.CUSTOMER_VERSION
        )

        self.finance_mart = Table(spark, marts, "dm_finance_sales", schemas.FACT_SALES)
        self.marketing_mart = Table(
            spark, marts, "dm_marketing_customers", schemas.DIM_CUSTOMER
        )
        self.hr_mart = Table(spark, marts, "dm_hr_suppliers", SUPPLIERS.ods_schema)

        self.findings = RunHistory(
            spark, control, "data_quality_audit", HISTORY_SCHEMAS["audit_history"]
        )
        self.summary = SummaryHistory(
            spark, control, "data_quality_summary", HISTORY_SCHEMAS["summary_history"]
        )
        self.log = ControlLog(spark, control, "etl_control_log", schemas.CONTROL_LOG)

        self._catalog_entries: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, root: "str | Warehouse | None") -> "Warehouse":
        """Open the warehouse at ``root``. Without a root, create a temporary one for the application's lifetime."""
        return (
            root
            if isinstance(root, Warehouse)
            else cls(spark, root or create_scratch_folder(spark, "warehouse"))
        )

    def layer(self, name: str) -> str:
        """Return the folder path of a layer."""
        return f"{self.root}/{name}"

    @property
    def tables(self) -> list[StoredTable]:
        """All tables of the full load, from staging to the control log."""
        return [
            *self.staging.values(),
            *self.ods.values(),
            *(self.dim_customer, self.dim_product, self.fact_sales),
            *self.marts,
            *(self.findings, self.summary, self.log),
        ]

    @property
    def marts(self) -> list[Table]:
        """The finance, marketing and HR marts."""
        return [self.finance_mart, self.marketing_mart, self.hr_mart]

    @property
    def mart_sources(self) -> list[Table]:
        """The source table of each mart, in the same order as :attr:`marts`."""
        return [self.fact_sales, self.dim_customer, self.ods[SUPPLIERS]]

    def staged_layer(self) -> dict[Entity, DataFrame]:
        """Read the staging tables, keyed by entity."""
        return {entity: table.read() for entity, table in self.staging.items()}

    def cleansed_layer(self) -> dict[Entity, DataFrame]:
        """Read the ODS tables, keyed by entity."""
        return {entity: table.read() for entity, table in self.ods.items()}

    def import_history(self, folder: str) -> None:
        """Import the control tables of a previous installation. This operation is idempotent."""
        self.findings.import_runs(read_history(self.spark, folder, "audit_history"))
        self.summary.import_runs(read_history(self.spark, folder, "summary_history"))
        self.log.import_entries(read_history(self.spark, folder, "control_log_history"))
        self.refresh_catalog()

    def register_quality_views(self) -> None:
        """Register the three quality views as temporary views. They reflect history updates from any writer."""
        for name, query in self._view_queries().items():
            self.spark.sql(f"create or replace temporary view {name} as {query}")

    def register_tables(self) -> None:
        """Register each table's current data as a temporary view of the same name, along with the quality views."""
        for table in self.tables:
            table.read().createOrReplaceTempView(table.name)
        self.register_quality_views()

    def add_to_catalog(self, prefix: str) -> None:
        """Register the existing tables and their views in the session catalog as ``<prefix>_<layer>.<name>``.

        These are external tables over the warehouse folders, so nothing is copied and dropping one deletes no data.
        The views always reflect the stored history. The tables are refreshed after each stage that runs on this
        instance; after external writes, run ``refresh table`` to make the new files visible to a session.
        """
        views = self._view_queries()
        spark, catalog = self.spark, self.spark.catalog
        for table in filter(StoredTable.exists, self.tables):
            database = f"`{prefix}_{table.parent.rpartition('/')[2]}`"
            name = f"{database}.{table.name}"
            spark.sql(f"create database if not exists {database}")
            if not catalog.tableExists(name):
                location = qualify_path(spark, table.location)
                catalog.createTable(
                    name, location, "parquet", table.schema, recursiveFileLookup="true"
                )
            self._catalog_entries.add(name)
        for name, query in views.items():
            spark.sql(f"create or replace view `{prefix}_control`.{name} as {query}")
        self.refresh_catalog()

    def refresh_catalog(self) -> None:
        """Refresh the cached file listings of the tables registered by :meth:`add_to_catalog`."""
        for name in filter(self.spark.catalog.tableExists, self._catalog_entries):
            self.spark.catalog.refreshTable(name)

    def describe(self, tables: Iterable[StoredTable] | None = None) -> DataFrame:
        """Return each table's ``row_count``, plus ``total_amount`` for tables with an ``amount`` column."""

        def compute_table_stats(table: StoredTable) -> DataFrame:
            total_amount = (
                sum_money("amount")
                if "amount" in table.schema.names
                else lit(None).cast(MONEY_TOTAL_TYPE)
            )
            stats = table.read().agg(lit(table.name), count("*"), total_amount)
            return stats.toDF("table_name", "row_count", "total_amount")

        return union_all(
            map_concurrently(
                self.spark,
                self.tables if tables is None else tables,
                compute_table_stats,
            )
        )

    def _view_queries(self) -> dict[str, str]:
        findings_sql = self.findings.as_sql()
        summary_sql = self.summary.as_sql()
        sources = {
            ISSUES_BY_TYPE: findings_sql,
            TREND: findings_sql,
            LATEST_SUMMARY: summary_sql,
        }
        return {
            view.name: view.query.format(rows=source_sql)
            for view, source_sql in sources.items()
        }
