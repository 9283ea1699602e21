"""Read source tables and enforce their declared schemas."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.entity import Entity
from tallyhouse.operators.cleansing import cleanse
from tallyhouse.operators.conform import conform
from tallyhouse.operators.staging import stage
from tallyhouse.run import DEFAULT_RUN, Run
from tallyhouse.session import map_concurrently
from tallyhouse.sources.literals import create_empty_dataframe
from tallyhouse.sources.schemas import AUDIT, LOG_ENTRY, ROW_ID, SUMMARY, build_schema

# Table name prefixes for the current and prior extracts.
CURRENT = "raw"
PRIOR = "prior"

# Schemas of the control tables inherited from a previous installation.
HISTORY_SCHEMAS = {
    "audit_history": build_schema(ROW_ID, AUDIT),
    "summary_history": build_schema(ROW_ID, SUMMARY),
    "control_log_history": LOG_ENTRY,
}


class SourceSchemaError(ValueError):
    """Raised when a source table is missing a declared column."""


def enforce_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Conform ``df`` to ``schema``, raising ``SourceSchemaError`` if a column is missing.

    Spark would read a missing column as nulls, which cleansing would then silently fill with defaults.
    """
    missing_columns = [name for name in schema.names if name not in df.columns]
    if missing_columns:
        raise SourceSchemaError(
            f"{source_name} lacks the declared columns {', '.join(missing_columns)}"
        )
    return conform(df, schema)


def read_history(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a control history table from ``<folder>/<name>.parquet``."""
    return enforce_schema(
        spark.read.parquet(f"{folder}/{name}.parquet"), HISTORY_SCHEMAS[name], name
    )


class Extract:
    """The source tables for one run. Each table is opened and its schema validated on first access."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[Entity], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[Entity, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, prefix: str = CURRENT
    ) -> "Extract":
        """Create an extract from the Parquet tables at ``<folder>/<prefix>_<entity>.parquet``."""
        return cls(
            spark,
            lambda entity: spark.read.parquet(f"{folder}/{table_name(entity, prefix)}"),
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, prefix: str = CURRENT
    ) -> "Extract":
        """Create an extract from the tables ``<namespace>.<prefix>_<entity>`` in any configured catalog."""
        return cls(
            spark, lambda entity: spark.table(f"{namespace}.{prefix}_{entity.name}")
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, tables: Mapping[Entity, DataFrame]
    ) -> "Extract":
        """Create an extract from existing DataFrames."""
        return cls(spark, tables.__getitem__)

    @classmethod
    def empty(cls, spark: SparkSession) -> "Extract":
        """Create an extract of empty tables."""
        return cls(
            spark, lambda entity: create_empty_dataframe(spark, entity.raw_schema)
        )

    def open(self, entities: Collection[Entity]) -> "Extract":
        """Open and validate tables concurrently, so that an invalid table fails before processing starts."""
        map_concurrently(
            self.spark,
            [entity for entity in entities if entity not in self._opened],
            self.raw,
        )
        return self

    def raw(self, entity: Entity) -> DataFrame:
        """Return the raw source rows, with all business columns as strings."""
        if entity not in self._opened:
            self._opened[entity] = enforce_schema(
                self._open_table(entity), entity.raw_schema, entity.name
            )
        return self._opened[entity]

    def staged(self, entity: Entity, run: Run = DEFAULT_RUN) -> DataFrame:
        """Return the staged rows without persisting them."""
        return stage(self.raw(entity), entity, run)

    def cleansed(
        self, entity: Entity, *extra_columns: Column | str, run: Run = DEFAULT_RUN
    ) -> DataFrame:
        """Return the cleansed rows without persisting them, appending ``extra_columns`` from the staged rows."""
        return cleanse(self.staged(entity, run), entity, run, *extra_columns)

    def staged_layer(
        self, entities: Collection[Entity], run: Run = DEFAULT_RUN
    ) -> dict[Entity, DataFrame]:
        """Return the staged DataFrame for each entity."""
        self.open(entities)
        return {entity: self.staged(entity, run) for entity in entities}

    def cleansed_layer(
        self, entities: Collection[Entity], run: Run = DEFAULT_RUN
    ) -> dict[Entity, DataFrame]:
        """Return the cleansed DataFrame for each entity."""
        self.open(entities)
        return {entity: self.cleansed(entity, run=run) for entity in entities}


def table_name(entity: Entity, prefix: str = CURRENT) -> str:
    """Return the name of an entity's Parquet table within an extract folder."""
    return f"{prefix}_{entity.name}.parquet"
