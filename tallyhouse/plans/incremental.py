"""Incremental loads: detect changes between extracts and merge only the changed data.

A merge first compares bucket-level checksums. It then joins the old and new rows of the changed buckets
in a single shuffle and rewrites those buckets directly from the join result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.entity import Entity
from tallyhouse.functions.text import checksum, is_blank
from tallyhouse.operators.cleansing import cleanse
from tallyhouse.operators.conform import conform
from tallyhouse.operators.ordering import assign_surrogate_keys
from tallyhouse.operators.rows import checksums_differ, union_all
from tallyhouse.operators.staging import stage
from tallyhouse.plans.control_log import COMPLETED
from tallyhouse.plans.load import ODS_TO_DWH, Load
from tallyhouse.plans.star import FACT_IDENTITY, build_keyed_facts, sourced_facts
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.retail import CUSTOMERS, PRODUCTS, TRANSACTIONS
from tallyhouse.run import Run
from tallyhouse.session import map_concurrently
from tallyhouse.sources.extracts import Extract
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.literals import create_empty_dataframe
from tallyhouse.sources.schemas import LONG, ROW_ID, TEXT, build_schema
from tallyhouse.sources.tables import KeyedTable, Table, bucket_by_range

# Change types, relative to the previous load.
INSERTED = "INSERTED"
UPDATED = "UPDATED"
DELETED = "DELETED"
UNCHANGED = "UNCHANGED"
RETIRED = "RETIRED"

# Control log names of the stages specific to incremental loads.
ADOPT_DWH_KEYS = "ADOPT_DWH_KEYS"
MERGE_INTO_DWH = "MERGE_INTO_DWH"

# IDs that differ only in this many low bits are joined in the same task, so each task writes to few buckets.
_ID_BITS_PER_RANGE = 16


def detect_row_changes(
    old_df: DataFrame, new_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return the inserts, updates and deletes between two raw extracts, matching rows by ``id``.

    Strings are compared exactly. For updated rows, ``changed_fields`` lists the columns that differ.
    """
    names = entity.field_names
    old, new = (
        df.select("id", struct(*names).alias(side))
        for df, side in ((old_df, "old"), (new_df, "new"))
    )
    changed_fields = concat_ws(
        ",", *(expr(f"if(old.{name} <=> new.{name}, null, '{name}')") for name in names)
    )
    diff_df = old.join(new, "id", "full").select(
        lit(entity.name).alias("table_name"),
        "id",
        when(isnull("old"), INSERTED)
        .when(isnull("new"), DELETED)
        .otherwise(UPDATED)
        .alias("change_type"),
        when(isnotnull("old") & isnotnull("new"), changed_fields).alias(
            "changed_fields"
        ),
    )
    return diff_df.where("changed_fields is distinct from ''")


def get_merged_ods_table(warehouse: Warehouse, entity: Entity) -> KeyedTable:
    """Return the ODS table maintained by :func:`merge_extract`. Each row includes a checksum of its raw fields."""
    schema = build_schema(entity.ods_schema, raw_checksum=LONG)
    return KeyedTable(
        warehouse.spark,
        warehouse.layer("incremental"),
        f"ods_{entity.name}",
        schema,
        ["id"],
        bucket_by_range(),
    )


def merge_extract(
    table: KeyedTable, raw_df: DataFrame, entity: Entity, run: Run
) -> int:
    """Merge a full extract into a cleansed table and return the number of bytes rewritten.

    Updates are detected from the stored checksums, so the prior extract is not needed, unchanged rows
    keep their ``processed_timestamp``, and merging the same extract again is a no-op.
    """
    incoming_df = raw_df.where(~is_blank(entity.business_id)).withColumn(
        "raw_checksum", checksum(*entity.field_names)
    )
    cleansed_df = conform(
        cleanse(stage(incoming_df, entity, run), entity, run, "raw_checksum"),
        table.schema,
    )
    if not table.exists():
        return table.replace_parts(cleansed_df)
    changed_buckets = table.differing_buckets(
        *(df.select("id", "raw_checksum") for df in (table.read(), incoming_df))
    )
    if not changed_buckets:
        return 0
    joined_df = _null_safe_outer_join(
        table.read(changed_buckets),
        cleansed_df.where(table.part.isin(*changed_buckets)),
        ["id"],
    )
    merged_df = joined_df.selectExpr(
        "if(old.raw_checksum = new.raw_checksum, old, new) as kept"
    ).where("kept is not null")
    return table.replace_parts(
        merged_df.select("kept.*"), changed_buckets, clustered=True
    )


class StableKeyTable:
    """A star schema table whose surrogate keys are never changed, removed or reused.

    Rows are matched on the ``identity`` columns, the first of which is the source ``id``. A row removed from the
    source keeps its key and is soft-deleted with the change type in ``gone``. A merge persists its full result
    before rewriting any bucket. If it fails after that, readers still see the result and the next merge commits it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        published: Table,
        removal_type: str,
        identity: Sequence[str] = ("id",),
    ) -> None:
        self.published = published
        self.gone = removal_type
        self.identity = list(identity)
        self.key = published.schema.names[0]
        self._values = build_schema(ROW_ID, published.schema[1:])
        schema = build_schema(
            StructType(published.schema.fields[:1]),
            self._values,
            last_change=TEXT,
            changed_by=TEXT,
        )
        folder = warehouse.layer("incremental")
        self.table = KeyedTable(
            warehouse.spark, folder, published.name, schema, identity, bucket_by_range()
        )
        self._pending = Table(
            warehouse.spark,
            folder,
            f"pending_{published.name}",
            build_schema(schema, last_key=LONG),
        )

    def read(self) -> DataFrame:
        """Return all rows with their last change type (``last_change``) and its run ID (``changed_by``)."""
        pending_df = self._unsettled()
        if pending_df is None:
            return self.table.read()
        return (
            self.table.read()
            .where(~self.table.part.isin(*self.table.parts_of(pending_df)))
            .unionByName(pending_df)
        )

    def current(self) -> DataFrame:
        """Return the rows that still exist in the source."""
        return self.read().where(_is_current("last_change"))

    def changes(self, run: Run) -> DataFrame:
        """Return each row with its ``change_type`` in ``run``, which must be the latest. Earlier deletes are excluded."""
        should_report_change = (col("changed_by") == run.run_id) | (
            col("last_change") == RETIRED
        )
        change_type = (
            when(should_report_change, col("last_change"))
            .otherwise(UNCHANGED)
            .alias("change_type")
        )
        reported_df = self.read().where(
            should_report_change | _is_current("last_change")
        )
        return reported_df.select(self.key, *self._values.names, change_type)

    def start_over(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, assigning keys from 1 as in a full load. Return the bytes written."""
        return self._replace_all(
            assign_surrogate_keys(conform(df, self._values), self.key, self.identity)
        )

    def merge(self, df: DataFrame, run: Run) -> int:
        """Merge the full snapshot ``df`` and return the bytes rewritten. New rows continue the key sequence."""
        self.settle()
        table = self.table
        incoming_df = conform(df, self._values)
        existing_df = table.read()
        changed_buckets = table.differing_buckets(
            existing_df.where(_is_current("last_change")).select(*incoming_df.columns),
            incoming_df,
        )
        if not changed_buckets:
            return 0
        joined_df = _null_safe_outer_join(
            table.read(changed_buckets),
            incoming_df.where(table.part.isin(*changed_buckets)),
            self.identity,
        )
        old_values = struct(*(f"old.{name}" for name in incoming_df.columns))
        was_current = _is_current("old.last_change")
        change_type = (
            when(isnull("old"), INSERTED)
            .when(isnull("new"), when(was_current, self.gone))
            .when(col("old.last_change") == DELETED, INSERTED)
            .when(old_values != col("new"), UPDATED)
            .when(~was_current, UNCHANGED)
        )
        merged_df = joined_df.withColumns(
            {"kept": coalesce("new", old_values), "change": change_type}
        ).select(
            f"old.{self.key}",
            "kept.*",
            coalesce("change", "old.last_change").alias("last_change"),
            when(isnull("change"), col("old.changed_by"))
            .otherwise(run.run_id)
            .alias("changed_by"),
            lit(existing_df.agg(F.max(self.key)).first()[0] or 0).alias("last_key"),
        )
        self._pending.replace(merged_df)
        return self.settle()

    def settle(self) -> int:
        """Commit the pending merge result, if any, to the buckets. Return the bytes written."""
        pending_df = self._unsettled()
        if pending_df is None:
            return 0
        bytes_written = self.table.replace_parts(pending_df, clustered=True)
        self._pending.replace(
            create_empty_dataframe(self.table.spark, self._pending.schema)
        )
        return bytes_written

    def adopt(self, df: DataFrame) -> int:
        """Rebuild the published table's keys from its source rows ``df``. Return 0, as no rows are published."""
        self.start_over(df)
        self._check_published()
        return 0

    def adopt_keyed(self, keyed_df: DataFrame) -> int:
        """Like :meth:`adopt`, but without a shuffle, for rows that already have keys and are sorted by ID."""
        self._replace_all(keyed_df, clustered=True)
        self._check_published()
        return 0

    def publish(self, df: DataFrame, run: Run) -> int:
        """Merge ``df``, overwrite the published table with all non-deleted rows, and return their count."""
        self.merge(df, run)
        return self.published.replace(self.read().where(col("last_change") != DELETED))

    def _replace_all(self, keyed_df: DataFrame, clustered: bool = False) -> int:
        self.settle()
        existing_buckets = (
            self.table.parts_of(self.table.read()) if self.table.exists() else ()
        )
        return self.table.replace_parts(
            keyed_df.withColumn("last_change", lit(UNCHANGED)),
            existing_buckets,
            clustered,
        )

    def _check_published(self) -> None:
        published_df = self.published.read()
        if checksums_differ(
            published_df, self.table.read().select(*published_df.columns)
        ):
            raise ValueError(
                f"{self.published.name} no longer matches the stored ODS; run {ODS_TO_DWH} first"
            )

    def _unsettled(self) -> DataFrame | None:
        pending_df = self._pending.read()
        first_row = pending_df.first()
        if first_row is None:
            return None
        new_df = assign_surrogate_keys(
            pending_df.where(isnull(self.key)).drop(self.key),
            self.key,
            self.identity,
            first_row.last_key,
        )
        return (
            pending_df.where(isnotnull(self.key)).unionByName(new_df).drop("last_key")
        )


class IncrementalStarSchema:
    """A warehouse's star schema, updated incrementally with stable surrogate keys."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.customers = StableKeyTable(warehouse, warehouse.dim_customer, RETIRED)
        self.products = StableKeyTable(warehouse, warehouse.dim_product, RETIRED)
        self.facts = StableKeyTable(
            warehouse, warehouse.fact_sales, DELETED, FACT_IDENTITY
        )

    def load(self, source: Extract, run: Run) -> None:
        """Load an extract into staging, the ODS, the star schema and the marts. Auditing is left to :class:`Load`.

        If a full load has reassigned the surrogate keys since the last call, those keys are adopted first, which
        requires the ODS from that load. All sales are rejoined to the dimensions, so facts are inserted or deleted
        as master records are added or removed. Retired rows are excluded from the join.
        """
        load = Load(self.warehouse, run)
        latest_entries = self.warehouse.log.latest_per_stage()
        last_rebuild = latest_entries.get(ODS_TO_DWH)
        last_adoption = latest_entries.get(ADOPT_DWH_KEYS)
        if last_rebuild and not (
            last_adoption
            and last_adoption.status == COMPLETED
            and last_adoption.id > last_rebuild.id
        ):
            load.logged(ADOPT_DWH_KEYS, self._adopt_keys)
        load.stage(source)
        load.cleanse()
        load.logged(MERGE_INTO_DWH, lambda: self._merge_ods(run))
        load.publish_marts()

    def _adopt_keys(self) -> int:
        self._follow_masters(StableKeyTable.adopt)
        return self.facts.adopt_keyed(build_keyed_facts(*self._fact_sources()))

    def _merge_ods(self, run: Run) -> int:
        dimension_row_count = self._follow_masters(
            lambda table, df: table.publish(df, run)
        )
        return dimension_row_count + self.facts.publish(
            materialize(sourced_facts(*self._fact_sources())), run
        )

    def _follow_masters(
        self, sync_dimension: Callable[[StableKeyTable, DataFrame], int]
    ) -> int:
        """Call ``sync_dimension`` concurrently with each dimension and its stored ODS rows, and sum the results."""
        ods = self.warehouse.ods
        dimensions = (
            (self.customers, ods[CUSTOMERS].read()),
            (self.products, ods[PRODUCTS].read()),
        )
        return sum(
            map_concurrently(
                self.warehouse.spark, dimensions, lambda pair: sync_dimension(*pair)
            )
        )

    def _fact_sources(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            self.warehouse.ods[TRANSACTIONS].read(),
            self.customers.current(),
            self.products.current(),
        )


def _is_current(change_col: str) -> Column:
    return ~col(change_col).isin(RETIRED, DELETED)


def _null_safe_outer_join(
    old_df: DataFrame, new_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe full outer join, returning the two sides as the structs ``old`` and ``new``.

    Unlike a regular join, this keeps adjacent IDs in one partition, so writing the buckets needs no second shuffle.
    """
    unioned_df = union_all(
        df.select(*join_keys, struct("*").alias(side))
        for df, side in ((old_df, "old"), (new_df, "new"))
    )
    partitioned_df = unioned_df.withColumn(
        "_run", shiftright(join_keys[0], _ID_BITS_PER_RANGE)
    ).repartition("_run")
    # Group by the ID first, because a sort is fastest when its first column determines the order.
    return partitioned_df.groupBy(*join_keys, "_run").agg(
        *(first(side, True).alias(side) for side in ("old", "new"))
    )
