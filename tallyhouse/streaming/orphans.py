"""Track orphan sales, recorded before their customer or product, across sales and master data streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, isnull, lit, struct, when

from tallyhouse.entity import Entity
from tallyhouse.functions.text import is_blank, normalize_business_id
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import lookup
from tallyhouse.retail import SALES_ENTITIES, TRANSACTIONS
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.schemas import ROW_ID, TEXT, TIME, build_schema
from tallyhouse.sources.tables import KeyedTable, bucket_by_range
from tallyhouse.streaming.runner import StreamJob, read_raw_stream

# Orphan case statuses.
OPEN = "OPEN"
RESOLVED = "RESOLVED"

ORPHAN_CASE = build_schema(
    ROW_ID,
    field_name=TEXT,
    reference_id=TEXT,
    created_timestamp=TIME,
    status=TEXT,
    resolved_timestamp=TIME,
)

_REFERENCE_COLUMNS = ["field_name", "reference_id"]


class OrphanCases(StreamJob):
    """Tracks a case for each foreign key of a sale that has no master row created at or before the sale.

    A case stays open until a master row created after the sale resolves it. It is deleted if a late-arriving master
    row was created at or before the sale. Null timestamps sort first. The streaming state holds only the earliest
    creation timestamp per master ID.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark,
            folder,
            "orphan_cases",
            ORPHAN_CASE,
            ["id", "field_name"],
            bucket_by_range(),
        )

    def arrivals(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``customers``, ``products`` and ``transactions`` as one stream with a row per master ID occurrence."""

        def read_references(entity: Entity) -> DataFrame:
            keys = [field.name for field in entity.foreign_keys] or [entity.business_id]
            structs = (
                struct(
                    lit(key).alias("field_name"),
                    normalize_business_id(key).alias("reference_id"),
                )
                for key in keys
            )
            rows = read_raw_stream(
                self.table.spark, f"{input_dir}/{entity.name}", entity, files_per_batch
            )
            return rows.where(~is_blank(entity.business_id)).select(
                "id",
                inline(array(*structs)),
                "created_timestamp",
                lit(entity is TRANSACTIONS).alias("is_sale"),
            )

        return union_all(map(read_references, SALES_ENTITIES)).where(
            "reference_id != ''"
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        earliest = F.min(when(~col("is_sale"), struct("created_timestamp"))).alias(
            "earliest"
        )
        return union_all(
            [
                raw.where("is_sale"),
                raw.groupBy(*_REFERENCE_COLUMNS)
                .agg(earliest)
                .where("earliest is not null"),
            ]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        master_keys = batch.where("earliest is not null").select(
            *_REFERENCE_COLUMNS, "earliest"
        )
        is_orphan = expr("earliest is null or earliest > struct(created_timestamp)")
        new_cases = lookup(
            batch.where("is_sale").drop("earliest"), master_keys, _REFERENCE_COLUMNS
        ).where(is_orphan)
        updated_cases = lookup(
            self.table.read(), master_keys, _REFERENCE_COLUMNS, "inner"
        ).where(
            (col("status") == OPEN)
            | expr("resolved_timestamp is distinct from earliest.created_timestamp")
        )
        status_columns = {
            "status": when(isnull("earliest"), OPEN).when(is_orphan, RESOLVED),
            "resolved_timestamp": col("earliest.created_timestamp"),
        }
        changes = materialize(
            union_all([new_cases, updated_cases])
            .withColumns(status_columns)
            .select(*ORPHAN_CASE.names)
        )
        self.table.merge(
            changes.where("status is not null"), deletes=changes.where("status is null")
        )
