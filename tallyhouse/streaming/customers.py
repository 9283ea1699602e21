"""Streaming upserts that maintain the latest version of each record."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entity import Entity
from tallyhouse.functions.text import normalize_business_id
from tallyhouse.operators.cleansing import cleanse
from tallyhouse.operators.rows import get_latest_per_key
from tallyhouse.operators.staging import stage
from tallyhouse.retail import CUSTOMERS
from tallyhouse.run import Run
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.schemas import ROW_ID, TEXT, TIME, build_schema
from tallyhouse.sources.tables import KeyedTable, bucket_by_hash
from tallyhouse.streaming.runner import StreamJob


class CurrentRecords(StreamJob):
    """Cleanses incoming rows and upserts them into a table with one row per case-insensitive business ID.

    The latest version is chosen by creation time rather than arrival order, so stale rows and replayed batches
    cause no writes. Each upsert rewrites its whole bucket, so set ``num_buckets`` to about one per million records.
    The bucket count cannot be changed once the table exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run: Run,
        entity: Entity = CUSTOMERS,
        num_buckets: int = 16,
    ) -> None:
        self.run, self.entity = run, entity
        schema = build_schema(
            build_schema(match_id=TEXT),
            ROW_ID,
            entity.typed_schema,
            data_quality_score=TEXT,
            created_timestamp=TIME,
        )
        self.table = KeyedTable(
            spark,
            folder,
            f"current_{entity.name}",
            schema,
            ["match_id"],
            bucket_by_hash(num_buckets),
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        match_id = normalize_business_id(self.entity.business_id).alias("match_id")
        cleansed = cleanse(
            stage(raw, self.entity, self.run),
            self.entity,
            self.run,
            "created_timestamp",
            match_id,
        )
        return cleansed.select(*self.table.schema.names)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(get_latest_per_key(batch, ["match_id"]))
        existing = self.table.read(self.table.parts_of(incoming)).join(
            incoming, "match_id", "left_semi"
        )
        existing_versions = existing.selectExpr(
            "match_id", "struct(created_timestamp, id) as held"
        )
        joined = incoming.join(existing_versions, "match_id", "left")
        self.table.merge(
            materialize(
                joined.where(
                    "held is null or struct(created_timestamp, id) > held"
                ).drop("held")
            )
        )
