"""Streaming jobs that stage, cleanse, audit and load transactions. All output tables are append-only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif

from tallyhouse.entity import Entity
from tallyhouse.functions.text import normalize_business_id
from tallyhouse.operators.audit import Layer, audit, audit_fields
from tallyhouse.operators.cleansing import cleanse
from tallyhouse.operators.conform import conform
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import lookup
from tallyhouse.operators.staging import stage
from tallyhouse.plans.star import SALE_WITH_SOURCE_ID, sourced_facts
from tallyhouse.retail import TRANSACTIONS
from tallyhouse.run import Run
from tallyhouse.sources.schemas import FINDING, LONG, ROW_ID, TEXT, build_schema
from tallyhouse.sources.tables import MicroBatchTable
from tallyhouse.streaming.recall import (
    RecordHistory,
    flag_new_keys,
    with_running_key_counts,
)
from tallyhouse.streaming.runner import StreamJob


class CleansedFeed(StreamJob):
    """Stages, cleanses and scores each incoming row, and appends it to the cleansed table exactly once."""

    def __init__(
        self, spark: SparkSession, folder: str, run: Run, entity: Entity = TRANSACTIONS
    ) -> None:
        self.run, self.entity = run, entity
        self.table = MicroBatchTable(
            spark, folder, f"ods_{entity.name}", entity.ods_schema
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        return cleanse(stage(raw, self.entity, self.run), self.entity, self.run)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, batch)


class FactFeed(StreamJob):
    """Appends incoming transactions to the sales fact table, looking up their keys in the static dimensions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run: Run,
        dim_customer: DataFrame,
        dim_product: DataFrame,
    ) -> None:
        self.run = run
        self.dimensions = (dim_customer, dim_product)
        self.table = MicroBatchTable(spark, folder, "fact_sales", SALE_WITH_SOURCE_ID)

    def prepare(self, raw: DataFrame) -> DataFrame:
        return cleanse(stage(raw, TRANSACTIONS, self.run), TRANSACTIONS, self.run)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, sourced_facts(batch, *self.dimensions))


class StreamDeduplicator(StreamJob):
    """Stages a stream and deduplicates it on all staged fields, keeping the first occurrence.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Counting allows partial aggregation, so
    each task emits one row per key. A row is new if all of its occurrences so far are in the current batch.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, run: Run, entity: Entity = TRANSACTIONS
    ) -> None:
        self.run, self.entity = run, entity
        self.table = MicroBatchTable(
            spark, folder, f"unique_{entity.name}", entity.text_schema
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        staged = stage(raw, self.entity, self.run).select(*self.entity.field_names)
        return with_running_key_counts(staged, self.entity.field_names)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(
            batch_id, flag_new_keys(batch, self.entity.field_names).where("is_new")
        )


class LiveAudit(StreamJob):
    """Audits incoming rows for invalid values, foreign key violations and conflicts, and appends the findings.

    Two rows with the same business ID are compared in both directions, in the batch where the later one arrives.
    ``masters`` holds the cleansed tables that the foreign keys reference.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run: Run,
        masters: Layer,
        entity: Entity = TRANSACTIONS,
    ) -> None:
        self.run = run
        self.masters = masters
        self.entity = entity
        self.table = MicroBatchTable(spark, folder, f"findings_{entity.name}", FINDING)
        history_schema = build_schema(
            ROW_ID, entity.text_schema, record_key=TEXT, copies=LONG
        )
        self.memory = RecordHistory(
            spark, folder, f"audited_{entity.name}", history_schema, self._count_copies
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        staged = stage(raw, self.entity, self.run)
        # An ID that is empty after trimming gets a null key, so the row has no history to compare against.
        record_key = nullif(normalize_business_id(self.entity.business_id), lit(""))
        return self.memory.track(
            staged.withColumns({"record_key": record_key, "copies": lit(1)})
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        entity = self.entity
        incoming, history = self.memory.remember(batch, batch_id)
        findings = [audit({entity: incoming}, self.masters, same_load=True)]
        if history is not None:
            matched = lookup(
                incoming,
                history.select("record_key").distinct(),
                "record_key",
                "left_semi",
            )
            for staged, reference in ((matched, history), (history, matched)):
                findings.append(
                    audit_fields(
                        staged, cleanse(reference, entity, self.run, "copies"), entity
                    )
                )
        self.table.append(batch_id, union_all(findings))

    def _count_copies(self, rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy("record_key", *self.entity.audited_columns)
        return conform(
            grouped.agg(F.min("id").alias("id"), F.sum("copies").alias("copies")),
            self.memory.schema,
        )
