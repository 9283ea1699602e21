"""Streaming file source and the base class for jobs that resume from a checkpoint."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, concat_ws, expr, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tallyhouse.entity import Entity
from tallyhouse.retail import TRANSACTIONS
from tallyhouse.sources.folders import scratch_scope
from tallyhouse.sources.schemas import LONG, TEXT, TIME
from tallyhouse.sources.tables import StoredTable

# State holds a row for every transaction ever seen, so keep it on disk in RocksDB unless the session overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Per-type sentinel values returned when a column is missing from a file. They never occur in source data.
_NULL_SENTINELS = {
    LONG: "null",
    TEXT: r"'\u0000absent\u0000'",
    TIME: "timestamp_ntz'1600-02-29 01:02:03.456789'",
}


def read_raw_stream(
    spark: SparkSession,
    input_dir: str,
    entity: Entity,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``input_dir`` using the entity's raw schema.

    A file with a missing column fails its micro-batch, so cleansing never fills an entire column with defaults. The
    stream can resume once a complete file is redelivered under the same name.
    """
    sentinels = {
        field.name: _NULL_SENTINELS[field.dataType] for field in entity.raw_schema
    }
    schema = StructType(
        [
            StructField(
                f.name, f.dataType, metadata={"EXISTS_DEFAULT": sentinels[f.name]}
            )
            for f in entity.raw_schema
        ]
    )
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    rows = (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)
    missing = concat_ws(
        ", ",
        *(
            when(col(name).eqNullSafe(expr(sql)), name)
            for name, sql in sentinels.items()
        ),
    )
    error_message = concat(
        "_metadata.file_path", lit(" lacks the declared columns "), missing
    )
    validated = rows.where(assert_true(missing == "", error_message).isNull())
    return validated.select(
        *(col(name).alias(name, metadata={"checked": True}) for name in sentinels)
    )


class StreamJob(ABC):
    """Base class for jobs that maintain ``table`` from a stream of raw ``entity`` rows.

    The checkpoint is stored under the table's parent directory.
    """

    output_mode: ClassVar[str] = "append"
    entity: Entity = TRANSACTIONS
    table: StoredTable

    def arrivals(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the job's input stream from the Parquet files under ``input_dir``."""
        return read_raw_stream(
            self.table.spark, input_dir, self.entity, files_per_batch
        )

    @abstractmethod
    def prepare(self, raw: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch. Must be idempotent, since Spark replays interrupted batches."""

    def start(self, raw: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it processes
        all available data and terminates.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(raw.sparkSession):
                self.store(batch, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(raw)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _apply_default_settings(raw.sparkSession, STATE_DEFAULTS):
            return writer.start(
                checkpointLocation=f"{self.table.parent}/_progress/{self.table.name}"
            )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset Spark configs. A query started in this context keeps its own copy."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
