"""Look up a record's previous versions when a new version arrives.

Storing full rows in Spark's state store would send all rows of a hot key to one task. The state therefore holds only
a count per key, which separates the few previously seen keys from the many new ones. The rows are written to Parquet
sorted by key hash, so a lookup can skip row groups that contain none of the requested hashes.

To limit the number of directories, batches are compacted like carries in a binary counter: two directories of equal
batch count merge into one. The layout depends only on Spark's batch ID, and a batch never overwrites data that its
own replay would read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod
from pyspark.sql.types import StructType

from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.schemas import INT, build_schema
from tallyhouse.sources.tables import MicroBatchTable

# A directory holding this many batches is never compacted again. Must be a power of two.
BATCHES_PER_FULL_FOLDER = 256

_BUCKETS = 1 << 16
_SMALL_ROW_GROUPS = {"parquet.block.size": 4 << 20}


def with_running_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union ``rows`` with a running ``total`` row for each duplicated key. Intended for update output mode."""
    return union_all(
        [rows, rows.groupBy(*keys).agg(count("*").alias("total")).where("total > 1")]
    )


def flag_new_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys in a micro-batch from :func:`with_running_key_counts`, with an ``is_new`` flag.

    A key is new if all of its rows so far are in this batch.
    """
    return batch.groupBy(*keys).agg(
        expr("count_if(total is null) = coalesce(max(total), 1) as is_new")
    )


class RecordHistory:
    """The history of a stream's rows, stored in the table ``name`` under ``folder``.

    ``schema`` must include ``id`` and ``record_key``; rows with a null key are not stored. ``condense`` compacts
    the history to the rows a job still needs, such as the latest version of each record.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        condense: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.schema, self.condense = schema, condense
        self.log = MicroBatchTable(
            spark, folder, name, build_schema(schema, bucket=INT)
        )
        self._bucket = pmod(F.hash("record_key"), lit(_BUCKETS))

    def track(self, rows: DataFrame) -> DataFrame:
        """Select the history columns and add the running key counts that :meth:`remember` expects."""
        return with_running_key_counts(rows.select(*self.schema.names), ["record_key"])

    def remember(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Write a micro-batch from :meth:`track` to the history.

        Return the incoming rows and the compacted prior history of their keys, which is ``None`` if all keys are new.
        """
        batch = materialize(batch)
        incoming = batch.where("total is null").select(*self.schema.names)
        history = (
            self._recall(batch.where("record_key is not null"), batch_id)
            if batch_id
            else None
        )

        dirs_before, dirs_after = (
            set(_get_batch_folders(num_batches))
            for num_batches in (batch_id, batch_id + 1)
        )
        rows = incoming.where("record_key is not null")
        if dirs_to_compact := dirs_before - dirs_after:
            rows = self.condense(
                rows.unionByName(self.log.read_batches(dirs_to_compact).drop("bucket"))
            )
        by_bucket = (
            rows.withColumn("bucket", self._bucket)
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket")
        )
        self.log.append(
            (dirs_after - dirs_before).pop(), by_bucket, **_SMALL_ROW_GROUPS
        )
        return incoming, history

    def search(self, record_keys: DataFrame, num_batches: int) -> DataFrame:
        """Return the stored rows for ``record_keys`` from the first ``num_batches`` micro-batches."""
        buckets = ", ".join(
            str(bucket)
            for (bucket,) in record_keys.select(self._bucket).distinct().collect()
        )
        candidates = self.log.read_batches(_get_batch_folders(num_batches)).where(
            f"bucket in ({buckets})"
        )
        return lookup(candidates, record_keys, "record_key", "left_semi").select(
            *self.schema.names
        )

    def _recall(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        seen_keys = materialize(
            flag_new_keys(batch, ["record_key"])
            .where("not is_new")
            .select("record_key")
        )
        return (
            None
            if seen_keys.isEmpty()
            else materialize(self.condense(self.search(seen_keys, batch_id)))
        )


def _get_batch_folders(num_batches: int) -> list[int]:
    """Return the directory IDs that hold ``num_batches`` batches: full ones, plus one per set bit of the remainder."""
    remainder = num_batches % BATCHES_PER_FULL_FOLDER
    full_dirs = range(BATCHES_PER_FULL_FOLDER, num_batches + 1, BATCHES_PER_FULL_FOLDER)
    return [
        *full_dirs,
        *(1 << bit for bit in range(remainder.bit_length()) if remainder >> bit & 1),
    ]
