"""Parquet tables with a declared schema, and their write strategies.

Each table is a plain directory that any Parquet reader can load. Overwrites use Spark's dynamic partition overwrite:
new files are staged next to the old ones and swapped in on commit. A failed write therefore leaves the previous data
intact, and a table can be overwritten by a query that reads from it. Concurrent writers are not supported.
"""

import hashlib
import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    pmod,
    regexp_replace,
    sha2,
    shiftright,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.text import checksum
from tallyhouse.operators.conform import conform
from tallyhouse.operators.ordering import assign_keys_by_rank
from tallyhouse.operators.skew import fits_broadcast
from tallyhouse.sources import folders
from tallyhouse.sources.literals import create_empty_dataframe, create_dataframe
from tallyhouse.sources.schemas import LONG, ROW_ID, TEXT, build_schema

_TABLE = "table"


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table stored in its own directory under ``parent``. It reads as empty until the first write."""

    spark: SparkSession
    parent: str
    name: str
    schema: StructType

    @property
    def location(self) -> str:
        return f"{self.parent}/{self.name}"

    def exists(self) -> bool:
        return folders.exists(self.spark, self.location)

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        return self._scan(self.location, self.schema)

    def _scan(self, location: str, schema: StructType, **options: object) -> DataFrame:
        if not folders.exists(self.spark, location):
            return create_empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(location, **options)

    def _overwrite(self, location: str, rows: DataFrame, **options: object) -> int:
        """Overwrite a ``column=value`` partition directory with ``rows`` and return the row count.

        The count comes from the Parquet footers, since counting during the write would add a copy of every row.
        """
        parent, _, partition_dir = location.rpartition("/")
        column, value = partition_dir.split("=", 1)
        previous_files = set(self._scan(location, self.schema).inputFiles())
        _overwrite_partitions(
            conform(rows, self.schema).withColumn(column, lit(value)),
            parent,
            column,
            **options,
        )
        stored = self._scan(location, self.schema)
        if previous_files.issuperset(stored.inputFiles()):
            self._write_empty(location)
            return 0
        return stored.count()

    def _write_empty(self, location: str) -> None:
        """Truncate ``location`` explicitly, since a dynamic overwrite skips partitions with no rows."""
        create_empty_dataframe(self.spark, self.schema).write.parquet(
            location, "overwrite"
        )


class Table(StoredTable):
    """A table that is fully overwritten on each load."""

    @property
    def location(self) -> str:
        return f"{self.parent}/{_TABLE}={self.name}"

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, even if empty, and return the row count."""
        return self._overwrite(self.location, rows)


def overwrite_tables(
    tables: Sequence[Table], rows: DataFrame, table_name: Column
) -> None:
    """Overwrite tables that share a parent directory and schema in one pass, routing rows by ``table_name``."""
    observation = Observation()
    tagged = rows.select(*tables[0].schema.names, table_name.alias(_TABLE))
    _overwrite_partitions(
        tagged.observe(observation, collect_set(_TABLE).alias("names")),
        tables[0].parent,
        _TABLE,
    )
    for table in tables:
        if table.name not in observation.get["names"]:
            table.replace(create_empty_dataframe(table.spark, table.schema))


class PartitionedTable(StoredTable):
    """A table partitioned by a hidden column, whose partitions are overwritten independently."""

    partition: ClassVar[StructField]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions``."""
        rows = self._scan(self.location, StructType([*self.schema, self.partition]))
        filtered = (
            rows
            if partitions is None
            else rows.where(col(self.partition.name).isin(*partitions))
        )
        return filtered.drop(self.partition.name)

    def _location_of(self, partition_value: object) -> str:
        return f"{self.location}/{self.partition.name}={partition_value}"


class MicroBatchTable(PartitionedTable):
    """A streaming sink with one partition per micro-batch, which makes batch replays idempotent."""

    partition = StructField("batch", LONG)

    def append(self, batch_id: int, rows: DataFrame, **options: object) -> int:
        """Write one micro-batch with the given Parquet ``options`` and return the row count."""
        return self._overwrite(self._location_of(batch_id), rows, **options)

    def read_batches(self, batch_ids: Collection[int]) -> DataFrame:
        """Read the given micro-batches without listing the other partitions."""
        return self.spark.read.schema(self.schema).parquet(
            *map(self._location_of, batch_ids)
        )


class DerivedPartitionTable(PartitionedTable):
    """A table whose partition value is derived from each row's columns."""

    @property
    def part(self) -> Column:
        """The expression that computes a row's partition value."""
        raise NotImplementedError

    def parts_of(self, rows: DataFrame) -> set:
        """Return the distinct partition values of ``rows``."""
        return {
            partition_value
            for (partition_value,) in rows.select(self.part).distinct().collect()
        }

    def replace_parts(
        self, rows: DataFrame, partitions: Collection = (), clustered: bool = False
    ) -> int:
        """Overwrite the partitions present in ``rows``, truncate any other ``partitions``, and return bytes written.

        Unless the rows are already ``clustered`` by partition, they are rebalanced so that a small partition gets
        one file while a large one is still written by many tasks.
        """
        column = self.partition.name
        observation = Observation()
        tagged = conform(rows, self.schema).withColumn(column, self.part)
        output = tagged if clustered else tagged.hint("rebalance", column)
        _overwrite_partitions(
            output.observe(observation, collect_set(column).alias("parts")),
            self.location,
            column,
        )
        for value in set(partitions).difference(observation.get["parts"]):
            self._write_empty(self._location_of(value))
        return sum(
            folders.get_size_bytes(self.spark, self._location_of(value))
            for value in observation.get["parts"]
        )


class RunHistory(DerivedPartitionTable):
    """A history table partitioned by ``audit_run_id``, with a stable ``id`` per row and per-run overwrites.

    The run ID is stored in the data files, and the partition is named using its hash. Any string is therefore a
    valid run ID, it is never inferred as a number, and IDs that differ only in case never share a directory.

    The ``id`` high-water mark is saved to a small metadata file before the rows are written. IDs are therefore
    never reused, even those of overwritten rows, and only a failed write leaves a gap.
    """

    partition = StructField("run", TEXT)
    _UNSAFE_IN_NAMES = "[^A-Za-z0-9_-]"
    _LEGIBLE_LENGTH = 40
    _DIGEST_LENGTH = 24
    _NO_RUN = "none"
    _NUMBERING = "_numbering.json"

    @property
    def part(self) -> Column:
        prefix = substring(
            regexp_replace("audit_run_id", self._UNSAFE_IN_NAMES, ""),
            1,
            self._LEGIBLE_LENGTH,
        )
        digest = substring(sha2("audit_run_id", 256), 1, self._DIGEST_LENGTH)
        return coalesce(concat(prefix, lit("_"), digest), lit(self._NO_RUN))

    def has_run(self, run_id: str) -> bool:
        """Return whether the run has been written, even if it had no rows."""
        return folders.exists(self.spark, self._run_location(run_id))

    def read_run(self, run_id: str) -> DataFrame:
        """Read the rows of one run."""
        return self._scan(self._run_location(run_id), self.schema)

    def replace_run(
        self,
        run_id: str,
        rows: DataFrame,
        rank: Column | None = None,
        run_columns: Mapping[str, Column] | None = None,
    ) -> int:
        """Overwrite a run with ``rows``, even if empty, and return the row count.

        Rows get the next available IDs in ascending ``rank`` order. ``run_columns`` are extra columns that are
        constant for the run. They are added last to keep them out of the data materialized during ID assignment.
        """
        id_state = self._numbering()
        last_id = id_state.get("last_id", 0)
        with_ids, count = self._numbered(
            rows.drop("id"), lit(0) if rank is None else rank, last_id
        )
        if count:
            self._note(id_state | {"last_id": last_id + count})
        output = with_ids.withColumns(
            {**(run_columns or {}), "audit_run_id": lit(run_id)}
        )
        return self._overwrite(self._run_location(run_id), output)

    def import_runs(self, rows: DataFrame) -> None:
        """Import history from a previous installation, overwriting only the runs it contains.

        Rows with a null run ID are treated as one run. Each row keeps its ``id`` unless this table has already
        assigned IDs, in which case the imported IDs are offset to follow them.
        """
        min_id, max_id = rows.agg(F.min("id"), F.max("id")).first()
        if max_id is None:
            return
        id_state = self._numbering()
        offset = id_state.get(
            "import_shift", max(0, id_state.get("last_id", min_id - 1) + 1 - min_id)
        )
        self._note(
            {
                "import_shift": offset,
                "last_id": max(max_id + offset, id_state.get("last_id", max_id)),
            }
        )
        self.replace_parts(rows.withColumn("id", col("id") + offset))

    def as_sql(self) -> str:
        """Return a SQL subquery that lists the table's files on every execution.

        If the table has no files yet, an empty one is written so that the query resolves.
        """
        if not self.read().inputFiles():
            self._write_empty(self._location_of(self._NO_RUN))
        escaped_path = folders.qualify_path(self.spark, self.location).replace(
            "`", "``"
        )
        return f"(select {', '.join(self.schema.names)} from parquet.`{escaped_path}`)"

    def _numbered(
        self, rows: DataFrame, rank: Column, last_id: int
    ) -> tuple[DataFrame, int]:
        return assign_keys_by_rank(rows, "id", rank, last_id)

    def _run_location(self, run_id: str) -> str:
        prefix = re.sub(self._UNSAFE_IN_NAMES, "", run_id)[: self._LEGIBLE_LENGTH]
        digest = hashlib.sha256(run_id.encode()).hexdigest()[: self._DIGEST_LENGTH]
        return self._location_of(f"{prefix}_{digest}")

    def _numbering(self) -> dict[str, int]:
        return json.loads(
            folders.read_file(self.spark, self.location, self._NUMBERING) or "{}"
        )

    def _note(self, id_state: dict[str, int]) -> None:
        folders.write_file(
            self.spark, self.location, self._NUMBERING, json.dumps(id_state).encode()
        )


class SummaryHistory(RunHistory):
    """A run history with one row per run and table. Imported runs share a partition to avoid many small files."""

    _IMPORTED = "imported"

    @property
    def part(self) -> Column:
        return lit(self._IMPORTED)

    def has_run(self, run_id: str) -> bool:
        return super().has_run(run_id) or not self.read_run(run_id).isEmpty()

    def read_run(self, run_id: str) -> DataFrame:
        return (
            super()
            .read_run(run_id)
            .union(self._imported().where(col("audit_run_id") == run_id))
        )

    def replace_run(
        self,
        run_id: str,
        rows: DataFrame,
        rank: Column | None = None,
        run_columns: Mapping[str, Column] | None = None,
    ) -> int:
        count = super().replace_run(run_id, rows, rank, run_columns)
        imported = self._imported()
        is_replaced = col("audit_run_id").eqNullSafe(run_id)
        if not imported.where(is_replaced).isEmpty():
            self._overwrite(
                self._location_of(self._IMPORTED), imported.where(~is_replaced)
            )
        return count

    def import_runs(self, rows: DataFrame) -> None:
        """Import runs like :meth:`RunHistory.import_runs`, but replace all previously imported rows."""
        replaced_runs = (
            self.read()
            .select("audit_run_id")
            .intersect(rows.select("audit_run_id"))
            .dropna()
            .collect()
        )
        super().import_runs(rows)
        for (run_id,) in replaced_runs:
            if super().has_run(run_id):
                self._write_empty(self._run_location(run_id))

    def _numbered(
        self, rows: DataFrame, rank: Column, last_id: int
    ) -> tuple[DataFrame, int]:
        ranked = sorted(rows.select(rank, "*").collect(), key=lambda row: row[0])
        with_ids = [
            (row_id, *row[1:]) for row_id, row in enumerate(ranked, last_id + 1)
        ]
        return create_dataframe(
            self.spark, with_ids, build_schema(ROW_ID, rows.schema)
        ).coalesce(1), len(with_ids)

    def _imported(self) -> DataFrame:
        return self._scan(self._location_of(self._IMPORTED), self.schema)


@dataclass(frozen=True)
class KeyedTable(DerivedPartitionTable):
    """A table that is unique on ``keys`` and bucketed so that a merge rewrites only the affected buckets.

    ``bucket_of`` maps the first key to one of a bounded number of buckets. See :func:`bucket_by_hash` and
    :func:`bucket_by_range`.
    """

    keys: Sequence[str]
    bucket_of: Callable[[str], Column]

    partition = StructField("bucket", LONG)

    @property
    def part(self) -> Column:
        return self.bucket_of(self.keys[0]).cast("long")

    def merge(self, upserts: DataFrame, deletes: DataFrame | None = None) -> int:
        """Apply ``upserts``, delete the keys in ``deletes``, and return the bytes written.

        Keys must be unique across both DataFrames, and each is evaluated more than once. If the changed keys are
        small enough to broadcast, unchanged rows are written back to their buckets without a shuffle.
        """
        changed = upserts.select(*self.keys)
        if deletes is not None:
            changed = changed.union(deletes.select(*self.keys))
        buckets = self.parts_of(changed)
        is_small = fits_broadcast(changed)
        if not buckets:
            return 0
        unchanged = self.read(buckets).join(
            broadcast(changed) if is_small else changed, list(self.keys), "left_anti"
        )
        return self.replace_parts(
            unchanged.unionByName(conform(upserts, self.schema)),
            buckets,
            clustered=is_small,
        )

    def differing_buckets(self, old: DataFrame, new: DataFrame) -> set[int]:
        """Return the buckets that differ between two DataFrames with the same columns.

        Only per-bucket checksums are shuffled.
        """
        checksums = (
            old.unionByName(new).groupBy(self.part).agg(bit_xor(checksum(*old.columns)))
        )
        return {bucket for bucket, difference in checksums.collect() if difference}


def bucket_by_hash(num_buckets: int) -> Callable[[str], Column]:
    """Return a hash bucketing function that distributes keys of any type evenly."""
    return lambda key: pmod(xxhash64(key), lit(num_buckets))


def bucket_by_range(
    num_buckets: int = 1024, id_bits: int = 24
) -> Callable[[str], Column]:
    """Return a range bucketing function for increasing integer IDs.

    Ranges of 2^``id_bits`` IDs are assigned to buckets round-robin, so recent rows fall into only a few buckets.
    """
    return lambda key: pmod(shiftright(key, id_bits), lit(num_buckets))


def _overwrite_partitions(
    rows: DataFrame, path: str, partition_column: str, **options: object
) -> None:
    rows.write.options(partitionOverwriteMode="dynamic", **options).parquet(
        path, "overwrite", partition_column
    )
