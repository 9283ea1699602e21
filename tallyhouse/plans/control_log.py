"""The control log: one entry per stage execution."""

import io
import time
import uuid
from collections.abc import Callable
from dataclasses import astuple, dataclass, replace
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallyhouse.run import Run, utc_now
from tallyhouse.sources.folders import write_file
from tallyhouse.sources.literals import create_arrow_table
from tallyhouse.sources.tables import StoredTable

# Log entry statuses.
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"


@dataclass(frozen=True)
class _Entry:
    id: int
    process_name: str
    status: str
    start_time: datetime
    end_time: datetime | None
    records_processed: int
    error_message: str | None
    created_timestamp: datetime
    audit_run_id: str
    run_time: datetime
    audit_order: str | None

    def ended(self, status: str, **updates: object) -> "_Entry":
        return replace(
            self, status=status, end_time=max(self.start_time, utc_now()), **updates
        )


class ControlLog(StoredTable):
    """Stage execution log with one Parquet file per entry, so finishing a stage overwrites only its own entry.

    Entries are written without a Spark job, so failures are logged even when the cluster itself has failed.
    An entry's ``id`` is its start time in microseconds, which orders executions without reading the log.
    """

    def read(self) -> DataFrame:
        return self._scan(self.location, self.schema, recursiveFileLookup=True)

    def record(
        self,
        process_name: str,
        run: Run,
        stage_fn: Callable[[], int],
        audit_order: str | None = None,
    ) -> int:
        """Log the stage as RUNNING, call ``stage_fn``, then log the row count it returns or the error it raises.

        Errors are re-raised. If the application crashes, the entry stays RUNNING.
        """
        execution_id, now = uuid.uuid4().hex, utc_now()
        run_fields = (run.run_id, run.time, audit_order)
        entry = _Entry(
            time.time_ns() // 1000,
            process_name,
            RUNNING,
            now,
            None,
            0,
            None,
            now,
            *run_fields,
        )
        self._store(execution_id, entry)
        try:
            row_count = stage_fn()
        except Exception as error:
            self._store(
                execution_id,
                entry.ended(FAILED, error_message=str(error) or type(error).__name__),
            )
            raise
        self._store(execution_id, entry.ended(COMPLETED, records_processed=row_count))
        return row_count

    def import_entries(self, entries: DataFrame) -> int:
        """Import the log of an earlier installation, overwriting any previous import."""
        return self._overwrite(f"{self.location}/origin=imported", entries)

    def latest_per_stage(self) -> dict[str, Row]:
        """Return the latest entry for each stage run by this library, keyed by stage and ordered by start time."""
        if not self.exists():
            return {}
        native_entries = (
            self.read().where("audit_run_id is not null").drop("error_message")
        )
        latest = (
            native_entries.groupBy("process_name")
            .agg(F.max(struct("*")).alias("entry"))
            .select("entry.*")
        )
        return {
            entry.process_name: entry
            for entry in sorted(latest.collect(), key=lambda entry: entry.id)
        }

    def _store(self, execution_id: str, entry: _Entry) -> None:
        buffer = io.BytesIO()
        pq.write_table(create_arrow_table([astuple(entry)], self.schema), buffer)
        write_file(
            self.spark,
            self.location,
            f"execution-{execution_id}.parquet",
            buffer.getvalue(),
        )
