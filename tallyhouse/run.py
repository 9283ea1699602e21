"""Metadata that identifies a pipeline run."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column

from tallyhouse.functions.dates import timestamp_ntz_literal

# The format of timestamp-based run IDs, and the default data source for staged rows.
RUN_ID_FORMAT = "%Y%m%d%H%M%S"
DEFAULT_DATA_SOURCE = "SOURCE_SYSTEM"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime truncated to seconds, matching all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class Run:
    """A pipeline run, with the ID that keys its quality history and the timestamp written to its rows.

    All rows in a run share one timestamp, so task retries and reruns write the same values.
    """

    run_id: str
    time: datetime
    data_source: str = DEFAULT_DATA_SOURCE

    def __post_init__(self) -> None:
        if not isinstance(self.run_id, str) or not self.run_id:
            raise ValueError(f"A run ID must be non-empty text, not {self.run_id!r}")
        if self.time.tzinfo is not None:
            raise ValueError(
                "A run's time is UTC without a zone; Run.at converts zoned times"
            )

    @classmethod
    def at(
        cls,
        time: datetime | None = None,
        run_id: str | None = None,
        data_source: str = DEFAULT_DATA_SOURCE,
    ) -> "Run":
        """Create a run at ``time`` (default: now). The ID defaults to that time in UTC as ``yyyyMMddHHmmss``."""
        time = time or utc_now()
        if time.tzinfo is not None:
            time = time.astimezone(timezone.utc).replace(tzinfo=None)
        return cls(
            time.strftime(RUN_ID_FORMAT) if run_id is None else run_id,
            time,
            data_source,
        )

    @property
    def timestamp(self) -> Column:
        """The run timestamp as a literal column."""
        return timestamp_ntz_literal(self.time)


# Default runs for the predefined jobs. Fixed timestamps keep their results reproducible.
DEFAULT_RUN = Run.at(datetime(2024, 1, 1))
DEFAULT_PRIOR_RUN = Run.at(datetime(2023, 12, 1))
DEFAULT_NEXT_RUN = Run.at(datetime(2024, 1, 2))
