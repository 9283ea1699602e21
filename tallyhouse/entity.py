"""Declarative definitions of source tables.

An :class:`Entity` lists its fields and how each is trimmed, repaired, scored and audited. The
operators and warehouse schemas are all driven by this definition, so adding a source table
requires no new logic. :mod:`tallyhouse.retail` defines the four retail tables.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import StructType

from tallyhouse.operators.repairs import RepairRule
from tallyhouse.sources.schemas import ROW_ID, TEXT, TIME, build_schema

ColumnTransform = Callable[[Column], Column]

# Finding severities in ascending order, and the subset that blocks a record from being published.
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
SERIOUS_SEVERITIES = ("HIGH", "CRITICAL")


def unchanged(value: Column) -> Column:
    """Return the column unchanged (identity transform)."""
    return value


@dataclass(frozen=True)
class Verdict:
    """The issue type and severity of an audit finding."""

    issue_type: str
    severity: str

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"Severity must be one of {', '.join(SEVERITIES)}, not {self.severity!r}"
            )


@dataclass(frozen=True)
class AuditRule:
    """A rule that detects and classifies mismatches between staged and cleansed values.

    Values match if ``staged_form`` of the staged value equals ``cleansed_form`` of the cleansed value as a string.
    A null staged form never matches. The first entry in ``cases`` that matches the staged value sets the
    verdict, with ``verdict`` as the fallback. Staged values that satisfy ``exempt`` are never reported.
    """

    verdict: Verdict
    cases: tuple[tuple[ColumnTransform, Verdict], ...] = ()
    staged_form: ColumnTransform = unchanged
    cleansed_form: ColumnTransform = unchanged
    exempt: ColumnTransform | None = None


@dataclass(frozen=True, eq=False)
class Field:
    """A string column of a source table.

    ``trimmed`` fields are trimmed during staging. A row earns quality points when the staged value
    satisfies the ``scored`` predicate. ``refers_to`` marks a foreign key to that entity's business ID.
    """

    name: str
    repair: RepairRule
    trimmed: bool = False
    scored: ColumnTransform | None = None
    audit: AuditRule | None = None
    refers_to: "Entity | None" = None


@dataclass(frozen=True, eq=False)
class Entity:
    """A source table with a unique ``id``, string fields (business ID first) and ``created_timestamp``."""

    name: str
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        if not self.fields or len(set(self.field_names)) != len(self.fields):
            raise ValueError(
                f"Entity {self.name!r} needs at least one field, and no name twice"
            )

    def __getitem__(self, field_name: str) -> Field:
        return {field.name: field for field in self.fields}[field_name]

    @property
    def business_id(self) -> str:
        """The name of the business key column. Its values may be blank or duplicated."""
        return self.fields[0].name

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def audited_fields(self) -> list[Field]:
        return [field for field in self.fields if field.audit]

    @property
    def audited_columns(self) -> list[str]:
        """The columns read by field-level audit rules: the business ID and the audited fields."""
        return list(
            dict.fromkeys(
                [self.business_id, *(field.name for field in self.audited_fields)]
            )
        )

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.refers_to]

    @property
    def text_schema(self) -> StructType:
        """The schema of the fields as ingested, all strings."""
        return build_schema(**dict.fromkeys(self.field_names, TEXT))

    @property
    def typed_schema(self) -> StructType:
        """The schema of the fields after cleansing."""
        return build_schema(
            **{field.name: field.repair.data_type for field in self.fields}
        )

    @property
    def raw_schema(self) -> StructType:
        return build_schema(ROW_ID, self.text_schema, created_timestamp=TIME)

    @property
    def staging_schema(self) -> StructType:
        return build_schema(self.raw_schema, load_timestamp=TIME, data_source=TEXT)

    @property
    def ods_schema(self) -> StructType:
        return build_schema(
            ROW_ID,
            self.typed_schema,
            data_quality_score=TEXT,
            cleaning_status=TEXT,
            processed_timestamp=TIME,
        )
