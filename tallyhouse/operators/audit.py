"""Data-quality audit that compares staged and cleansed rows field by field.

A staged row is compared with *every* cleansed row that has its business ID, so differences between rows
that share an ID become findings. The cleansed side may come from the same load or an earlier one.

Unskewed keys use a plain join. For skewed keys, the cleansed rows are first deduplicated into distinct
versions with row counts, and each finding is replicated by that count at the end. A million duplicates
of one transaction therefore cost a million comparisons, not a million squared. Keys with many distinct
versions are joined in blocks.
"""

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.entity import Entity, Field, Verdict
from tallyhouse.functions.text import is_present, normalize_business_id
from tallyhouse.operators.repairs import repair_columns
from tallyhouse.operators.rows import repeat_rows, union_all
from tallyhouse.operators.skew import (
    fits_broadcast,
    join_in_blocks,
    shuffle_hash_join,
    lookup,
    find_duplicate_keys,
    materialize_for_broadcast,
)
from tallyhouse.run import Run
from tallyhouse.session import map_concurrently
from tallyhouse.sources.folders import materialize

Layer = Mapping[Entity, DataFrame]

# Labels for orphaned foreign keys, and the process name recorded on findings.
ORPHAN = Verdict("REFERENTIAL_MISMATCH", "CRITICAL")
NOT_FOUND_PREFIX = "NOT_FOUND_IN_ODS_"
AUDITED_PROCESS = "STAGING_TO_ODS"

# A key is skewed if its staged and cleansed rows together exceed this count.
CROWDED_ROWS = 256


def audit(staged: Layer, cleansed: Layer, same_load: bool = False) -> DataFrame:
    """Run the field and foreign key checks on all staged tables and return their findings.

    ``cleansed`` needs a table for each staged entity and each entity it references. Set ``same_load`` only
    if it was built from exactly these staged rows; this enables the cheaper :func:`audit_repairs`.
    """
    checks = [(entity, None) for entity in staged if entity.audited_fields]
    checks += [(entity, field) for entity in staged for field in entity.foreign_keys]

    def run_check(check: tuple[Entity, Field | None]) -> DataFrame:
        entity, foreign_key = check
        if foreign_key:
            return audit_foreign_key(
                staged[entity],
                cleansed[foreign_key.refers_to],
                entity,
                foreign_key.name,
            )
        if same_load:
            return audit_repairs(staged[entity], entity)
        return audit_fields(staged[entity], cleansed[entity], entity)

    spark = next(iter(staged.values())).sparkSession
    return union_all(map_concurrently(spark, checks, run_check))


def audit_metadata_columns(run: Run) -> dict[str, Column]:
    """Return the audit table columns shared by all findings of ``run``."""
    return {
        "audit_run_id": lit(run.run_id),
        "audit_timestamp": run.timestamp,
        "process_name": lit(AUDITED_PROCESS),
    }


def audit_fields(
    staged: DataFrame,
    cleansed: DataFrame,
    entity: Entity,
    fields: Sequence[Field] | None = None,
) -> DataFrame:
    """Join staged and cleansed rows on business ID and return one finding per mismatched field of each pair.

    All of the entity's rules, or those of ``fields``, share a single join. An optional ``copies`` column
    on either side gives the number of rows that each row represents.
    """
    fields = fields or entity.audited_fields
    record_key = normalize_business_id(entity.business_id).alias("record_key")
    cleansed_columns = (
        col(field.name).alias(_cleansed_column_name(field)) for field in fields
    )
    sides = (
        _select_audited_records(
            staged, entity, fields, record_key, _copy_count(staged).alias("copies")
        ),
        cleansed.select(
            "id", record_key, *cleansed_columns, _copy_count(cleansed).alias("copies")
        ),
    )
    cleansed_count = cleansed.count()
    if not cleansed_count:
        return _audit_unskewed_keys(*sides, entity, fields, cleansed_count).limit(0)
    # Shuffle only hashes to detect skew. A hash collision merely sends an unskewed key down the skewed path.
    key_hash = xxhash64("record_key").alias("key_hash")
    key_counts = (
        union_all(side.select(key_hash, "copies") for side in sides)
        .groupBy("key_hash")
        .sum("copies")
    )
    skewed_keys = materialize_for_broadcast(
        key_counts.where(col("sum(copies)") > CROWDED_ROWS).select("key_hash")
    )

    def filter_by_skew(how: str) -> list[DataFrame]:
        return [
            lookup(side.select("*", key_hash), skewed_keys, "key_hash", how).drop(
                "key_hash"
            )
            for side in sides
        ]

    if skewed_keys.isEmpty():
        return _audit_unskewed_keys(*sides, entity, fields, cleansed_count)
    unskewed_findings = _audit_unskewed_keys(
        *filter_by_skew("left_anti"), entity, fields, cleansed_count
    )
    return unskewed_findings.union(
        _audit_skewed_keys(*filter_by_skew("left_semi"), entity, fields)
    )


def audit_repairs(
    staged: DataFrame, entity: Entity, fields: Sequence[Field] | None = None
) -> DataFrame:
    """Run :func:`audit_fields` on staged rows against their own repaired values.

    A large table is first filtered with :func:`select_audit_candidates`, so its clean majority is never paired.
    """
    fields = fields or entity.audited_fields
    records = _select_audited_records(staged, entity, fields)
    if not fits_broadcast(records):
        records = materialize(
            select_audit_candidates(records, entity, fields).select(*records.columns)
        )
    repaired = repair_columns(records, {field.name: field.repair for field in fields})
    return audit_fields(records, repaired, entity, fields)


def select_audit_candidates(
    staged: DataFrame, entity: Entity, fields: Sequence[Field]
) -> DataFrame:
    """Return the staged rows that can produce a finding within their own load.

    These rows have a duplicate business ID or differ from their repaired values. The result includes
    ``record_key`` and its row count, ``record_rows``.
    """
    records = _select_audited_records(staged, entity, fields).withColumn(
        "record_key", normalize_business_id(entity.business_id)
    )
    duplicate_keys = find_duplicate_keys(records, "record_key", "record_rows")
    is_candidate = reduce(
        or_, map(_is_repair_mismatch, fields), isnotnull("record_rows")
    )
    return (
        lookup(records, duplicate_keys, "record_key", even_keys=True)
        .where(is_candidate)
        .fillna({"record_rows": 1})
    )


def audit_foreign_key(
    staged: DataFrame, parent_rows: DataFrame, entity: Entity, field_name: str
) -> DataFrame:
    """Return one finding per staged row whose foreign key is not in ``parent_rows``. Blank keys never match."""
    parent_entity = entity[field_name].refers_to
    parent_keys = parent_rows.select(
        normalize_business_id(parent_entity.business_id).alias("master_key")
    ).distinct()
    references = staged.withColumn("master_key", normalize_business_id(field_name))
    orphans = lookup(references, parent_keys, "master_key", "left_anti", even_keys=True)
    return orphans.select(
        *_record_columns(entity),
        lit(field_name).alias("field_name"),
        lit(ORPHAN.issue_type).alias("issue_type"),
        col(field_name).alias("original_value"),
        lit(NOT_FOUND_PREFIX + parent_entity.name.upper()).alias("cleaned_value"),
        lit(ORPHAN.severity).alias("severity_level"),
    )


@cache
def verdict_of(field: Field, part: Literal["issue_type", "severity"]) -> Column:
    """Return the issue type or severity of a finding in ``field``, based on its staged value."""
    case_expr = lit(getattr(field.audit.verdict, part))
    for predicate, verdict in reversed(field.audit.cases):
        case_expr = when(predicate(col(field.name)), getattr(verdict, part)).otherwise(
            case_expr
        )
    return case_expr


def _audit_unskewed_keys(
    staged: DataFrame,
    cleansed: DataFrame,
    entity: Entity,
    fields: Sequence[Field],
    cleansed_count: int,
) -> DataFrame:
    versions = cleansed.drop("id").withColumnRenamed("copies", "version_rows")
    pairs = shuffle_hash_join(staged, versions, "record_key", cleansed_count)
    return _explode_copies(_extract_findings(pairs, entity, fields)).drop("id")


def _audit_skewed_keys(
    staged: DataFrame, cleansed: DataFrame, entity: Entity, fields: Sequence[Field]
) -> DataFrame:
    """Audit skewed keys. Only findings with many copies are shuffled, to spread their replication across tasks."""
    versions = cleansed.groupBy("record_key", *map(_cleansed_column_name, fields)).agg(
        F.sum("copies").alias("version_rows")
    )
    findings = _extract_findings(
        join_in_blocks(materialize(staged), materialize(versions), "record_key"),
        entity,
        fields,
    )
    has_many_copies = col("copies") > CROWDED_ROWS
    replicated = repeat_rows(
        findings.where(has_many_copies), "copies", spread_by=["id", "cleaned_value"]
    )
    return (
        _explode_copies(findings.where(~has_many_copies)).union(replicated).drop("id")
    )


def _extract_findings(
    pairs: DataFrame, entity: Entity, fields: Sequence[Field]
) -> DataFrame:
    has_finding = reduce(
        or_,
        (_is_mismatch(field, col(_cleansed_column_name(field))) for field in fields),
    )
    candidates = pairs.where(has_finding).withColumn(
        "found", explode(array(*map(_finding_struct, fields)))
    )
    copies = (col("copies") * col("version_rows")).alias("copies")
    return candidates.where(isnotnull("found")).select(
        "id", *_record_columns(entity), "found.*", copies
    )


def _explode_copies(findings: DataFrame) -> DataFrame:
    return findings.selectExpr(
        "*", "explode(array_repeat(true, int(copies))) as _copy"
    ).drop("copies", "_copy")


def _select_audited_records(
    staged: DataFrame, entity: Entity, fields: Sequence[Field], *extra_columns: Column
) -> DataFrame:
    """Select the audited columns, dropping rows without a business ID as cleansing does."""
    columns = dict.fromkeys(
        ["id", entity.business_id, *(field.name for field in fields)]
    )
    return staged.where(is_present(col(entity.business_id))).select(
        *columns, *extra_columns
    )


def _copy_count(rows: DataFrame) -> Column:
    return col("copies") if "copies" in rows.columns else lit(1)


def _is_mismatch(field: Field, cleaned: Column) -> Column:
    rule, original = field.audit, col(field.name)
    differs = ~rule.staged_form(original).eqNullSafe(
        rule.cleansed_form(cleaned.cast("string"))
    )
    return differs & ~rule.exempt(original) if rule.exempt else differs


@cache
def _is_repair_mismatch(field: Field) -> Column:
    return _is_mismatch(field, field.repair.apply(col(field.name)))


def _cleansed_column_name(field: Field) -> str:
    return f"_cleansed_{field.name}"


@cache
def _record_columns(entity: Entity) -> tuple[Column, Column]:
    return lit(entity.name).alias("table_name"), col(entity.business_id).alias(
        "record_id"
    )


@cache
def _finding_struct(field: Field) -> Column:
    """Build the finding struct for ``field``, or null where the staged and cleansed values match."""
    cleaned = col(_cleansed_column_name(field))
    finding = struct(
        lit(field.name).alias("field_name"),
        verdict_of(field, "issue_type").alias("issue_type"),
        col(field.name).alias("original_value"),
        cleaned.cast("string").alias("cleaned_value"),
        verdict_of(field, "severity").alias("severity_level"),
    )
    return when(_is_mismatch(field, cleaned), finding)
