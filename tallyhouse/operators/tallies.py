"""Finding counts by severity for each flagged record, keyed by ``table_name`` and lower-cased ``record_key``."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.entity import SEVERITIES, Entity, Field
from tallyhouse.operators.audit import (
    Layer,
    audit_foreign_key,
    select_audit_candidates,
    verdict_of,
)
from tallyhouse.operators.rows import union_all
from tallyhouse.session import map_concurrently

# Maps each severity to the name of its count column.
ISSUE_COUNTS = {severity: f"{severity.lower()}_issues" for severity in SEVERITIES}

_RECORD_KEY_COLUMNS = ("table_name", "record_key")


def tally_findings(findings: DataFrame) -> DataFrame:
    """Aggregate existing findings into per-record counts by severity."""
    return _sum_issue_counts(_to_severity_indicators(findings))


def tally_load(staged: Layer, master_tables: Layer) -> DataFrame:
    """Count the findings of auditing staged tables against their own cleansed rows, without generating them.

    ``master_tables`` are the cleansed tables that foreign keys reference. The number of findings is quadratic
    in the number of conflicting rows that share an ID, but counting them this way takes linear time.
    """

    def unpivot_candidates(entity: Entity) -> DataFrame:
        values = inline(array(*map(_build_comparison_values, entity.audited_fields)))
        candidates = select_audit_candidates(
            staged[entity], entity, entity.audited_fields
        )
        return candidates.select(
            lit(entity.name).alias("table_name"), "record_key", "record_rows", values
        )

    counts = [
        _to_severity_indicators(
            audit_foreign_key(df, master_tables[field.refers_to], entity, field.name)
        )
        for entity, df in staged.items()
        for field in entity.foreign_keys
    ]
    if audited_entities := [entity for entity in staged if entity.audited_fields]:
        spark = staged[audited_entities[0]].sparkSession
        counts.append(
            _count_mismatches(
                union_all(map_concurrently(spark, audited_entities, unpivot_candidates))
            )
        )
    return _sum_issue_counts(union_all(counts))


def finding_count() -> Column:
    """Return the ``finding_count`` column: a record's total findings across all severities."""
    return expr(" + ".join(ISSUE_COUNTS.values())).alias("finding_count")


def worst_severity_rank() -> Column:
    """Return the ``worst_rank`` column: the zero-based severity rank of a record's most severe finding."""
    ranks = (
        when(col(name) > 0, rank) for rank, name in enumerate(ISSUE_COUNTS.values())
    )
    return greatest(*ranks).alias("worst_rank")


def severity_from_rank(rank: Column) -> Column:
    """Return the severity for a rank produced by :func:`worst_severity_rank`."""
    return get(lit(list(SEVERITIES)), rank)


def _count_mismatches(values: DataFrame) -> DataFrame:
    """Count findings per staged value: its record's row count minus the rows whose normalized repair matches it."""
    stacked = values.where(
        "record_rows > 1 or staged_form is distinct from repaired_form"
    ).selectExpr(
        "*", "stack(2, false, staged_form, true, repaired_form) as (is_repair, form)"
    )
    count_exprs = (
        f"count_if(not is_repair and severity = '{severity}') * (record_rows - count_if(is_repair)) as {name}"
        for severity, name in ISSUE_COUNTS.items()
    )
    counts = stacked.groupBy(
        *_RECORD_KEY_COLUMNS, "record_rows", "field_name", "form"
    ).agg(*map(expr, count_exprs))
    return counts.where(greatest(*ISSUE_COUNTS.values()) > 0).select(
        *_RECORD_KEY_COLUMNS, *ISSUE_COUNTS.values()
    )


def _to_severity_indicators(findings: DataFrame) -> DataFrame:
    indicators = (
        f"if(severity_level = '{severity}', 1L, 0L) as {name}"
        for severity, name in ISSUE_COUNTS.items()
    )
    return findings.selectExpr(
        "table_name", "lower(record_id) as record_key", *indicators
    )


def _sum_issue_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_RECORD_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ISSUE_COUNTS.values())
    )


@cache
def _build_comparison_values(field: Field) -> Column:
    """Build a struct of the staged and repaired values as the audit compares them. Severity is null if exempt."""
    rule = field.audit
    value = col(field.name)
    severity = verdict_of(field, "severity")
    return struct(
        lit(field.name).alias("field_name"),
        rule.staged_form(value).alias("staged_form"),
        rule.cleansed_form(field.repair.apply(value).cast("string")).alias(
            "repaired_form"
        ),
        (when(~rule.exempt(value), severity) if rule.exempt else severity).alias(
            "severity"
        ),
    )
