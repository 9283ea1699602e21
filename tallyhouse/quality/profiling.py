"""Profile raw tables to measure data quality issues and the repairs that cleansing applies."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr, inline, lit, when

from tallyhouse.entity import Entity, Field
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import is_blank, normalize_business_id, shape_of
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import lookup, find_duplicate_keys
from tallyhouse.sources.folders import materialize

# Cleansing outcomes, in order: blank value defaulted, invalid value defaulted, valid value reformatted, no change.
REPAIR_OUTCOMES = ("filled", "replaced", "reformatted", "unchanged")


def unpivot_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot string-only tables into rows of ``table_name``, ``field_name`` and ``value``."""
    return union_all(
        df.unpivot([lit(name).alias("table_name")], df.columns, "field_name", "value")
        for name, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile missing values, padding, cardinality, lengths and mode for every column of string-only tables.

    All metrics are derived from value counts. Each column is scanned and aggregated separately, so a task
    holds only one column's values and needs no sort; the tables should therefore use a columnar format.
    Ties for the mode resolve to the first value in code point order.
    """
    metric_exprs = (
        "zeroifnull(sum(n)) as row_count",
        "zeroifnull(sum(if(value is null, n, 0))) as null_count",
        "zeroifnull(sum(if(value = '', n, 0))) as empty_count",
        "zeroifnull(sum(if(value != '' and trim(value) = '', n, 0))) as spaces_count",
        "zeroifnull(sum(if(trim(value) not in ('', value), n, 0))) as padded_count",
        "count(value) as distinct_values",
        "max(length(value)) as max_length",
        "zeroifnull(sum(n * length(value))) as total_length",
        "min_by(value, if(value is null, null, struct(-n, value))) as top_value",
        "zeroifnull(max(if(value is null, 0, n))) as top_count",
    )

    def profile_column(table_name: str, field_name: str) -> DataFrame:
        counts_df = (
            tables[table_name]
            .groupBy(col(field_name).alias("value"))
            .agg(expr("count(*) as n"))
        )
        key_columns = (
            lit(table_name).alias("table_name"),
            lit(field_name).alias("field_name"),
        )
        return counts_df.selectExpr(*metric_exprs).select(*key_columns, "*")

    return union_all(
        profile_column(name, field_name)
        for name, df in tables.items()
        for field_name in df.columns
    )


def profile_formats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's format patterns, such as ``$99.99``, with a row count and an example value."""
    by_format = unpivot_tables(tables).groupBy(
        "table_name", "field_name", shape_of("value").alias("shape")
    )
    return by_format.agg(count("*").alias("row_count"), F.min("value").alias("example"))


def compute_format_drift(
    prior_tables: Mapping[str, DataFrame], new_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute per-column format drift between ``prior_tables`` and ``new_tables``.

    ``drift`` is the total variation distance: the fraction of new values that would need a different format
    for the distributions to match. It is null if either side is empty. This detects changes such as a new
    source date format before cleansing silently replaces all the values with defaults.
    """
    keys = ["table_name", "field_name"]
    batches = {"earlier": prior_tables, "arrived": new_tables}
    counts_df = union_all(
        profile_formats(tables).withColumnRenamed("row_count", batch)
        for batch, tables in batches.items()
    )
    sum_exprs = [total(batch).alias(batch) for batch in batches]
    formats_df = materialize(
        counts_df.groupBy(*keys, "shape").agg(
            *sum_exprs, F.min("example").alias("example")
        )
    )
    totals_df = formats_df.groupBy(*keys).agg(
        F.sum("earlier").alias("earlier_rows"), F.sum("arrived").alias("new_rows")
    )
    metric_exprs = (
        "sum(abs(try_divide(arrived, new_rows) - try_divide(earlier, earlier_rows))) / 2 as drift",
        "sum(if(earlier = 0, arrived, 0)) as unseen_layout_rows",
        "min(if(earlier = 0, example, null)) as unseen_example",
    )
    # Safe to broadcast: the totals have only one row per declared column.
    return (
        formats_df.join(broadcast(totals_df), keys)
        .groupBy(*totals_df.columns)
        .agg(*map(expr, metric_exprs))
    )


def find_duplicate_ids(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Find duplicate business IDs. A ``version_count`` of 1 means all other business fields are identical."""
    keyed_df = raw_df.where(~is_blank(entity.business_id)).withColumn(
        "business_id", normalize_business_id(entity.business_id)
    )
    versions_df = (
        lookup(
            keyed_df,
            find_duplicate_keys(keyed_df, "business_id"),
            "business_id",
            "left_semi",
        )
        .groupBy("business_id", *entity.field_names[1:])
        .agg(
            *map(
                expr,
                ("count(*) as row_count", "min(id) as first_id", "max(id) as last_id"),
            )
        )
    )
    metric_exprs = (
        "sum(row_count) as row_count",
        "count(*) as version_count",
        "min(first_id) as first_id",
        "max(last_id) as last_id",
    )
    duplicates_df = versions_df.groupBy("business_id").agg(*map(expr, metric_exprs))
    return duplicates_df.select(lit(entity.name).alias("table_name"), "*")


def count_repairs(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Count the values that cleansing fills, replaces, reformats or leaves unchanged in each column.

    Unlike the audit, this includes every repair, such as defaulting a null city. Uses one scan and no joins.
    """
    outcomes_df = raw_df.where(~is_blank(entity.business_id)).select(
        *map(_classify_repair, entity.fields)
    )
    counts_df = outcomes_df.agg(
        array(*map(_count_outcomes, entity.field_names)).alias("fields")
    )
    return counts_df.select(lit(entity.name).alias("table_name"), inline("fields"))


@cache
def _classify_repair(field: Field) -> Column:
    value = col(field.name)
    parsed = field.repair.read(value).cast("string")
    filled, replaced, reformatted, unchanged = REPAIR_OUTCOMES
    outcome = (
        when(is_blank(value), filled)
        .when(parsed == value, unchanged)
        .when(parsed.isNull(), replaced)
    )
    return outcome.otherwise(reformatted).alias(field.name)


def _count_outcomes(name: str) -> Column:
    counts_sql = ", ".join(
        f"count_if({name} = '{outcome}') as {outcome}_count"
        for outcome in REPAIR_OUTCOMES
    )
    return expr(f"struct('{name}' as field_name, {counts_sql})")
