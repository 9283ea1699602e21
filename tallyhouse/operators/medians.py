"""Exact medians per key, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull

from tallyhouse.operators.ordering import (
    sum_following,
    sum_preceding,
    with_running_aggregates,
)


def compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the ``lower_median``, ``upper_median`` and ``value_count`` of each key's non-null values.

    The two medians are equal for an odd count. Spark's exact percentile holds all values of a key in one
    task's memory; this instead counts each distinct value and computes cumulative counts across partitions.
    """
    counts = (
        rows.where(isnotnull(column))
        .groupBy(*keys, column)
        .agg(count("*").alias("_equal"))
    )
    cumulative = with_running_aggregates(
        counts,
        keys,
        [column],
        _below=sum_preceding("_equal"),
        _above=sum_following("_equal"),
    )
    median_rows = cumulative.where("abs(_below - _above) <= _equal")
    return median_rows.groupBy(*keys).agg(
        F.min(column).alias("lower_median"),
        F.max(column).alias("upper_median"),
        F.max(expr("_below + _equal + _above")).alias("value_count"),
    )
