"""Row-level DataFrame utilities."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_xor,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from tallyhouse.functions.text import checksum
from tallyhouse.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 1 << 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def checksums_differ(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames of unique rows differ. Compares checksums to avoid shuffling rows."""
    return bool(
        left.unionByName(right).agg(bit_xor(checksum(*left.columns))).first()[0]
    )


def repeat_rows(
    df: DataFrame, count_col: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row by the positive count in ``count_col``, then drop that column.

    Copies are generated in chunks to avoid holding a large array in memory. If ``spread_by`` names columns that
    identify a row, the chunks are repartitioned first, so that one row's copies are generated by many tasks.
    """
    chunks = df.withColumn(
        "_due", explode(sequence(count_col, lit(1), lit(-_COPIES_PER_CHUNK)))
    )
    if spread_by:
        chunks = chunks.repartition(
            get_shuffle_partitions(df.sparkSession), *spread_by, "_due"
        )
    size = least(col("_due"), lit(_COPIES_PER_CHUNK)).cast("int")
    return chunks.withColumn("_copy", explode(array_repeat(lit(True), size))).drop(
        count_col, "_due", "_copy"
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``created_timestamp`` (null is oldest), breaking ties by highest ``id``.

    Uses an aggregation instead of a window, so each task shuffles only one candidate per key however many
    rows share it. ``aggregates`` are computed over all rows of the key and appended as extra columns.
    """
    order_cols = ["created_timestamp", "id"]
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_newest"), *aggregates
    )
    columns = [name if name in keys else f"_newest.{name}" for name in df.columns]
    return latest.select(*columns, *latest.columns[len(keys) + 1 :])
