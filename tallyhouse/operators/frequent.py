"""Find frequent values (heavy hitters) in a single pass, without shuffling the raw values."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
)

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. Sixteen counters
# per potentially frequent value keep the error below a quarter of the requested share.
_COUNTERS_PER_VALUE = 16

# Per-partition sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def frequent_values(
    rows: DataFrame, columns: Mapping[str, Column], share: float
) -> DataFrame:
    """Find the values that occur in at least ``share`` of the rows, for each of several columns of the same type.

    Returns ``field_name``, ``key_value``, ``estimated_rows`` and the exact ``total_rows``. Every such
    value is included, values below half the share never are, and the estimation error is less than a
    quarter of the share.
    """
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(_COUNTERS_PER_VALUE / share)
    values = (
        struct(lit(name).alias("field_name"), value.alias("value"))
        for name, value in columns.items()
    )
    sketches = (
        rows.select(inline(array(*values)))
        .groupBy("field_name", spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(value, {num_counters}) as sketch"),
            count("*").alias("rows"),
        )
    )
    merged = sketches.groupBy("field_name").agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k}) as top"
        ),
        F.sum("rows").alias("total_rows"),
    )
    estimates = merged.select(
        "field_name", inline("top").alias("key_value", "estimated_rows"), "total_rows"
    )
    return estimates.where(col("estimated_rows") >= 0.75 * share * col("total_rows"))
