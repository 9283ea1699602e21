"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14


def build_hll_sketch(values: Column | str) -> Column:
    """Aggregate non-null integers into a HyperLogLog sketch. Hash strings first, since empty strings are skipped."""
    return hll_sketch_agg(values, _HLL_PRECISION)
