"""Fuzzy matching at edit distance 1, without comparing every pair of strings in a block."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, length, lit, sequence, xxhash64


def find_one_edit_pairs(
    df: DataFrame, key: str, text_col: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return key pairs ``a`` < ``b`` of rows that share ``blocking_keys`` and whose strings are at edit distance 1.

    An edit inserts, deletes or substitutes one code point. Rows must be unique on the blocking keys and text.

    Each string is indexed by itself and by each of its single-character deletions. Two strings are one edit
    apart if and only if deleting the same position gives the same variant, or one is a deletion variant of the
    other. Only near matches are therefore joined, regardless of block size.
    """
    position = explode(sequence(lit(0), length(text_col)))
    variant = expr(
        f"if(position = 0, {text_col}, overlay({text_col}, '', position, 1))"
    )
    indexed = df.withColumn("position", position).select(
        key, "position", *_wide_hash(*blocking_keys, variant)
    )
    left, right = (
        indexed.toDF(side, f"position_{side}", "high", "low") for side in "ab"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might otherwise broadcast one side.
    pairs = left.join(right.hint("merge"), ["high", "low"])
    return (
        pairs.where("a < b and (position_a in (position_b, 0) or position_b = 0)")
        .select("a", "b")
        .distinct()
    )


def _wide_hash(*columns: Column | str) -> list[Column]:
    """Return two independent 64-bit hashes, to avoid shuffling long strings once per character."""
    return [xxhash64(lit(seed), *columns).alias(f"_hash_{seed}") for seed in (1, 2)]
