"""Data skew handling, mainly for joins where one hot key, such as a walk-in account, dominates a table."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.functions.numbers import lookup_integer
from tallyhouse.operators.frequent import frequent_values
from tallyhouse.session import get_shuffle_partitions, compute_partition_count
from tallyhouse.sources.folders import materialize

# A key is hot if it fills a quarter of an average shuffle partition. It is split into salt buckets of a
# sixteenth of a partition each, so that buckets that collide in one partition cause little skew.
_HOT_KEYS_PER_PARTITION = 4
_SALT_BUCKETS_PER_PARTITION = 16

# Rarer keys are left to Spark's adaptive skew join. This also bounds the number of hot keys.
_MIN_HOT_KEY_FRACTION = 0.005

# Fraction of rows sampled to detect hot keys. The sample only affects salting; the join still sees every row.
_SAMPLE_FRACTION = 0.05

# Spark reads a table of this size in one or two tasks, although a much smaller split justifies its own task.
_SMALL_TABLE_BYTES = 8 << 20
_MIN_BYTES_PER_TASK = 400 << 10

# Approximate rows per block on each side, for keys that have many rows on both sides of a join.
_BLOCK_ROWS = 128

# Per-task limits on a hash join's build side, in file bytes or in rows. The hash table cannot spill to disk.
_MAX_HASH_BUILD_BYTES = 6 << 20
_MOST_HASHED_ROWS = 1 << 18

HotKeys = Mapping[int, int]


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``. Does not trigger a job."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``, by the test that Spark itself applies.

    The estimate starts from the sizes of the files read and gives no credit for filters or groupings.
    """
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_for_broadcast(table: DataFrame) -> DataFrame:
    """Materialize a table that Spark overestimates, e.g. after a selective filter, so that it may be broadcast."""
    return table if fits_broadcast(table) else materialize(table)


def find_duplicate_keys(
    rows: DataFrame, key: Column | str, count_col: str = "count"
) -> DataFrame:
    """Return duplicate keys with their counts. These stay broadcastable at far larger scale than the full key set."""
    return materialize_for_broadcast(
        rows.groupBy(key).agg(count("*").alias(count_col)).where(col(count_col) > 1)
    )


def repartition_small_table(
    rows: DataFrame, key: str = "id", max_bytes: int = _SMALL_TABLE_BYTES
) -> DataFrame:
    """Repartition a table by ``key`` if it is a single file so small that scanning it would leave most cores idle."""
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    needs_repartition = (
        size_bytes <= max_bytes and num_partitions > 2 and len(rows.inputFiles()) == 1
    )
    return rows.repartition(num_partitions, key) if needs_repartition else rows


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Map the hash of each hot key to the number of salt buckets it needs. Returns at most a few hundred keys."""
    return _sample_hot_keys(rows, {"key": xxhash64(*keys)})["key"]


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: HotKeys,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join on ``keys``, salting each hot key to distribute its rows across several tasks.

    Only the hot keys' rows in ``table`` are replicated, once per salt bucket. The salt is a hash of the
    ``spread_by`` columns rather than a random number, so task retries are deterministic.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copies made of the right side")
    if mismatched := [
        key for key in keys if dict(rows.dtypes)[key] != dict(table.dtypes)[key]
    ]:
        raise TypeError(
            f"Equal keys of different types hash differently; cast {', '.join(mismatched)} first"
        )
    key_hash = xxhash64(*keys)
    # The hash is part of the join key even without hot keys. This forces a new shuffle of a side that was
    # just grouped by the key, which the adaptive skew join needs before it will split a partition.
    left_salted_key = right_salted_key = key_hash
    if hot_keys:
        num_buckets = lookup_integer(key_hash, hot_keys, default=1)
        left_salted_key = key_hash.bitwiseXOR(pmod(xxhash64(*spread_by), num_buckets))
        table = table.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
        right_salted_key = key_hash.bitwiseXOR(col("_salt"))
    right = table.withColumn("_slot", right_salted_key).drop("_salt")
    return (
        rows.withColumn("_slot", left_salted_key)
        .join(right, ["_slot", *keys], how)
        .drop("_slot")
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("id",),
    keys_from: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
    even_keys: bool = False,
) -> DataFrame:
    """Perform ``rows.join(table, on, how)`` where the join keys in ``rows`` may be heavily skewed.

    ``table`` is broadcast if it is within the session's threshold. Otherwise one scan of the key columns detects
    the hot keys and the join is salted. If ``rows`` is expensive to compute, pass a cheaper DataFrame with the
    same keys as ``keys_from``. Passing known ``hot_keys`` skips the scan.

    Set ``even_keys`` only if ``table`` has no skewed keys. As long as its partitions are small, a shuffle hash
    join is then used, which avoids sorting either side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        # Without the hint, AQE may fall back to a shuffle that a later aggregation can reuse.
        return rows.join(broadcast(table), keys, how)
    if _fits_single_task(rows):
        return rows.join(table, keys, how)
    if hot_keys is None:
        hot_keys = find_hot_keys(rows if keys_from is None else keys_from, keys)
    if even_keys and estimate_size_bytes(
        table
    ) <= _MAX_HASH_BUILD_BYTES * get_shuffle_partitions(table.sparkSession):
        table = table.hint("shuffle_hash")
    return salted_join(rows, table, keys, how, hot_keys, spread_by)


def join_lookup_tables(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    spread_by: Sequence[str] = ("id",),
    keys_from: DataFrame | None = None,
    keys_repeat: bool = False,
) -> DataFrame:
    """Left join several lookup ``tables``, keyed by join column, detecting all hot keys in a single scan.

    Set ``keys_repeat`` if the tables may have hot keys of their own.
    """
    hashes = {
        key: xxhash64(key) for key, table in tables.items() if not fits_broadcast(table)
    }
    hot_keys = (
        _sample_hot_keys(rows if keys_from is None else keys_from, hashes)
        if hashes
        else {}
    )
    for key, table in tables.items():
        join_fn = lookup_all if keys_repeat else lookup
        rows = join_fn(
            rows, table, key, spread_by=spread_by, hot_keys=hot_keys.get(key)
        )
    return rows


def lookup_all(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    spread_by: Sequence[str] = ("id",),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Perform a left :func:`lookup` in a table that may itself be skewed, e.g. by a heavily duplicated master ID.

    A hot key's rows in ``table`` are split into buckets, and each matching row in ``rows`` is replicated per bucket.
    """
    table_hot_keys = {} if fits_broadcast(table) else find_hot_keys(table, [on])
    if not table_hot_keys:
        return lookup(
            rows, table, on, spread_by=spread_by, hot_keys=hot_keys, even_keys=True
        )
    num_buckets = lookup_integer(xxhash64(on), table_hot_keys, default=1)
    salted_table = table.withColumn(
        "_part", pmod(xxhash64(*table.columns), num_buckets)
    )
    # Safe to broadcast: all hot keys together have at most a fixed number of buckets per shuffle partition.
    buckets = salted_table.where(num_buckets > 1).select(on, "_part").distinct()
    replicated = rows.join(broadcast(buckets), on, "left").fillna({"_part": 0})
    return lookup(replicated, salted_table, [on, "_part"], spread_by=spread_by).drop(
        "_part"
    )


def shuffle_hash_join(
    rows: DataFrame, table: DataFrame, on: str, max_table_rows: int
) -> DataFrame:
    """Inner join two large, unskewed DataFrames, with enough partitions for each hash table to fit in memory.

    ``max_table_rows`` is an upper bound on the row count of ``table``, the build side.
    """
    if fits_broadcast(rows) or fits_broadcast(table):
        return rows.join(table, on)
    num_partitions = compute_partition_count(
        rows.sparkSession, max_table_rows, _MOST_HASHED_ROWS
    )
    return rows.repartition(num_partitions, on).join(
        table.repartition(num_partitions, on).hint("shuffle_hash"), on
    )


def join_in_blocks(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Perform a many-to-many inner join, balancing tasks by output rows rather than input rows.

    Each key's rows are split into blocks on both sides, and each pair of blocks can run in a separate task.
    Both DataFrames are read twice, and identical rows land in the same block.
    """
    sides = {"_left": left, "_right": right}
    keys = (rows.select(on, lit(side).alias("side")) for side, rows in sides.items())
    block_counts = (
        ceil(count_if(col("side") == side) / _BLOCK_ROWS).alias(side) for side in sides
    )
    multi_block_keys = materialize(
        DataFrame.union(*keys)
        .groupBy(on)
        .agg(*block_counts)
        .where("_left * _right > 1")
    )
    if multi_block_keys.isEmpty():
        return lookup(left, right, on, "inner", left.columns)

    def salt_side(this_side: str, other_side: str) -> DataFrame:
        rows = sides[this_side]
        with_counts = lookup(rows, multi_block_keys, on, spread_by=rows.columns).fillna(
            dict.fromkeys(sides, 1)
        )
        salted = with_counts.withColumn(
            this_side, pmod(xxhash64(*rows.columns), col(this_side))
        )
        replicated = salted.withColumn(
            other_side, explode(sequence(lit(0), col(other_side) - 1))
        )
        # An explicit partition count stops AQE from coalescing partitions that are small only before the join.
        return replicated.repartition(
            get_shuffle_partitions(rows.sparkSession), on, *sides
        )

    return (
        salt_side("_left", "_right")
        .join(salt_side("_right", "_left").hint("merge"), [on, *sides])
        .drop(*sides)
    )


def _sample_hot_keys(
    rows: DataFrame, hashes: Mapping[str, Column]
) -> dict[str, HotKeys]:
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    min_fraction = max(
        _MIN_HOT_KEY_FRACTION, 1 / (_HOT_KEYS_PER_PARTITION * num_partitions)
    )
    hot_keys: dict[str, dict[int, int]] = {name: {} for name in hashes}
    frequent = frequent_values(
        rows.sample(_SAMPLE_FRACTION, seed=0), hashes, min_fraction
    )
    for name, key_hash, key_count, total_count in frequent.collect():
        hot_keys[name][key_hash] = math.ceil(
            _SALT_BUCKETS_PER_PARTITION * num_partitions * key_count / total_count
        )
    return hot_keys


def _fits_single_task(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= _MIN_BYTES_PER_TASK and fits_broadcast(rows)
