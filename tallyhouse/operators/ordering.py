"""Row numbers and running aggregates that never move a whole table, or a skewed key, into one task.

Each operator splits the ordered rows into partitions, computes within each partition, and then adds the
other partitions' contributions from a small table of per-partition summaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import lookup_integer, total
from tallyhouse.operators.skew import materialize_for_broadcast
from tallyhouse.session import compute_partition_count
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.literals import create_dataframe

_PARTITION_ID = "_slice"
_ID_RANGE = "_id_range"
_POSITION = "_position"
_OFFSET = "_offset"

# Surrogate keys are assigned in partitions of 2^14 consecutive source IDs, provided none exceeds the row limit.
_ID_BITS_PER_PARTITION = 14
MOST_SLICE_ROWS = 1 << 18

# Approximate bounds on the rows sorted by a task that numbers a group of adjacent ID ranges.
MIN_RANGE_ROWS = 1 << 14
_MAX_RANGE_ROWS = 1 << 20

# Up to this many partition sizes, 16 bytes each, are accumulated on the driver and broadcast.
MOST_BROADCAST_SLICES = 100_000

# Up to this many offsets are inlined in the plan instead, which avoids a join and keeps size estimates accurate.
_MAX_INLINE_OFFSETS = 256

# Maximum rows per key that are safe to process with a plain window function.
MOST_WINDOW_ROWS = 10_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows: their sum, or the nearest non-null value."""

    column: str
    summed: bool
    from_later_rows: bool

    def over(self, window: WindowSpec, order_by: str, column: str) -> Column:
        """Aggregate ``column`` over ``window``, returning null where the frame is empty."""
        # Reverse the sort order for following rows: an unbounded following frame takes quadratic time.
        ordered = window.orderBy(desc(order_by) if self.from_later_rows else order_by)
        agg_expr = F.sum(column) if self.summed else last(column, ignorenulls=True)
        return agg_expr.over(ordered.rowsBetween(Window.unboundedPreceding, -1))

    def of_slice(self) -> Column:
        """Return the partial aggregate that a whole partition contributes to other partitions."""
        if self.summed:
            return F.sum(self.column)
        nearest_by = min_by if self.from_later_rows else max_by
        return nearest_by(self.column, when(isnotnull(self.column), col(_POSITION)))

    def combine(self, *partials: Column | str) -> Column:
        """Merge partial aggregates, ordered nearest first, into the final value."""
        return (
            reduce(add, map(zeroifnull, partials))
            if self.summed
            else coalesce(*partials)
        )


def sum_preceding(column: str) -> RunningAggregate:
    """Return an aggregate that sums the preceding rows, giving 0 if there are none."""
    return RunningAggregate(column, summed=True, from_later_rows=False)


def sum_following(column: str) -> RunningAggregate:
    """Return an aggregate that sums the following rows, giving 0 if there are none."""
    return RunningAggregate(column, summed=True, from_later_rows=True)


def last_preceding(column: str) -> RunningAggregate:
    """Return an aggregate for the last non-null value before the current row."""
    return RunningAggregate(column, summed=False, from_later_rows=False)


def first_following(column: str) -> RunningAggregate:
    """Return an aggregate for the first non-null value after the current row."""
    return RunningAggregate(column, summed=False, from_later_rows=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **added: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, like a window function but with skewed keys split across tasks.

    ``order_by`` must define a total order within each key. Rows are first counted per key, and a plain
    window is used if no key is skewed.
    """
    return compute_running_aggregates(
        materialize_for_broadcast(rows), keys, order_by, **added
    )


def compute_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **added: RunningAggregate,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, without materializing the input. Use when keys are cheap to rescan."""
    if not rows.groupBy(*keys).count().where(col("count") > MOST_WINDOW_ROWS).isEmpty():
        return _compute_running_by_partition(rows, keys, order_by, added)
    key_window = Window.partitionBy(*keys)
    numbered = rows.withColumn(
        _POSITION, row_number().over(key_window.orderBy(*order_by))
    )
    agg_columns = (
        agg.combine(agg.over(key_window, _POSITION, agg.column)).alias(name)
        for name, agg in added.items()
    )
    return numbered.select(*rows.columns, *agg_columns)


def _compute_running_by_partition(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    added: Mapping[str, RunningAggregate],
) -> DataFrame:
    partitioned = _range_partition(rows, [*keys, *order_by])
    partials = partitioned.groupBy(*keys, _PARTITION_ID).agg(
        *(agg.of_slice().alias(name) for name, agg in added.items())
    )
    key_window = Window.partitionBy(*keys)
    # Only keys that span a partition boundary have carry-over values: at most two rows per partition.
    carryover = partials.select(
        struct(*keys, _PARTITION_ID).alias("_part"),
        *(
            agg.over(key_window, _PARTITION_ID, name).alias(f"_carried_{name}")
            for name, agg in added.items()
        ),
    ).dropna(how="all", subset=[f"_carried_{name}" for name in added])
    partition_window = Window.partitionBy(*keys, _PARTITION_ID)
    agg_columns = (
        agg.combine(
            agg.over(partition_window, _POSITION, agg.column), f"_carried_{name}"
        ).alias(name)
        for name, agg in added.items()
    )
    joined = partitioned.withColumn("_part", struct(*keys, _PARTITION_ID)).join(
        broadcast(carryover), "_part", "left"
    )
    return joined.select(*rows.columns, *agg_columns)


def with_global_prefix_sum(
    rows: DataFrame, name: str, order_by: Sequence[Column | str], weight: str
) -> DataFrame:
    """Add ``name``, the exclusive prefix sum of the integer column ``weight`` over the whole table."""
    partitioned = _range_partition(rows, order_by)
    partition_totals = partitioned.groupBy(_PARTITION_ID).agg(total(weight)).collect()
    with_offsets = _with_offsets(
        partitioned, _PARTITION_ID, _compute_partition_offsets(partition_totals)
    )
    prefix_sum = sum_preceding(weight)
    local_sum = prefix_sum.over(Window.partitionBy(_PARTITION_ID), _POSITION, weight)
    return with_offsets.select(
        *rows.columns, prefix_sum.combine(local_sum, _OFFSET).alias(name)
    )


def with_global_row_number(
    rows: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``name``, a one-based row number over the whole table, for any sort order."""
    numbered = with_global_prefix_sum(
        rows.withColumn("_one", lit(1)), name, order_by, "_one"
    )
    return numbered.withColumn(name, col(name) + 1).drop("_one")


def assign_keys_by_rank(
    rows: DataFrame, name: str, rank: Column, after: int = 0
) -> tuple[DataFrame, int]:
    """Prepend a column of consecutive keys starting at ``after`` + 1, and return the result with its row count.

    ``rank`` is a small non-negative integer. Lower ranks come first, and the order within a rank is unspecified,
    so no rows are shuffled. Row positions are materialized first, so task retries cannot change a key.
    """
    rank_partition_id = shiftleft(col("_rank"), 32) + spark_partition_id()
    position_columns = {
        _PARTITION_ID: rank_partition_id,
        _POSITION: monotonically_increasing_id(),
    }
    ranked = rows.withColumn("_rank", rank.cast("long")).sortWithinPartitions("_rank")
    indexed = materialize(ranked.withColumns(position_columns).drop("_rank"))
    partition_stats = sorted(
        indexed.groupBy(_PARTITION_ID).agg(count("*"), F.min(_POSITION)).collect()
    )
    starts = list(accumulate((size for _, size, _ in partition_stats), initial=0))
    offsets = [
        (key, start - min_position)
        for (key, _, min_position), start in zip(partition_stats, starts)
    ]
    key = (col(_OFFSET) + col(_POSITION) + after + 1).alias(name)
    return (
        _with_offsets(indexed, _PARTITION_ID, offsets).select(key, *rows.columns),
        starts[-1],
    )


def assign_surrogate_keys(
    rows: DataFrame, name: str, order_by: Sequence[str] = ("id",), after: int = 0
) -> DataFrame:
    """Prepend a column ``name`` of consecutive surrogate keys starting at ``after`` + 1.

    ``order_by`` must define a total order and start with an integer row ID. Partitions are fixed ranges of
    that ID, so the keys depend on neither input partitioning nor task retries. Rows are shuffled once and not
    materialized, unless heavily duplicated IDs force a fallback to :func:`with_global_row_number`.

    An initial pass reads only the IDs, so inputs that are expensive to compute should be materialized beforehand.
    """
    id_range = _id_range(order_by[0])
    sizes = materialize_for_broadcast(
        rows.groupBy(id_range).agg(count("*").alias("size"))
    )
    # An ordered take would fetch this many rows from every partition; an unordered take stops early.
    collected_sizes = sizes.take(MOST_BROADCAST_SLICES + 1)
    all_collected = len(collected_sizes) <= MOST_BROADCAST_SLICES
    max_size = (
        max((row.size for row in collected_sizes), default=0)
        if all_collected
        else sizes.agg(F.max("size")).first()[0]
    )
    if max_size > MOST_SLICE_ROWS:
        return with_global_row_number(rows, name, order_by).select(
            (col(name) + after).alias(name), *rows.columns
        )

    local_row_number = row_number().over(
        Window.partitionBy(_ID_RANGE).orderBy(*order_by)
    )
    indexed = rows.select("*", id_range).withColumn(_POSITION, local_row_number)
    if all_collected:
        with_offsets = _with_offsets(
            indexed, _ID_RANGE, _compute_partition_offsets(collected_sizes)
        )
    else:
        with_offsets = indexed.join(
            with_global_prefix_sum(sizes, _OFFSET, [_ID_RANGE], "size").drop("size"),
            _ID_RANGE,
        )
    return with_offsets.select(
        (col(_OFFSET) + col(_POSITION) + after).alias(name), *rows.columns
    )


def assign_keys_from_counts(
    rows: DataFrame, name: str, order_by: Sequence[str], counts: DataFrame
) -> DataFrame:
    """Like :func:`assign_surrogate_keys`, but evaluate ``rows`` only once.

    Use for rows that are expensive to compute but cheap to count. ``counts`` has the leading ID column and
    ``size``; the sizes for each ID must sum to exactly its row count in ``rows``. Each task sorts a group of
    adjacent ID ranges and numbers its rows, offset by the total row count of the preceding groups.
    """
    id_range = _id_range(order_by[0])
    sizes = (
        counts.groupBy(id_range)
        .agg(F.sum("size").alias("size"))
        .take(MOST_BROADCAST_SLICES + 1)
    )
    if len(sizes) > MOST_BROADCAST_SLICES or any(
        row.size > MOST_SLICE_ROWS for row in sizes
    ):
        return assign_surrogate_keys(materialize(rows), name, order_by)

    total_rows = sum(row.size for row in sizes)
    rows_per_task = max(
        MIN_RANGE_ROWS,
        total_rows
        // compute_partition_count(rows.sparkSession, total_rows, _MAX_RANGE_ROWS)
        + 1,
    )
    starts: dict[int, int] = {}
    offsets = [
        (range_id, starts.setdefault(offset // rows_per_task, offset))
        for range_id, offset in _compute_partition_offsets(sizes)
    ]
    with_offsets = _with_offsets(rows.select("*", id_range), _ID_RANGE, offsets).select(
        *rows.columns, _OFFSET
    )
    partitioned = with_offsets.repartitionById(
        max(starts, default=0) + 1, expr(f"int({_OFFSET} div {rows_per_task})")
    )
    local_index = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("long"), 33
    )
    return partitioned.sortWithinPartitions(*order_by).select(
        (col(_OFFSET) + local_index + 1).alias(name), *rows.columns
    )


def _id_range(id_column: str) -> Column:
    return shiftright(id_column, _ID_BITS_PER_PARTITION).cast("long").alias(_ID_RANGE)


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding each row's partition ID and position.

    Range boundaries are sampled, so the result is materialized to give all consumers the same partitions.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        partitioned.withColumns(
            {
                _PARTITION_ID: spark_partition_id(),
                _POSITION: monotonically_increasing_id(),
            }
        )
    )


def _compute_partition_offsets(sizes: Sequence[Row]) -> list[tuple[int, int]]:
    """Pair each partition ID with the total size of the preceding partitions."""
    sorted_sizes = sorted(sizes)
    return list(
        zip(
            (partition_id for partition_id, _ in sorted_sizes),
            accumulate((size for _, size in sorted_sizes), initial=0),
        )
    )


def _with_offsets(
    rows: DataFrame, partition_column: str, offsets: Sequence[tuple[int, int]]
) -> DataFrame:
    """Add a column with each row's partition offset."""
    if len(offsets) <= _MAX_INLINE_OFFSETS:
        return rows.withColumn(
            _OFFSET, lookup_integer(col(partition_column), dict(offsets), default=0)
        )
    offsets_df = create_dataframe(
        rows.sparkSession, offsets, f"{partition_column} long, {_OFFSET} long"
    )
    return rows.join(broadcast(offsets_df), partition_column)
