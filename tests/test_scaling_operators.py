"""Test that the skew-handling operators match their naive, single-task equivalents."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    desc,
    expr,
    first,
    last,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators import ordering, skew
from tallyhouse.operators.frequent import frequent_values
from tallyhouse.operators.medians import compute_exact_medians
from tallyhouse.operators.rows import repeat_rows
from tallyhouse.operators.skew import (
    join_in_blocks,
    lookup,
    lookup_all,
    find_duplicate_keys,
)
from tallyhouse.plans.star import sales_facts
from tallyhouse.retail import TRANSACTIONS
from tallyhouse.sources.literals import create_dataframe
from tests import samples
from tests.support import (
    assert_rows,
    create_in_memory_extract,
    compute_max_partition_fraction,
    plan_of,
    to_row_multiset,
)

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed (id, key, value) rows with one hot key and some null keys and values."""
    rng = random.Random(1)
    keys = ["hot"] * 12 + [None, None, "a", "b", "z"]
    return [
        (n, rng.choice(keys), rng.choice([None, None, rng.randrange(40)]))
        for n in range(400)
    ]


@pytest.mark.parametrize(
    "most_broadcast",
    [ordering.MOST_BROADCAST_SLICES, 3],
    ids=["broadcast", "beyond broadcast"],
)
def test_surrogate_keys_follow_id_order_regardless_of_gaps_and_partitioning(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(ordering, "MOST_BROADCAST_SLICES", most_broadcast)
    ids = [
        -(2**63),
        -1,
        0,
        2**63 - 1,
        *range(16380, 16390),
        *random.Random(2).sample(range(2**62), 50),
    ]
    df = create_dataframe(spark, [(n,) for n in ids], "id long").repartition(5)
    keyed_df = ordering.assign_surrogate_keys(df, "key", after=10)
    assert_rows(keyed_df, enumerate(sorted(ids), start=11))
    assert "SinglePartition" not in plan_of(keyed_df)


def test_surrogate_keys_are_consecutive_across_slices(spark):
    df = spark.range(1000).selectExpr("id * 20000 as id")
    assert_rows(
        ordering.assign_surrogate_keys(df, "key"),
        [(n + 1, n * 20000) for n in range(1000)],
    )


def test_rows_with_duplicate_ids_are_numbered_across_partitions(spark):
    df = spark.range(ordering.MOST_SLICE_ROWS + 1).selectExpr("7 as id", "id as part")
    keyed_df = ordering.assign_surrogate_keys(df, "key", ["id", "part"], after=10)
    assert (
        keyed_df.columns == ["key", "id", "part"]
        and keyed_df.where("key != part + 11").isEmpty()
    )
    assert compute_max_partition_fraction(keyed_df) < 1 / 2


def test_global_row_number_supports_arbitrary_sort_order(spark, lopsided):
    df = create_dataframe(spark, lopsided, "id long, key string, value long")
    order_by = [desc("key"), "value", "id"]
    expected = df.withColumn("n", row_number().over(Window.orderBy(*order_by)))
    assert to_row_multiset(
        ordering.with_global_row_number(df, "n", order_by)
    ) == to_row_multiset(expected)


@pytest.mark.parametrize(
    "most_window_rows",
    [ordering.MOST_WINDOW_ROWS, 100],
    ids=["small keys", "a large key"],
)
def test_running_aggregates_match_window_functions(
    spark, lopsided, monkeypatch, most_window_rows
):
    monkeypatch.setattr(ordering, "MOST_WINDOW_ROWS", most_window_rows)
    df = create_dataframe(spark, lopsided, "id long, key string, value long")
    df = df.withColumn("rare", expr("if(id in (90, 91, 92), id, null)"))
    actual = ordering.with_running_aggregates(
        df,
        ["key"],
        ["id"],
        below=ordering.sum_preceding("value"),
        above=ordering.sum_following("value"),
        last=ordering.last_preceding("rare"),
        next=ordering.first_following("rare"),
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected = {
        "below": zeroifnull(F.sum("value").over(preceding)),
        "above": zeroifnull(F.sum("value").over(following)),
        "last": last("rare", True).over(preceding),
        "next": first("rare", True).over(following),
    }
    assert to_row_multiset(actual) == to_row_multiset(df.withColumns(expected))


def test_medians_are_exact(spark, lopsided):
    rows = [*lopsided, (400, "pair", 1), (401, "pair", 9), (402, "nothing", None)]
    values_by_key = {}
    for _, key, value in rows:
        if value is not None:
            values_by_key.setdefault(key, []).append(value)
    expected = [
        (key, statistics.median_low(v), statistics.median_high(v), len(v))
        for key, v in values_by_key.items()
    ]
    assert_rows(
        compute_exact_medians(
            create_dataframe(spark, rows, "id long, key string, v long"), ["key"], "v"
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, lopsided, how):
    df = create_dataframe(spark, lopsided, "id long, key string, value long")
    lookup_df = create_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key string, n int",
    )
    assert to_row_multiset(lookup(df, lookup_df, "key", how)) == to_row_multiset(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="cast id first"):
        lookup(spark.range(3), spark.range(3).selectExpr("int(id) as id"), "id")


def test_hot_key_is_spread_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) as key")
    lookup_df = spark.range(30_000).selectExpr("id as key")
    assert compute_max_partition_fraction(df.join(lookup_df, "key")) > 1 / 3
    assert compute_max_partition_fraction(lookup(df, lookup_df, "key", "inner")) < 1 / 4


def test_lookup_table_below_threshold_is_broadcast_before_aggregation(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3m")
    df = spark.range(200_000).selectExpr("id", "if(id % 3 = 0, 0, id) as key")
    grouped_df = (
        lookup(df, find_duplicate_keys(df, "key"), "key", "left_semi")
        .groupBy("key", "id")
        .count()
    )
    assert len(grouped_df.collect()) == 66_667
    assert "SortMergeJoin" not in plan_of(
        grouped_df
    ) and "ShuffledHashJoin" not in plan_of(grouped_df)


def test_hot_key_in_lookup_table_is_spread_across_partitions(spark):
    df = create_dataframe(
        spark, [(1, 0), (2, 0), (3, 1), (4, -1), (5, None)], "id long, key long"
    )
    lookup_df = spark.range(30_000).selectExpr(
        "case id % 3 when 0 then 0 when 1 then id end as key", "id as match"
    )
    joined_df = lookup_all(df, lookup_df, "key")
    assert to_row_multiset(joined_df) == to_row_multiset(
        df.join(lookup_df, "key", "left")
    )
    assert compute_max_partition_fraction(joined_df) < 1 / 3


def test_facts_for_heavily_duplicated_customer_are_numbered_across_partitions(spark):
    num_copies = ordering.MOST_SLICE_ROWS
    customers = spark.range(1, num_copies + 1).selectExpr(
        "id as customer_key", "'c1' as customer_id"
    )
    products = create_dataframe(
        spark, [(1, "P1")], "product_key long, product_id string"
    )
    facts = sales_facts(
        create_in_memory_extract(spark, samples.WORKED_EXAMPLE).cleansed(TRANSACTIONS),
        customers,
        products,
    )
    assert (
        facts.where("transaction_id = 'T1' and sale_key = customer_key").count()
        == num_copies
    )
    expected_remaining = [(num_copies + n - 1, f"T{n}", None) for n in range(2, 6)]
    assert_rows(
        facts.where("transaction_id != 'T1'"),
        expected_remaining,
        "sale_key",
        "transaction_id",
        "customer_key",
    )
    assert compute_max_partition_fraction(facts) < 1 / 2


def test_fact_build_scans_sales_once_for_hot_keys_and_once_for_joins(
    spark, written_plans, monkeypatch
):
    profiled_dfs = []
    original_frequent_values = skew.frequent_values
    monkeypatch.setattr(
        skew,
        "frequent_values",
        lambda df, *args: profiled_dfs.append(df)
        or original_frequent_values(df, *args),
    )
    sales = spark.range(1000).selectExpr(
        *("id", "'T' transaction_id", "'C1' customer_id", "'P1' product_id"),
        *("1 quantity", "1.00 unit_price", "'' transaction_date"),
    )
    dimension_names = ("customer", "product")
    dimensions = (
        create_dataframe(spark, [(1, "C1")], f"{name}_key long, {name}_id string")
        for name in dimension_names
    )
    facts = sales_facts(sales, *dimensions)
    assert (
        sum(
            "Range (0, 1000" in plan
            for plan in [*written_plans, *map(plan_of, [*profiled_dfs, facts])]
        )
        == 2
    )


@pytest.mark.parametrize(
    ("most_slice_rows", "is_stored"), [(ordering.MOST_SLICE_ROWS, False), (5, True)]
)
def test_facts_are_materialized_for_numbering_only_if_a_slice_is_oversized(
    spark, written_plans, monkeypatch, most_slice_rows, is_stored
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3m")
    monkeypatch.setattr(ordering, "MOST_SLICE_ROWS", most_slice_rows)
    sales = spark.range(30_000).selectExpr(
        *("(id - 99) * 300 as id", "string(id) as transaction_id"),
        *("concat('C', id % 5) as customer_id", "concat('P', id % 3) as product_id"),
        *("1 quantity", "1.00 unit_price", "'' transaction_date"),
    )
    ids_by_dimension = {
        "customer": ["C1", "c1", "C2", "C1", None, None],
        "product": ["P0", "P1", "p0"],
    }
    dimensions = [
        create_dataframe(
            spark, list(enumerate(ids, 1)), f"{name}_key long, {name}_id string"
        )
        for name, ids in ids_by_dimension.items()
    ]
    facts = sales_facts(sales, *dimensions)
    matches = (
        (str(n), customer_key, product_key)
        for n in range(30_000)
        for customer_key in {1: [1, 2, 4], 2: [3]}.get(n % 5, [None])
        for product_key in {0: [1, 3], 1: [2]}.get(n % 3, [None])
    )
    expected = [(key, *match) for key, match in enumerate(matches, 1)]
    assert_rows(
        facts, expected, "sale_key", "transaction_id", "customer_key", "product_key"
    )
    assert any("amount" in plan for plan in written_plans) == is_stored


def test_block_join_matches_regular_join_and_balances_partitions(spark):
    left = spark.range(1600).selectExpr(
        "case when id < 1500 then 0 when id < 1590 then id end as key", "id as a"
    )
    right = spark.range(800, 1600).selectExpr(
        "case when id < 1500 then 0 when id < 1580 then id end as key", "id as b"
    )
    joined_df = join_in_blocks(left, right, "key")
    count_and_checksum = (F.count("*"), bit_xor(xxhash64("key", "a", "b")))
    assert (
        joined_df.agg(*count_and_checksum).first()
        == left.join(right, "key").agg(*count_and_checksum).first()
    )
    assert compute_max_partition_fraction(joined_df) < 1 / 3


def test_frequent_values_stay_within_error_bounds_at_high_cardinality(spark):
    total_rows = 300_000
    value_expr = "case when id % 3 = 0 then -1 when id % 300 in (1, 2, 4) then -2 when id % 300 = 5 then -3 else id end"
    heavy_hitters = frequent_values(
        spark.range(total_rows), {"v": expr(value_expr)}, share=0.01
    ).collect()
    true_counts = {-1: total_rows // 3, -2: total_rows // 100}
    assert {(row.key_value, row.total_rows) for row in heavy_hitters} == {
        (key, total_rows) for key in true_counts
    }
    assert all(
        abs(row.estimated_rows - true_counts[row.key_value]) <= total_rows * 0.0025
        for row in heavy_hitters
    )


def test_rows_are_repeated_across_chunk_boundaries(spark):
    counts = [(n, n) for n in (1, 2, 65_536, 65_537, 200_000)]
    assert_rows(
        repeat_rows(create_dataframe(spark, counts, "n long, copies long"), "copies")
        .groupBy("n")
        .count(),
        counts,
    )


def test_copies_of_one_row_are_spread_across_partitions(spark):
    repeated_df = repeat_rows(
        create_dataframe(spark, [(1, 5_000_000)], "id long, copies long"),
        "copies",
        spread_by=["id"],
    )
    partition_sizes = [
        count
        for _, count in repeated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 5_000_000
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
