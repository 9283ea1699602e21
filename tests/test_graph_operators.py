"""Tests for connected components, centrality, co-occurrence and fuzzy matching against brute-force results."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from tallyhouse.marts import jobs as mart_jobs
from tallyhouse.matching import identities
from tallyhouse.operators import cooccurrence
from tallyhouse.operators.graphs import connected_components, page_rank
from tallyhouse.operators.similarity import find_one_edit_pairs
from tallyhouse.sources.literals import create_dataframe
from tallyhouse.statements import build_statement
from tests.support import (
    assert_rows,
    compute_max_partition_fraction,
    query_source,
    to_row_multiset,
)


def compute_reference_ranks(edges):
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    weighted_degrees = weights.sum(axis=0)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weighted_degrees,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    approx_ranks = (pytest.approx(rank, rel=0.008) for rank in ranks)
    return dict(
        zip(
            nodes,
            zip(np.count_nonzero(weights, axis=0), weighted_degrees, approx_ranks),
        )
    )


def capture_return_values(monkeypatch, module, name):
    """Patch function ``name`` in ``module`` and return a list that collects its return values."""
    results, original_func = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: results.append(original_func(*args)) or results[-1]
    )
    return results


def is_one_edit_apart(x, y):
    longer, shorter = sorted((x, y), key=len, reverse=True)
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, n) for n in range(1001, 1100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    nodes_by_component = {}
    for node, component in connected_components(
        create_dataframe(spark, chain + star + cycle, "a long, b long")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(151)),
        list(range(1000, 1100)),
        [2000, 2001, 2002],
    ]


def test_page_rank_does_not_broadcast_ranks(spark, written_plans):
    ranks_df = page_rank(
        create_dataframe(spark, [(1, 2, 3), (3, 4, 3)], "a long, b long, weight long")
    )
    assert_rows(ranks_df, [(node, 1, 3, 0.25) for node in range(1, 5)])
    assert any("Join" in plan for plan in written_plans)
    assert not any("Broadcast" in plan for plan in written_plans)


def test_page_rank_is_within_tolerance_on_graphs_that_converge_slowly(spark):
    star = [(0, n, 2) for n in range(1, 200)]
    chain = [(n, n + 1, n % 7 + 1) for n in range(300, 340)]
    edges = [*star, *chain, (400, 401, 10**6), (401, 402, 2)]
    ranks_df = page_rank(create_dataframe(spark, edges, "a long, b long, weight long"))
    assert {
        node: tuple(metrics) for node, *metrics in ranks_df.collect()
    } == compute_reference_ranks(edges)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_product_centrality_matches_reference_page_rank(
    spark, request, awkward_source, empty_source, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("cluster_like")
    pairs = query_source(awkward_source, build_statement("products_bought_together"))
    edges = list(to_row_multiset(pairs, "product_a", "product_b", "pair_checkouts"))
    ranks_df = mart_jobs.product_centrality(spark, awkward_source)
    assert {
        node: tuple(metrics) for node, *metrics in ranks_df.collect()
    } == compute_reference_ranks(edges)
    empty_ranks_df = mart_jobs.product_centrality(spark, empty_source)
    assert empty_ranks_df.dtypes == ranks_df.dtypes and empty_ranks_df.isEmpty()


@pytest.mark.parametrize(
    "giant_size, most_giants", [(100, 63), (24, 63), (6, 63), (6, 2)]
)
def test_cooccurring_pairs_are_exact_for_any_large_basket_threshold(
    spark, monkeypatch, giant_size, most_giants
):
    monkeypatch.setattr(cooccurrence, "MOST_GIANTS", most_giants)
    rng = random.Random(3)
    baskets = [
        rng.sample(range(40), size) for size in (30, 20, 20, 12, 8, *[3] * 60, 1)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    line_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] * 2
    pairs_df = cooccurrence.find_cooccurring_pairs(
        create_dataframe(spark, line_items, "basket int, item int"), giant_size
    )
    assert_rows(
        pairs_df.drop("lift"),
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n > 1
        ],
    )


def test_large_basket_pairs_are_not_enumerated(spark):
    large_basket_df = spark.range(200_000).selectExpr("0 as basket", "id as item")
    line_items_df = large_basket_df.union(
        create_dataframe(spark, [(1, 5), (1, 6)], "basket int, item long")
    )
    assert_rows(
        cooccurrence.find_cooccurring_pairs(line_items_df), [(5, 6, 2, 2, 2, 1.0)]
    )


def test_identical_large_baskets_emit_each_pair_at_most_once_per_basket(
    spark, monkeypatch
):
    pair_dfs = capture_return_values(monkeypatch, cooccurrence, "_pairs_in_giants")
    basket_size = cooccurrence.GIANT_BASKET_LINES + 1
    line_items_df = spark.range(63 * basket_size).selectExpr(
        f"id div {basket_size} as basket", f"id % {basket_size} as item"
    )
    assert_rows(
        cooccurrence.find_cooccurring_pairs(line_items_df).groupBy("with_both").count(),
        [(63, basket_size * (basket_size - 1) // 2)],
    )
    assert pair_dfs[0].count() == 62 * basket_size * (basket_size - 1) // 2


@pytest.mark.parametrize("broadcasts", [True, False])
def test_skewed_customer_profile_pairs_are_spread_across_partitions(
    spark, request, monkeypatch, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("cluster_like")
    joined_dfs = capture_return_values(monkeypatch, identities, "join_in_blocks")
    customers_df = spark.range(1500).selectExpr(
        "string(id) customer_id",
        "'Ann' first_name",
        "'Lee' last_name",
        "'ELY' city",
        "'40' age",
        "true age_kept",
    )
    assert identities.similar_customers(customers_df).count() == 1500 * 1499 // 2
    assert compute_max_partition_fraction(joined_dfs[0].where("member < host")) < 1 / 3


def test_one_edit_pairs_match_brute_force_on_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé🎁", repeat=length)
    ]
    rows = list(enumerate(product(texts, "xy")))
    df = create_dataframe(
        spark, [(key, *row) for key, row in rows], "key int, text string, block string"
    )
    expected = [
        (a, b)
        for (a, (text_a, block_a)), (b, (text_b, block_b)) in combinations(rows, 2)
        if block_a == block_b and is_one_edit_apart(text_a, text_b)
    ]
    assert_rows(find_one_edit_pairs(df, "key", "text", ["block"]), expected)
