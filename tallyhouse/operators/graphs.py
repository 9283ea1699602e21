"""Connected components and centrality for undirected graphs, implemented as iterative joins.

State is checkpointed to scratch storage every few iterations. This keeps query plans short and limits
recomputation after an executor failure to the iterations since the last checkpoint.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.skew import (
    find_hot_keys,
    lookup,
    salted_join,
    materialize_for_broadcast,
)
from tallyhouse.sources.folders import materialize

_CONVERGENCE_CHECK_INTERVAL = 6


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another in ``input_edges`` (columns ``a``, ``b``).

    A component's ID is that of an arbitrary member. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each node merges into the neighbour with the lowest hash, which shrinks the graph by a
    constant fraction. Even a long chain takes only a logarithmic number of progressively cheaper iterations.

    Each hash seed is used for two iterations, which collapses a star of any size. Seed 0 orders by node ID
    instead, so a star centred on its smallest node needs only one iteration.
    """
    edges = materialize(
        _symmetrize_edges(input_edges.select("a", "b")).where("a != b").distinct()
    )
    contractions = []
    while not edges.isEmpty():
        leaders = materialize_for_broadcast(
            _pick_leaders(edges, draw=len(contractions) // 2)
        )
        contractions.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))
    if not contractions:
        return edges.toDF("node", "component")
    components = contractions.pop().toDF("node", "component")
    for leaders in reversed(contractions):
        resolved = lookup(
            leaders,
            components.toDF("leader", "component"),
            "leader",
            spread_by=["node"],
        )
        components = resolved.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _pick_leaders(edges: DataFrame, draw: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        node_hash = xxhash64(lit(draw), endpoint) if draw else lit(0)
        return struct(node_hash.alias("lot"), col(endpoint).alias("node"))

    return (
        edges.groupBy("a")
        .agg(F.min(least(build_sort_key("a"), build_sort_key("b")))["node"])
        .toDF("node", "leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    remapped = lookup(edges, leaders.toDF("a", "new_a"), "a", "inner", ["b"])
    remapped = lookup(
        remapped, leaders.toDF("b", "new_b"), "b", "inner", ["a"], keys_from=edges
    )
    return remapped.selectExpr("new_a as a", "new_b as b").where("a != b").distinct()


def page_rank(
    input_edges: DataFrame, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Compute weighted PageRank over undirected ``input_edges`` (columns ``a``, ``b``, positive ``weight``).

    Returns ``node``, ``degree``, ``strength`` (the sum of its weights) and ``rank``. Iteration stops only
    when every rank is provably within the relative ``tolerance`` of the exact solution. Chebyshev
    acceleration, which applies because the graph is undirected, cuts the iteration count to a quarter.
    """
    if not 0 < damping < 1 or tolerance < 1e-9:
        raise ValueError(
            "The damping must lie between 0 and 1, and the tolerance above the precision of doubles"
        )
    edges = _symmetrize_edges(materialize(input_edges.select("a", "b", "weight")))
    nodes = materialize(
        edges.groupBy("a").agg(
            count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    node_count, total_strength = nodes.agg(count("*"), F.sum("strength")).first()
    if not node_count:
        return nodes.withColumn("rank", lit(0.0)).withColumnRenamed("a", "node")

    # Zero-weight self-loops carry each node's state forward, so an iteration is one join and one aggregation.
    edges_with_loops = edges.unionByName(nodes.selectExpr("a", "a as b", "0 as weight"))
    hot_keys = find_hot_keys(edges_with_loops, ["a"])

    def send_messages(state: DataFrame) -> DataFrame:
        # The hint prevents a broadcast, which would collect every node on the driver in each iteration.
        return salted_join(
            edges_with_loops, state.hint("merge"), ["a"], "inner", hot_keys, ["b"]
        )

    base_rank = (1 - damping) / node_count
    initial_rank = base_rank + col("strength") * (damping / total_strength)
    state = nodes.withColumns({"current": initial_rank, "previous": initial_rank})
    chebyshev_weights = _generate_chebyshev_weights(damping)
    while True:
        for momentum in islice(chebyshev_weights, _CONVERGENCE_CHECK_INTERVAL):
            state = _update_ranks(send_messages(state), base_rank, damping, momentum)
        state = materialize(state)
        if _has_converged(state, base_rank, damping, tolerance):
            return state.selectExpr("a as node", "degree", "strength", "rank")


def _update_ranks(
    messages: DataFrame, base_rank: float, damping: float, momentum: float
) -> DataFrame:
    """Aggregate ``messages`` by destination node to compute the next iteration's state."""
    state_columns = ("degree", "strength", "current", "previous")
    self_loop_state = (
        expr(f"max(if(weight = 0, {name}, null)) as {name}") for name in state_columns
    )
    rank = expr(
        f"{base_rank!r}d + {damping!r}d * sum(current * weight / strength) as rank"
    )
    aggregated = messages.groupBy("b").agg(rank, *self_loop_state)
    return aggregated.selectExpr(
        "b as a",
        "degree",
        "strength",
        "rank",
        "abs(rank - current) as residual",
        f"previous + {momentum!r}d * (rank - previous) as current",
        "current as previous",
    )


def _has_converged(
    state: DataFrame, base_rank: float, damping: float, tolerance: float
) -> bool:
    """Check whether the residuals bound every rank's relative error by ``tolerance``.

    Residuals of up to t times ``base_rank`` cause a relative error of up to t. Residuals of up to t times
    a node's strength cause an error of up to t / (1 - damping) times its strength. Each error term is
    allowed half of the tolerance.
    """
    max_excess = F.max((col("residual") - tolerance / 2 * base_rank) / col("strength"))
    threshold = F.min(col("rank") / col("strength")) * (
        tolerance / 2 * (1 - damping) / (1 + tolerance)
    )
    return state.agg(max_excess <= threshold).first()[0]


def _generate_chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    momentum = 2.0
    while True:
        momentum = 1 / (1 - damping**2 * momentum / 4)
        yield momentum


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) as (a, b)", *edges.columns[2:])
