"""Exact item co-occurrence counts that scale even if one basket holds a third of all rows.

Enumerating a basket's pairs is quadratic in its size. That is cheap for a typical basket but infeasible
for an oversized one (``giant``), such as a bulk import booked as one checkout. A pair is reported only if
it occurs in at least two baskets, so oversized baskets need not be fully enumerated: each item has a
bitmask of the oversized baskets that contain it, and a pair found elsewhere adds the number of bits its
two masks share. To find pairs that occur only in oversized baskets, each such basket enumerates just the
items that a larger one also contains. No pair is therefore generated more often than it occurs, and the
largest oversized basket generates none.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import join_in_blocks, lookup, materialize_for_broadcast
from tallyhouse.session import map_concurrently
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.literals import create_dataframe
from tallyhouse.sources.schemas import LONG, build_schema

GIANT_BASKET_LINES = 256

# Bitmask width. If there are more oversized baskets, the smaller ones fall back to pair enumeration.
MOST_GIANTS = 63


def find_cooccurring_pairs(
    lines: DataFrame, size_threshold: int = GIANT_BASKET_LINES
) -> DataFrame:
    """Find item pairs that share at least two baskets. ``lines`` has the columns ``basket`` and ``item``.

    Returns ``item_a`` < ``item_b``, the basket counts ``with_both``, ``with_a`` and ``with_b``, and ``lift``:
    the ratio of observed co-occurrence to that expected under independence. An item counts once per basket.
    """
    spark = lines.sparkSession
    baskets = _collect_baskets(lines.select("basket", "item"), size_threshold)
    regular_baskets = baskets.where("giant is null")
    oversized_lines = baskets.where("giant is not null").selectExpr(
        "giant as basket", "items[0] as item"
    )
    largest = (
        oversized_lines.groupBy("basket")
        .count()
        .orderBy(desc("count"), "basket")
        .limit(MOST_GIANTS)
    )
    basket_total = baskets.selectExpr("count_if(giant is null) + count(distinct giant)")
    masked_baskets, [(basket_count,)] = map_concurrently(
        spark, (largest, basket_total), lambda df: df.collect()
    )

    bits = [(row.basket, 1 << position) for position, row in enumerate(masked_baskets)]
    basket_bits = create_dataframe(
        spark, bits, build_schema(basket=lines.schema["basket"].dataType, bit=LONG)
    )
    oversized_lines = oversized_lines.join(broadcast(basket_bits), "basket", "left")
    basket_items = union_all(
        [oversized_lines, regular_baskets.select(explode("items").alias("item"))]
    )
    bitmask = zeroifnull(bit_or("bit")).alias("giants")
    item_stats = materialize_for_broadcast(
        basket_items.groupBy("item").agg(count("*").alias("baskets"), bitmask)
    )

    pair_dfs = [_explode_item_pairs(regular_baskets).withColumn("listed", lit(1))]
    if masked_baskets:
        pair_dfs.append(
            _pairs_in_giants(
                lookup(oversized_lines, item_stats, "item", "inner", ["basket"])
            )
        )
    pairs = (
        union_all(pair_dfs)
        .groupBy("item_a", "item_b")
        .agg(F.sum("listed").alias("listed"))
    )
    pairs = pairs.where(col("listed") >= 2 - len(masked_baskets))

    for side, other in (("a", "b"), ("b", "a")):
        side_stats = item_stats.toDF(f"item_{side}", f"with_{side}", f"giants_{side}")
        item_keys = basket_items.select("item").toDF(f"item_{side}")
        pairs = lookup(
            pairs,
            side_stats,
            f"item_{side}",
            "inner",
            [f"item_{other}"],
            keys_from=item_keys,
        )
    pair_counts = pairs.withColumn(
        "with_both", expr("listed + bit_count(giants_a & giants_b)")
    ).where("with_both >= 2")
    lift = (
        col("with_both")
        * float(basket_count)
        / (col("with_a").cast("double") * col("with_b"))
    )
    return pair_counts.select(
        "item_a", "item_b", "with_both", "with_a", "with_b", lift.alias("lift")
    )


def _collect_baskets(lines: DataFrame, size_threshold: int) -> DataFrame:
    """Collect each regular basket into one row of sorted ``items``. Oversized baskets keep one row per item."""
    oversized = (
        lines.groupBy("basket")
        .count()
        .where(col("count") > size_threshold)
        .selectExpr("basket", "basket as giant")
    )
    flagged = lookup(
        lines, materialize_for_broadcast(oversized), "basket", spread_by=["item"]
    )
    grouped = flagged.groupBy("basket", "giant", when(isnotnull("giant"), col("item")))
    return materialize(
        grouped.agg(sort_array(collect_set("item")).alias("items")).select(
            "giant", "items"
        )
    )


def _explode_item_pairs(baskets: DataFrame) -> DataFrame:
    left_items = baskets.where(size("items") > 1).select(
        "items", posexplode("items").alias("position", "item_a")
    )
    return left_items.selectExpr(
        "item_a", "explode(slice(items, position + 2, size(items))) as item_b"
    )


def _pairs_in_giants(lines: DataFrame) -> DataFrame:
    """Generate the pairs in oversized baskets that may also occur in another basket.

    Baskets with an assigned bit are counted through the bitmasks, so their pairs have ``listed`` = 0.
    """
    candidates = lines.where("if(bit is null, baskets > 1, (giants & (bit - 1)) != 0)")
    left_items = materialize(
        candidates.selectExpr("basket", "item as item_a", "int(bit is null) as listed")
    )
    pairs = join_in_blocks(
        left_items, left_items.selectExpr("basket", "item_a as item_b"), "basket"
    )
    return pairs.where("item_a < item_b").drop("basket")
