"""Top-N product recommendations for each customer.

A product's score is the probability that it is the customer's next new purchase: the customer's
affinity for its category, times the product's share of that category's buyers. The ranking within a
category is therefore the same for every customer. The exact top N can be read from the top of a few
popularity rankings, which avoids scoring each customer against the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    max_by,
    row_number,
    zeroifnull,
)

from tallyhouse.marts.sales import SalesStar
from tallyhouse.operators.ordering import (
    sum_following,
    sum_preceding,
    with_running_aggregates,
)
from tallyhouse.operators.skew import lookup
from tallyhouse.retail import UNKNOWN_KEY
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.folders import materialize

NUM_RECOMMENDATIONS = 10

# Smoothing prior: each customer gets this many pseudo-purchases, distributed like the average customer's.
PRIOR_PURCHASES = 8

# Sentinel scope for the global ranking. A cleansed category is never the empty string.
_ALL_PRODUCTS = "''"

PLACES_PER_CHUNK = 1024


def recommend(
    star: SalesStar, before: date, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """For each customer who bought before ``before``, return the best ``top_n`` products that only others bought."""
    purchases = materialize(_get_distinct_purchases(star, before))
    rankings = materialize(_rank_by_popularity(purchases))
    affinity = f"if(shelf = {_ALL_PRODUCTS}, 0, owned / shelf_buyers) + {PRIOR_PURCHASES} / {max(purchases.count(), 1)}"

    def join_ranked_products(ranks: DataFrame, how: str) -> DataFrame:
        joined = lookup(ranks, rankings, ["shelf", "place"], how, ["customer"])
        return joined.select(
            *ranks.columns, "product", expr(f"buyers * ({affinity}) as appeal")
        )

    # The first owned + top_n entries of a ranking always include at least top_n new products. The appeal
    # at that cutoff is therefore a lower bound for pruning candidates from every ranking.
    owned_counts = (
        _explode_ranking_scopes(purchases)
        .groupBy("customer", "shelf")
        .agg(count("*").alias("owned"))
    )
    cutoffs = join_ranked_products(
        owned_counts.withColumn("place", col("owned") + top_n - 1), "left"
    )
    by_customer = Window.partitionBy("customer")
    bounds = cutoffs.withColumns(
        {
            "owned_in_all": F.max("owned").over(by_customer),
            "least_appeal": zeroifnull(F.max("appeal").over(by_customer)),
        }
    )
    candidates = join_ranked_products(
        _explode_ranks(bounds.drop("product", "appeal")), "inner"
    ).where("appeal >= least_appeal")
    unpurchased = candidates.selectExpr(
        "customer", "product", f"appeal / (owned_in_all + {PRIOR_PURCHASES}) as score"
    ).join(purchases, ["customer", "product"], "left_anti")
    scored = unpurchased.groupBy("customer", "product").agg(
        F.max("score").alias("score")
    )
    rank_window = Window.partitionBy("customer").orderBy(desc("score"), "product")
    ranked = scored.withColumn("product_rank", row_number().over(rank_window)).where(
        col("product_rank") <= top_n
    )
    return ranked.selectExpr(
        "customer as customer_id", "product_rank", "product as product_id", "score"
    )


def _get_distinct_purchases(star: SalesStar, before: date) -> DataFrame:
    """Return distinct pairs of known customers and known products, with each product's latest category."""
    has_known_keys = (col("customer") != UNKNOWN_KEY) & (col("product") != UNKNOWN_KEY)
    sales = star.sales.where((col("transaction_date") < before) & has_known_keys)
    categories = star.products.groupBy("product").agg(
        max_by("category", "id").alias("category")
    )
    pairs = sales.select("customer", "product").distinct()
    matched_pairs = lookup(
        pairs,
        star.members("customer"),
        "customer",
        "left_semi",
        ["product"],
        keys_from=star.sales,
    )
    return lookup(
        matched_pairs,
        categories,
        "product",
        "inner",
        ["customer"],
        keys_from=star.sales,
    )


def _explode_ranking_scopes(rows: DataFrame) -> DataFrame:
    """Emit each row for two ranking scopes (``shelf``): its category and all products."""
    return rows.selectExpr("*", f"stack(2, category, {_ALL_PRODUCTS}) as shelf")


def _explode_ranks(cutoffs: DataFrame) -> DataFrame:
    """Explode each row into one row per rank, from 0 through its ``place``.

    Ranges are chunked so that a long one, such as a walk-in account's, is spread across tasks.
    """
    chunks = cutoffs.withColumn(
        "start", explode(expr(f"sequence(0, place, {PLACES_PER_CHUNK})"))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(cutoffs.sparkSession), "customer", "start"
    )
    ranks = expr(f"sequence(start, least(start + {PLACES_PER_CHUNK - 1}, place))")
    return repartitioned.withColumn("place", explode(ranks))


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank the products in each scope by descending ``buyers``. ``place`` is the zero-based rank."""
    buyer_counts = purchases.groupBy("category", "product").agg(
        count("*").alias("buyers")
    )
    popularity = _explode_ranking_scopes(buyer_counts).selectExpr(
        "shelf", "product", "buyers", "1 as one"
    )
    ranked = with_running_aggregates(
        popularity,
        ["shelf"],
        [desc("buyers"), "product"],
        place=sum_preceding("one"),
        above=sum_preceding("buyers"),
        below=sum_following("buyers"),
    )
    return ranked.selectExpr(
        "shelf", "place", "product", "buyers", "above + buyers + below as shelf_buyers"
    )
