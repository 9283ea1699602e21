"""Market basket analysis: co-purchased products and the co-purchase graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace

from tallyhouse.functions.text import normalize_business_id, is_full_match
from tallyhouse.operators.cooccurrence import find_cooccurring_pairs
from tallyhouse.operators.graphs import page_rank
from tallyhouse.retail import UNKNOWN_KEY

# Matches transaction dates that include a time of day. Checks only the format, not whether the timestamp is valid.
TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"


def build_basket_lines(ods_transactions: DataFrame) -> DataFrame:
    """Return each sale's ``item`` and ``basket`` key, which combines the timestamp with a known customer ID."""
    customer_id = normalize_business_id("customer_id")
    product_id = normalize_business_id("product_id")
    date_text = col("transaction_date")
    is_valid = (
        (customer_id != UNKNOWN_KEY)
        & (product_id != UNKNOWN_KEY)
        & is_full_match(date_text, TIMESTAMP_PATTERN)
    )
    basket_key = concat(replace(date_text, lit("T"), lit(" ")), customer_id)
    return ods_transactions.where(is_valid).select(
        basket_key.alias("basket"), product_id.alias("item")
    )


def find_copurchase_pairs(ods_transactions: DataFrame) -> DataFrame:
    """Return the product pairs that co-occur in at least two checkouts, with their lift."""
    pairs = find_cooccurring_pairs(build_basket_lines(ods_transactions))
    return pairs.toDF(
        "product_a", "product_b", "pair_checkouts", "a_checkouts", "b_checkouts", "lift"
    )


def compute_centrality(pairs: DataFrame) -> DataFrame:
    """Compute each product's PageRank over the co-purchase ``pairs``. High scores indicate anchor products."""
    edges = pairs.select("product_a", "product_b", "pair_checkouts").toDF(
        "a", "b", "weight"
    )
    return page_rank(edges).toDF(
        "product_id", "partner_count", "link_weight", "centrality"
    )
