"""Comparisons of sale prices with each product's list price and median price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, expr, last, to_date

from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money, total
from tallyhouse.functions.text import normalize_business_id
from tallyhouse.operators.medians import compute_exact_medians
from tallyhouse.operators.rows import get_latest_per_key, union_all
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.star import with_date_and_amount
from tallyhouse.retail import UNKNOWN_KEY
from tallyhouse.sources.folders import materialize

OUTLIER_FACTOR = 10


def list_price_variance(transactions: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare each product's actual sales value with its value at the list price effective on the sale date.

    Both inputs are cleansed rows with a valid price; ``listings`` must include ``created_timestamp``.
    The as-of join reduces each side to one row per product and day, unions them and forward-fills the price.
    Each sale therefore matches at most one listing, and even a hot product has at most two rows per day.
    """
    product_id = normalize_business_id("product_id").alias("product_id")
    valid_sales = with_date_and_amount(transactions).where(
        "transaction_date is not null and amount is not null"
    )
    daily_sales = valid_sales.groupBy(
        product_id, col("transaction_date").alias("day")
    ).agg(
        count("*").alias("sales"),
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("paid"),
    )
    valid_listings = listings.where("created_timestamp is not null")
    daily_prices = get_latest_per_key(
        valid_listings.select(
            product_id,
            to_date("created_timestamp").alias("day"),
            "created_timestamp",
            "id",
            "price",
        ),
        ["product_id", "day"],
    ).select("product_id", "day", "price")

    as_of_window = Window.partitionBy("product_id").orderBy(
        "day", asc_nulls_first("sales")
    )
    effective_price = last("price", ignorenulls=True).over(
        as_of_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    priced_sales = (
        union_all([daily_sales, daily_prices])
        .withColumn("price", effective_price)
        .where("sales is not null")
    )
    sold_value = sum_money(expr("if(price is null, null, paid)"))
    list_value = sum_money(expr("units * price"))
    return priced_sales.groupBy("product_id").agg(
        total(expr("if(price is null, 0, sales)")).alias("listed_sales"),
        total(expr("if(price is null, sales, 0)")).alias("unlisted_sales"),
        sold_value.alias("sold_value"),
        list_value.alias("list_value"),
        (list_value - sold_value).cast(MONEY_TOTAL_TYPE).alias("discount_value"),
    )


def find_price_outliers(
    transactions: DataFrame, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's exact lower median.

    ``transactions`` are cleansed rows with a valid price. Outliers usually come from a missing decimal point.
    """
    prices = transactions.select(
        "id",
        "transaction_id",
        normalize_business_id("product_id").alias("product_id"),
        "unit_price",
    )
    prices = prices.where(col("product_id") != UNKNOWN_KEY)
    medians = compute_exact_medians(prices, ["product_id"], "unit_price").selectExpr(
        "product_id", "lower_median as median_price", "value_count as price_count"
    )
    price = col("unit_price")
    median = col("median_price")
    with_medians = lookup(prices, materialize(medians), "product_id", "inner")
    outliers = with_medians.where((price > median * factor) | (price * factor < median))
    return outliers.select(*prices.columns, "median_price", "price_count")
