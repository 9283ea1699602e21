"""Jobs that train and apply models on the extract folder ``source``.

The default dates hold out the end of 2023, so each result can be used to evaluate its model.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.text import is_blank
from tallyhouse.marts.marketing import compute_rfm_metrics
from tallyhouse.marts.sales import SalesStar
from tallyhouse.models import (
    anomalies,
    categories,
    forecast,
    income,
    loyalty,
    offers,
    segments,
)
from tallyhouse.operators.tallies import tally_load
from tallyhouse.retail import (
    CUSTOMERS,
    PRICE_REPAIR,
    PRODUCTS,
    SALES_ENTITIES,
    TRANSACTIONS,
)
from tallyhouse.run import DEFAULT_RUN
from tallyhouse.sources.extracts import Extract


def cluster_customers(
    spark: SparkSession, source: str, as_of: date = DEFAULT_RUN.time.date()
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    star = SalesStar.of(Extract.from_folder(spark, source), keyed=[CUSTOMERS])
    return segments.segment_customers(compute_rfm_metrics(star, as_of))


def predict_product_categories(spark: SparkSession, source: str) -> DataFrame:
    """Predict each product's category from its name and brand."""
    return categories.predict_categories(
        Extract.from_folder(spark, source).cleansed(PRODUCTS)
    )


def predict_customer_incomes(spark: SparkSession, source: str) -> DataFrame:
    """Predict each customer's annual income from age, gender and state."""
    known_income = PRICE_REPAIR.read(col("annual_income")).alias("known_income")
    return income.predict_incomes(
        Extract.from_folder(spark, source).cleansed(CUSTOMERS, known_income)
    )


def score_repeat_purchases(
    spark: SparkSession,
    source: str,
    cutoff: date = date(2023, 10, 1),
    last_day: date = date(2023, 12, 31),
) -> DataFrame:
    """Predict each past buyer's probability of buying again from ``cutoff`` to ``last_day``."""
    star = SalesStar.of(Extract.from_folder(spark, source), keyed=[CUSTOMERS])
    return loyalty.predict_repeat_purchases(star, cutoff, last_day)


def recommend_products(
    spark: SparkSession, source: str, before: date = date(2023, 12, 1)
) -> DataFrame:
    """Recommend ten products per customer based on purchases prior to ``before``."""
    return offers.recommend(SalesStar.of(Extract.from_folder(spark, source)), before)


def forecast_category_sales(
    spark: SparkSession, source: str, start: date = date(2023, 12, 1)
) -> DataFrame:
    """Return four weeks of forecast and actual daily sales per category, excluding sales with a defaulted date."""
    star = SalesStar.of(
        Extract.from_folder(spark, source), arrived_as=~is_blank("transaction_date")
    )
    return forecast.forecast_sales(star, start)


def detect_transaction_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Return transactions that pass every audit rule but have an anomalous price or quantity."""
    extract = Extract.from_folder(spark, source)
    cleansed = extract.cleansed_layer(SALES_ENTITIES)
    audit_counts = tally_load(extract.staged_layer([TRANSACTIONS]), cleansed)
    listings = extract.cleansed(
        PRODUCTS, PRICE_REPAIR.accepts(col("price")).alias("is_real")
    ).where("is_real")
    return anomalies.detect_anomalies(cleansed[TRANSACTIONS], audit_counts, listings)
