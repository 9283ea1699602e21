"""Business report jobs that read directly from the extract folder ``source``.

To run the same reports on a persisted warehouse, use :meth:`tallyhouse.marts.sales.SalesStar.stored`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.entity import Entity
from tallyhouse.functions.text import normalize_business_id
from tallyhouse.marts import baskets, finance, marketing, pricing, vendors
from tallyhouse.marts.sales import SalesStar
from tallyhouse.operators.frequent import frequent_values
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.retail import (
    CUSTOMERS,
    PRODUCTS,
    SALES_ENTITIES,
    SUPPLIERS,
    TRANSACTIONS,
)
from tallyhouse.run import DEFAULT_RUN
from tallyhouse.sources.extracts import PRIOR, Extract
from tallyhouse.sources.tables import Table

FREQUENT_KEY_SHARE = 0.01


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly sales, units, buyers and revenue, with year-to-date and previous month revenue."""
    return finance.monthly_revenue(_build_sales_star(spark, source))


def revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate revenue by category, brand and customer state, with subtotals and a grand total."""
    return finance.revenue_rollup(_build_sales_star(spark, source))


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile facts against cleansed transactions by month, reporting inflated and orphaned revenue."""
    extract = Extract.from_folder(spark, source).open(SALES_ENTITIES)
    return finance.reconcile(extract.cleansed(TRANSACTIONS), SalesStar.of(extract))


def revenue_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Break down each month's revenue change since the prior extract by cause."""
    return finance.compute_revenue_restatement(
        SalesStar.of(Extract.from_folder(spark, source, PRIOR)),
        _build_sales_star(spark, source),
    )


def revenue_on_defaults(spark: SparkSession, source: str) -> DataFrame:
    """Compute how much revenue depends on quantities, prices or dates imputed during cleansing."""
    return finance.revenue_on_defaults(
        Extract.from_folder(spark, source).staged(TRANSACTIONS)
    )


def orphan_id_backlog(spark: SparkSession, source: str) -> DataFrame:
    """List orphan customer and product IDs, the affected revenue, and whether the prior master data had them."""
    master_entities = (CUSTOMERS, PRODUCTS)
    current = Extract.from_folder(spark, source).open(SALES_ENTITIES)
    prior = Extract.from_folder(spark, source, PRIOR).open(master_entities)
    current_masters, prior_masters = (
        {entity: extract.raw(entity) for entity in master_entities}
        for extract in (current, prior)
    )
    return finance.summarize_orphan_keys(
        current.staged(TRANSACTIONS), current_masters, prior_masters
    )


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the median and upper percentiles of sale amounts per category."""
    return finance.compute_amount_quantiles(_build_sales_star(spark, source))


def list_price_variance(spark: SparkSession, source: str) -> DataFrame:
    """Compare each product's selling price with the list price in effect on the sale date."""
    extract = Extract.from_folder(spark, source).open([PRODUCTS, TRANSACTIONS])
    sales = _get_valid_price_rows(extract, TRANSACTIONS, "unit_price")
    list_prices = _get_valid_price_rows(extract, PRODUCTS, "price")
    return pricing.list_price_variance(sales, list_prices)


def unit_price_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find well-formed unit prices that are outliers for their product."""
    return pricing.find_price_outliers(
        _get_valid_price_rows(
            Extract.from_folder(spark, source), TRANSACTIONS, "unit_price"
        )
    )


def customer_demographic_segments(spark: SparkSession, source: str) -> DataFrame:
    """Segment customers by state, gender and age band, with buyer counts and spend."""
    return marketing.summarize_demographics(_build_sales_star(spark, source))


def customer_rfm_scores(
    spark: SparkSession, source: str, as_of: date = DEFAULT_RUN.time.date()
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return marketing.compute_rfm_scores(
        _build_sales_star(spark, source, CUSTOMERS), as_of
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who buy again in each later month."""
    return marketing.cohort_retention(_build_sales_star(spark, source))


def top_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten best-selling products per category and month."""
    return marketing.top_products(_build_sales_star(spark, source, PRODUCTS))


def approx_buyer_counts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Persist monthly buyer sketches per category and use them to estimate monthly, yearly and all-time buyers."""
    sketches = marketing.build_buyer_sketches(
        _build_sales_star(spark, source, CUSTOMERS)
    )
    table = Table(
        spark,
        Warehouse.open(spark, warehouse).layer("marts"),
        "dm_marketing_buyers",
        sketches.schema,
    )
    table.replace(sketches)
    return marketing.estimate_buyers(table.read())


def approx_frequent_keys(
    spark: SparkSession, source: str, share: float = FREQUENT_KEY_SHARE
) -> DataFrame:
    """Find customer and product IDs that appear in at least ``share`` of all transactions, such as shared accounts."""
    keys = {
        field.name: normalize_business_id(field.name)
        for field in TRANSACTIONS.foreign_keys
    }
    return frequent_values(
        Extract.from_folder(spark, source).cleansed(TRANSACTIONS), keys, share
    )


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Return the product pairs that co-occur in checkouts, with their lift."""
    return baskets.find_copurchase_pairs(
        Extract.from_folder(spark, source).cleansed(TRANSACTIONS)
    )


def product_centrality(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return baskets.compute_centrality(products_bought_together(spark, source))


def supplier_city_overview(spark: SparkSession, source: str) -> DataFrame:
    """Summarise supplier counts, email coverage and data quality by city."""
    return vendors.summarize_suppliers_by_city(
        Extract.from_folder(spark, source).cleansed(SUPPLIERS)
    )


def _build_sales_star(spark: SparkSession, source: str, *keyed: Entity) -> SalesStar:
    return SalesStar.of(Extract.from_folder(spark, source), keyed)


def _get_valid_price_rows(extract: Extract, entity: Entity, price: str) -> DataFrame:
    """Return the cleansed rows whose price was not imputed, including their ``created_timestamp``."""
    is_valid_price = entity[price].repair.accepts(col(price)).alias("accepted")
    return extract.cleansed(entity, "created_timestamp", is_valid_price).where(
        "accepted"
    )
