"""The sales star schema used by reports, read from the warehouse or derived from an extract."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tallyhouse.entity import Entity
from tallyhouse.functions.numbers import sum_money, total
from tallyhouse.functions.text import normalize_business_id
from tallyhouse.operators.skew import lookup, find_duplicate_keys
from tallyhouse.plans.star import (
    customer_dimension,
    product_dimension,
    with_date_and_amount,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.retail import CUSTOMERS, PRODUCTS, SALES_ENTITIES, TRANSACTIONS
from tallyhouse.sources.extracts import Extract

_SALE_COLUMNS = (
    "transaction_date",
    "1L as sale_count",
    "bigint(quantity) as units",
    "amount as revenue",
)


def sales_aggregates(weight: str | None = None) -> list[Column]:
    """Return ``sale_count``, ``units`` and ``revenue`` aggregates, optionally weighted by a SQL expression."""

    def apply_weight(col_name: str) -> Column:
        return expr(f"{col_name} * ({weight})" if weight else col_name)

    return [
        total(apply_weight("sale_count")).alias("sale_count"),
        total(apply_weight("units")).alias("units"),
        sum_money(apply_weight("revenue")).alias("revenue"),
    ]


@dataclass(frozen=True)
class SalesStar:
    """Sales and their two dimensions, related by the join keys ``customer`` and ``product``.

    A sale represents one fact per combination of matching dimension rows. A stored star joins on surrogate
    keys, so each sale is one fact. An extract joins on business IDs, which may have duplicates.
    Reports weight sales instead of replicating them and pre-aggregate before joining to a dimension, so
    the fact table is never built and neither hot nor heavily duplicated customer keys add cost.
    """

    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    links_repeat: bool

    @classmethod
    def stored(cls, warehouse: Warehouse) -> "SalesStar":
        """Read the star schema published by the finance and marketing marts."""
        key_exprs = (
            "sale_key as id",
            "customer_key as customer",
            "product_key as product",
        )
        return cls(
            warehouse.finance_mart.read().selectExpr(*key_exprs, *_SALE_COLUMNS),
            warehouse.marketing_mart.read().withColumn("customer", col("customer_key")),
            warehouse.dim_product.read().withColumn("product", col("product_key")),
            links_repeat=False,
        )

    @classmethod
    def of(
        cls,
        extract: Extract,
        keyed: Collection[Entity] = (),
        arrived_as: Column | None = None,
    ) -> "SalesStar":
        """Build the star schema from an extract.

        Only the dimensions in ``keyed`` get surrogate keys, since generating them takes an extra pass.
        ``arrived_as`` filters transactions on their raw values, before cleansing.
        """
        extract.open(SALES_ENTITIES)
        customer = normalize_business_id("customer_id").alias("customer")
        product = normalize_business_id("product_id").alias("product")
        raw_filter = (lit(True) if arrived_as is None else arrived_as).alias("wanted")
        sales = with_date_and_amount(
            extract.cleansed(TRANSACTIONS, raw_filter).where("wanted")
        )
        customers = extract.cleansed(CUSTOMERS)
        products = extract.cleansed(PRODUCTS)
        customers = customer_dimension(customers) if CUSTOMERS in keyed else customers
        products = product_dimension(products) if PRODUCTS in keyed else products
        return cls(
            sales.select("id", customer, product, *map(expr, _SALE_COLUMNS)),
            customers.withColumn("age", col("age").cast("int")).select("*", customer),
            products.select("*", product),
            links_repeat=True,
        )

    def where(self, condition: Column | str) -> "SalesStar":
        """Return a copy with sales filtered by ``condition``."""
        return replace(self, sales=self.sales.where(condition))

    def members(self, join_key: str, attributes: Sequence[str] = ()) -> DataFrame:
        """Count a dimension's rows by ``join_key`` and ``attributes``, as ``<join_key>_rows``."""
        return (
            self._dimension(join_key)
            .groupBy(join_key, *attributes)
            .agg(count("*").alias(f"{join_key}_rows"))
        )

    def facts(
        self,
        customer: Sequence[str] | None = None,
        product: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join the given dimension attributes to sales and add ``copies``, the number of facts each row represents.

        If an attribute list is passed, even an empty one, ``customer_rows`` or ``product_rows`` is null for orphans.
        """
        joined = self.with_members(
            "customer", customer, self.with_members("product", product)
        )
        return joined.withColumn(
            "copies", expr("coalesce(customer_rows, 1) * coalesce(product_rows, 1)")
        )

    def per_customer(self, *grain: Column | str) -> DataFrame:
        """Aggregate sales by ``customer`` and ``grain``. The totals apply to *each* matching customer dimension row."""
        weighted_sales = self.with_members("product")
        return weighted_sales.groupBy("customer", *grain).agg(
            *sales_aggregates("coalesce(product_rows, 1)")
        )

    def over_buyers(
        self, customer_totals: DataFrame, grain: Sequence[str]
    ) -> DataFrame:
        """Roll up per-customer totals to ``grain`` and add an exact ``buyer_count``."""
        buyers = lookup(
            customer_totals,
            self.members("customer"),
            "customer",
            spread_by=grain,
            keys_from=self.sales,
        )
        buyer_count = total("customer_rows").alias("buyer_count")
        return buyers.groupBy(*grain).agg(
            *sales_aggregates("coalesce(customer_rows, 1)"), buyer_count
        )

    def for_customer_keys(self, customer_metrics: DataFrame) -> DataFrame:
        """Fan out rows to each matching ``customer_key``, dropping orphans. Expects few rows per ``customer``."""
        keys = self.customers.select("customer", "customer_key")
        return lookup(keys, customer_metrics, "customer", "inner", ["customer_key"])

    def with_members(
        self,
        join_key: str,
        attributes: Sequence[str] | None = None,
        sales: DataFrame | None = None,
    ) -> DataFrame:
        """Join sales to one dimension's :meth:`members`. If ``attributes`` is None, look up only duplicate keys."""
        sales = self.sales if sales is None else sales
        if attributes is not None:
            return lookup(
                sales,
                self.members(join_key, attributes),
                join_key,
                keys_from=self.sales,
            )
        if not self.links_repeat:
            return sales.withColumn(f"{join_key}_rows", lit(1))
        return lookup(
            sales,
            find_duplicate_keys(
                self._dimension(join_key), join_key, f"{join_key}_rows"
            ),
            join_key,
            keys_from=self.sales,
        )

    def _dimension(self, join_key: str) -> DataFrame:
        return {"customer": self.customers, "product": self.products}[join_key]
