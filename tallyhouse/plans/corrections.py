"""Corrections that replace constant defaults in the stored ODS with values from master data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, max_by, zeroifnull

from tallyhouse.entity import Entity
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from tallyhouse.functions.text import normalize_business_id
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.retail import PRICE_REPAIR, PRODUCTS, TRANSACTIONS
from tallyhouse.sources.folders import materialize


def correct_unit_prices(warehouse: Warehouse) -> DataFrame:
    """Replace defaulted unit prices in ODS transactions with the product's latest non-defaulted list price.

    Staging is not modified, so the next audit reports each correction and the operation is idempotent.
    Returns the ``id``, ``transaction_id`` and new ``unit_price`` of the corrected rows.
    """

    def find_defaulted(entity: Entity, column: str) -> DataFrame:
        return materialize(
            warehouse.staging[entity]
            .read()
            .where(~PRICE_REPAIR.accepts(col(column)))
            .select("id")
        )

    product = normalize_business_id("product_id").alias("product")
    table = warehouse.ods[TRANSACTIONS]
    priced_products = (
        warehouse.ods[PRODUCTS]
        .read()
        .join(find_defaulted(PRODUCTS, "price"), "id", "left_anti")
    )
    list_prices = priced_products.groupBy(product).agg(
        max_by("price", "id").alias("unit_price")
    )
    unpriced = (
        table.read()
        .select("id", "transaction_id", product)
        .join(find_defaulted(TRANSACTIONS, "unit_price"), "id")
    )
    corrected = materialize(
        lookup(materialize(unpriced), list_prices, "product", "inner").drop("product")
    )
    transactions = table.read().join(
        corrected.selectExpr("id", "unit_price as list_price"), "id", "left"
    )
    table.replace(
        transactions.withColumn("unit_price", coalesce("list_price", "unit_price"))
    )
    return corrected


def trace_corrections(
    warehouse: Warehouse, corrected: DataFrame, run_id: str
) -> DataFrame:
    """Enrich corrected rows with the run's finding count for the new price and their finance mart count and amount."""
    record_key = normalize_business_id("transaction_id").alias("record")
    keyed = corrected.select(
        "*", record_key, col("unit_price").cast("string").alias("cleaned_value")
    )
    corrected_keys = keyed.select("record").distinct()
    findings = warehouse.findings.read_run(run_id).where("field_name = 'unit_price'")
    finding_counts = findings.groupBy(
        normalize_business_id("record_id").alias("record"), "cleaned_value"
    ).count()
    mart = warehouse.finance_mart.read().select("*", record_key)
    sales = lookup(
        mart, corrected_keys, "record", "left_semi", ["sale_key"], even_keys=True
    )
    mart_totals = sales.groupBy("record").agg(
        count("*").alias("rows"), sum_money("amount").alias("amount")
    )
    joined = lookup(
        lookup(keyed, finding_counts, ["record", "cleaned_value"]),
        mart_totals,
        "record",
        keys_from=keyed,
    )
    return joined.select(
        *corrected.columns,
        zeroifnull("count").alias("finding_count"),
        zeroifnull("rows").alias("mart_rows"),
        zeroifnull("amount").cast(MONEY_TOTAL_TYPE).alias("mart_amount"),
    )
