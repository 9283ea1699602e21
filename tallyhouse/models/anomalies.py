"""Anomaly detection for errors that pass every audit rule, such as a missing decimal point or a repeated digit.

Baselines are computed per product and per customer as the median and median absolute deviation (MAD) of log
values. Both statistics are robust to outliers and come from one quantile sketch, which stays small even for
a hot key such as a walk-in account with a third of all sales.

Sparse histories are smoothed with a prior weighted as two sales: the product's list price and the global median
quantity. This lets a product's first sale be checked, while a buyer's third bulk order shifts their baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    max_by,
    percentile_approx,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.text import normalize_business_id
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import lookup, join_lookup_tables
from tallyhouse.session import map_concurrently
from tallyhouse.sources.folders import materialize

ANOMALY_Z_THRESHOLD = 4.0

_PRIOR_SALES = 2

# Floor on the spread, in natural log units, so a discount or second pack is not flagged when the history is constant.
_MIN_SPREAD = {"unit_price": 0.25, "quantity": 0.7}

# Scale factor from MAD to standard deviation for a normal distribution.
_DEVIATIONS_PER_SPREAD = 1.4826

# Number of evenly spaced quantiles used to summarize each sales history.
_NUM_QUANTILES = 21
_SKETCH_ACCURACY = 1000


def detect_anomalies(
    ods_transactions: DataFrame,
    audit_counts: DataFrame,
    listings: DataFrame,
    threshold: float = ANOMALY_Z_THRESHOLD,
) -> DataFrame:
    """Return transactions with no finding in ``audit_counts`` whose robust z-score exceeds ``threshold``.

    Prices are compared with the product baseline. A quantity must be too high for both the product and
    the customer, so neither goods sold in bulk nor wholesale buyers are flagged. ``reason`` identifies
    the larger deviation, and ``anomaly_score`` is its absolute z-score.

    ``listings`` are cleansed products with a valid price; other products are scored on sales history alone.
    Every sale contributes to its own product and customer baselines, so both always exist.
    """
    output_cols = [
        "id",
        "transaction_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
    ]
    sales = ods_transactions.select(
        *output_cols, normalize_business_id("transaction_id").alias("record_key")
    )
    unflagged = lookup(
        sales, materialize(audit_counts.select("record_key")), "record_key", "left_anti"
    )
    keys = {
        "customer": normalize_business_id("customer_id"),
        "product": normalize_business_id("product_id"),
    }
    valid_sales = materialize(unflagged.drop("record_key")).withColumns(keys)

    median_quantity = lit(
        valid_sales.agg(percentile_approx("quantity", 0.5, _SKETCH_ACCURACY)).first()[0]
    ).cast("int")
    list_prices = listings.groupBy(keys["product"].alias("product")).agg(
        max_by("price", "id").alias("unit_price")
    )
    priors = {
        key: valid_sales.select(key).distinct().withColumn("quantity", median_quantity)
        for key in keys
    }
    priors["product"] = priors["product"].join(list_prices, "product", "left")
    baselines = map_concurrently(
        valid_sales.sparkSession,
        keys,
        lambda key: materialize(_compute_baselines(valid_sales, key, priors[key])),
    )

    price_z = _robust_z_score("product", "unit_price")
    quantity_z = least(
        _robust_z_score("product", "quantity"), _robust_z_score("customer", "quantity")
    )
    score = greatest(F.abs(price_z), quantity_z)
    reason = (
        when(score == quantity_z, "QUANTITY_TOO_HIGH")
        .when(price_z > 0, "PRICE_TOO_HIGH")
        .otherwise("PRICE_TOO_LOW")
    )
    with_baselines = join_lookup_tables(valid_sales, dict(zip(keys, baselines)))
    return with_baselines.where(score > threshold).select(
        *output_cols,
        exp("product_unit_price.centre")
        .cast(valid_sales.schema["unit_price"].dataType)
        .alias("usual_price"),
        F.round(exp("product_quantity.centre")).cast("int").alias("usual_quantity"),
        reason.alias("reason"),
        score.alias("anomaly_score"),
    )


def _compute_baselines(
    valid_sales: DataFrame, key: str, priors: DataFrame
) -> DataFrame:
    """Compute the log-scale ``centre`` and ``spread`` per ``key`` for each measure in ``priors``."""
    measures = priors.columns[1:]
    median_index = _NUM_QUANTILES // 2
    probabilities = [(i + 0.5) / _NUM_QUANTILES for i in range(_NUM_QUANTILES)]
    pseudo_observations = priors.withColumn(
        "_sale", explode(lit([*range(_PRIOR_SALES)]))
    ).drop("_sale")
    histories = union_all(
        [valid_sales.select(*priors.columns), pseudo_observations]
    ).groupBy(key)
    quantiles = (
        percentile_approx(log(name), probabilities, _SKETCH_ACCURACY).alias(name)
        for name in measures
    )

    def build_baseline(measure: str) -> Column:
        median = col(measure)[median_index]
        min_spread = _MIN_SPREAD[measure]
        mad = sort_array(transform(measure, lambda value: F.abs(value - median)))[
            median_index
        ]
        excess_spread = greatest(_DEVIATIONS_PER_SPREAD * mad - min_spread, lit(0))
        spread = min_spread + excess_spread * (1 - _PRIOR_SALES / col("sales"))
        return struct(median.alias("centre"), spread.alias("spread")).alias(
            f"{key}_{measure}"
        )

    return histories.agg(count("*").alias("sales"), *quantiles).select(
        key, *map(build_baseline, measures)
    )


def _robust_z_score(key: str, measure: str) -> Column:
    baseline = col(f"{key}_{measure}")
    return (log(measure) - baseline.centre) / baseline.spread
