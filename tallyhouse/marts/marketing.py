"""Customer segments, loyalty and product popularity. A customer is a row of the customer dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    datediff,
    desc,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    when,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from tallyhouse.functions.sketches import build_hll_sketch
from tallyhouse.marts.sales import SalesStar, sales_aggregates
from tallyhouse.operators.ordering import (
    sum_following,
    sum_preceding,
    with_running_aggregates,
)
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.folders import materialize

SCORE_BANDS = 5
TOP_PRODUCTS = 10

# Maps each RFM score to its measure. Recency is negated so that higher is always better.
_SCORED_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "purchase_days",
    "monetary_score": "revenue",
}


def summarize_demographics(star: SalesStar) -> DataFrame:
    """Aggregate customer counts, buyer counts and sales by state, gender and ten-year age band."""
    customer_sales = star.members("customer", ["state", "gender", "age"]).join(
        star.per_customer(), "customer", "left"
    )
    segments = customer_sales.groupBy(
        "state", "gender", expr("age - age % 10 as age_band")
    ).agg(
        F.sum("customer_rows").alias("customer_count"),
        expr("sum(if(sale_count is null, 0, customer_rows)) as buyer_count"),
        *sales_aggregates("customer_rows"),
    )
    return segments.drop("units")


def compute_rfm_metrics(star: SalesStar, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``purchase_days`` and ``revenue`` per ``customer_key`` from sales before ``as_of``."""
    daily_sales = star.where(col("transaction_date") < as_of).per_customer(
        "transaction_date"
    )
    rfm_metrics = daily_sales.groupBy("customer").agg(
        datediff(lit(as_of), F.max("transaction_date")).alias("recency_days"),
        count("*").alias("purchase_days"),
        sum_money("revenue").alias("revenue"),
    )
    return star.for_customer_keys(rfm_metrics).drop("customer")


def compute_rfm_scores(star: SalesStar, as_of: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, by percentile rank.

    Ties get the same score. Scores are exact but avoid a single-partition window: distributed
    cumulative counts over the distinct values give the lower threshold of each score.
    """
    rfm_metrics = materialize(compute_rfm_metrics(star, as_of))
    measures = {
        name: expr(measure).cast(MONEY_TOTAL_TYPE)
        for name, measure in _SCORED_MEASURES.items()
    }
    unpivoted = rfm_metrics.unpivot(
        [],
        [measure.alias(name) for name, measure in measures.items()],
        "score_name",
        "value",
    )
    counts = unpivoted.groupBy("score_name", "value").agg(count("*").alias("equal"))
    cumulative = with_running_aggregates(
        counts,
        ["score_name"],
        ["value"],
        worse=sum_preceding("equal"),
        better=sum_following("equal"),
    )
    band = expr(f"{SCORE_BANDS} * worse div (worse + equal + better) + 1 as score")
    thresholds = (
        cumulative.groupBy("score_name", band)
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        eligible_scores = (
            when(measures[name] >= row.least, row.score)
            for row in thresholds
            if row.score_name == name
        )
        return array_max(array(lit(1), *eligible_scores)).alias(name)

    return rfm_metrics.select("*", *map(build_score_column, measures))


def cohort_retention(star: SalesStar) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    monthly_sales = star.where("transaction_date is not null").per_customer(
        month_start("transaction_date").alias("month")
    )
    # Both windows have small partitions: one row per month for each customer here, and for each cohort below.
    with_cohort = monthly_sales.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer"))
    )
    activity = (
        with_cohort.join(star.members("customer"), "customer")
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) as months_since"),
        )
        .agg(
            F.sum("customer_rows").alias("active_customers"),
            *sales_aggregates("customer_rows"),
        )
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohorts = activity.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    retention = expr("active_customers / cohort_size as retention")
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        retention,
        "revenue",
    )


def top_products(star: SalesStar, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the ``top_n`` products by units sold per category and month, breaking ties by revenue, then key."""
    dated_star = star.where("transaction_date is not null")
    month = month_start("transaction_date").alias("sale_month")
    buyer_sales = dated_star.sales.groupBy("customer", "product", month).agg(
        *sales_aggregates()
    )
    monthly_sales = dated_star.over_buyers(buyer_sales, ["product", "sale_month"])
    product_cols = ("product_key", "product_id", "product_name")
    products = star.products.select("product", *product_cols, "category")
    product_sales = lookup(products, monthly_sales, "product", "inner", ["product_key"])
    # Spark applies the rank limit in each task before the shuffle, so a large category does not cause skew.
    rank_window = Window.partitionBy("sale_month", "category").orderBy(
        desc("units"), desc("revenue"), "product_key"
    )
    ranked = product_sales.withColumn("product_rank", row_number().over(rank_window))
    return ranked.where(col("product_rank") <= top_n).select(
        "sale_month",
        "category",
        "product_rank",
        *product_cols,
        "units",
        "revenue",
        "buyer_count",
    )


def build_buyer_sketches(star: SalesStar) -> DataFrame:
    """Return the sale count and an HLL sketch of buyers (at most 16 KB) per category and month.

    Sales are pre-aggregated per buyer to limit fan-out in the join to customer keys.
    """
    facts = (
        star.where("transaction_date is not null")
        .with_members("product", ["category"])
        .dropna(subset="category")
    )
    buyer_sales = facts.groupBy(
        "customer", "category", month_start("transaction_date").alias("month")
    ).agg(F.sum("product_rows").alias("sales"))
    return (
        star.for_customer_keys(buyer_sales)
        .groupBy("category", "month")
        .agg(
            F.sum("sales").alias("sale_count"),
            build_hll_sketch("customer_key").alias("buyers"),
        )
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category by month, year and all time by merging the monthly sketches."""
    periods = sketches.selectExpr(
        "*",
        "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', null) as (period_type, period_start)",
    )
    return periods.groupBy("category", "period_type", "period_start").agg(
        F.sum("sale_count").alias("sale_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
    )
