"""Repeat purchase prediction, so that marketing can target customers at risk of churn."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, datediff, exp, expr, lit, mean

from tallyhouse.marts.sales import SalesStar
from tallyhouse.models.holdout import is_held_out
from tallyhouse.sources.folders import materialize

# Purchase history features as of the cutoff. "ago" is the number of days from the purchase date to the cutoff.
_HISTORY_FEATURES = (
    "min(ago) filter (where ago > 0)",
    "max(ago)",
    "count_if(ago between 1 and 91)",
    "count_if(ago between 1 and 182)",
    "count_if(ago between 1 and 365)",
    "count_if(ago > 0)",
    "double(sum(revenue) filter (where ago > 0))",
)


def predict_repeat_purchases(
    star: SalesStar, cutoff: date, last_day: date
) -> DataFrame:
    """Predict the ``probability`` of a purchase from ``cutoff`` to ``last_day`` per ``customer_key`` with prior sales.

    Fits a logistic regression for ``bought_again`` on recency, frequency and monetary features from before
    the cutoff. The roughly 20% of customers marked ``held_out`` are excluded from training.
    """
    daily_sales = star.where(col("transaction_date") <= last_day).per_customer(
        "transaction_date"
    )
    buyers = (
        daily_sales.withColumn("ago", datediff(lit(cutoff), "transaction_date"))
        .groupBy("customer")
        .agg(
            expr("max(ago) > 0 as bought_before"),
            expr("min(ago) <= 0 as bought_again"),
            array(*(expr(f"log1p({feature})") for feature in _HISTORY_FEATURES)).alias(
                "history"
            ),
        )
    )
    customers = materialize(star.for_customer_keys(buyers.where("bought_before")))
    customers = customers.withColumn("held_out", is_held_out("customer"))
    train_df = customers.where("not held_out").select(
        expr("double(bought_again) as label"),
        array_to_vector(col("history")).alias("features"),
    )
    probability = _fit_logistic_regression(train_df).alias("probability")
    return customers.select("customer_key", "bought_again", "held_out", probability)


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit the model and return it as an expression over ``history``, or a constant for empty or single-class data."""
    base_rate = train_df.agg(mean("label")).first()[0]
    if base_rate in (None, 0, 1):
        return lit(base_rate).cast("double")
    model = LogisticRegression(
        regParam=1e-3, maxIter=30, tol=1e-4, family="binomial"
    ).fit(train_df)
    terms = (
        col("history")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
