"""Regression-based imputation of annual income, as an alternative to a constant default."""

from pyspark.ml.feature import FeatureHasher, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
)

from tallyhouse.models.holdout import is_held_out
from tallyhouse.retail import AGE_REPAIR

_AGE_KNOT_YEARS = 10
_NUM_HASHED_FEATURES = 256
_RIDGE_PENALTY = 1e-3

# Winsorize incomes at these quantiles so that data entry errors cannot distort the fit.
_OUTLIER_QUANTILES = [0.01, 0.99]


def predict_incomes(customers: DataFrame) -> DataFrame:
    """Return a ``predicted_income`` for each customer row based on age, gender and state.

    ``customers`` are cleansed rows whose ``known_income`` is null if the source value is missing or invalid.
    Trains on known incomes, excluding the roughly 20% marked ``held_out``. The model is a single-pass ridge
    regression on log income, so it predicts the geometric rather than the arithmetic mean.
    """
    has_income = isnotnull("known_income")
    features_df = _with_features(
        customers.withColumn("held_out", has_income & is_held_out("customer_id"))
    )
    train_df = features_df.where(has_income & ~col("held_out"))
    bounds = train_df.agg(
        percentile_approx(log("known_income"), _OUTLIER_QUANTILES)
    ).first()[0]
    output_cols = ["id", "customer_id", "known_income", "held_out"]
    lower_bound, upper_bound = bounds or (None, None)
    if lower_bound == upper_bound:
        return features_df.select(
            *output_cols, exp(lit(lower_bound).cast("double")).alias("predicted_income")
        )

    def clip(log_income: Column | str) -> Column:
        return least(greatest(log_income, lit(lower_bound)), lit(upper_bound))

    estimator = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, standardization=False
    )
    model = estimator.fit(train_df.withColumn("label", clip(log("known_income"))))
    return model.transform(features_df).select(
        *output_cols, exp(clip("prediction")).alias("predicted_income")
    )


def _with_features(customers: DataFrame) -> DataFrame:
    """Add ``features``: a linear age spline, indicators for the two placeholder ages, and hashed state and gender."""
    knots = range(0, AGE_REPAIR.oldest + 1, _AGE_KNOT_YEARS)
    age_terms = [
        f"greatest(0d, 1 - abs(int(age) - {knot}) / {_AGE_KNOT_YEARS})"
        for knot in knots
    ]
    age_terms += [
        f"double(age = '{placeholder}')"
        for placeholder in (AGE_REPAIR.default, AGE_REPAIR.too_high)
    ]
    with_age_terms = customers.withColumn(
        "age_terms", array_to_vector(array(*map(expr, age_terms)))
    )
    with_size_hint = VectorSizeHint(
        inputCol="age_terms", size=len(age_terms), handleInvalid="optimistic"
    ).transform(with_age_terms)
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=["state", "gender"],
        outputCol="labels",
    )
    return VectorAssembler(
        inputCols=["age_terms", "labels"], outputCol="features"
    ).transform(hasher.transform(with_size_hint))
