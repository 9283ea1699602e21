"""Forecasts of daily sale counts per category."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from tallyhouse.marts.sales import SalesStar

HORIZON_DAYS = 28

# The baseline level uses the last four weeks. A 52-week lag aligns both weekday and season.
_BASELINE_DAYS = 28
_YEAR_DAYS = 364

# Pseudo-count added to each numerator and denominator to shrink the ratios of small categories towards 1.
_PRIOR_SALES = 50


def forecast_sales(
    star: SalesStar, start: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return ``predicted_sales`` and ``actual_sales`` per category and day, beginning at ``start``.

    The forecast is the recent daily average times a seasonal factor and a day-of-week factor, both from the
    previous year. Categories with too little history get no seasonal adjustment. Predictions use only data
    before ``start``. All parameters derive from sums, so one aggregation fits every category.
    """
    if not 0 < horizon_days <= _YEAR_DAYS:
        raise ValueError(f"The forecast must cover 1 to {_YEAR_DAYS} days")
    facts = star.facts(product=["category"]).dropna(
        subset=["category", "transaction_date"]
    )
    daily_sales = facts.groupBy(
        "category", datediff("transaction_date", lit(start)).alias("day")
    ).agg(F.sum("copies").alias("sales"))

    def sum_sales_sql(offset: int, num_days: int, condition: str = "true") -> str:
        return f"sum(if(day between {offset} and {offset + num_days - 1} and {condition}, sales, 0))"

    weekday_sums = (
        sum_sales_sql(-_YEAR_DAYS, _YEAR_DAYS, f"pmod(day, 7) = {weekday}")
        for weekday in range(7)
    )
    agg_exprs = (
        "min(day) as first_day",
        f"{sum_sales_sql(-_BASELINE_DAYS, _BASELINE_DAYS)} / {_BASELINE_DAYS} as level",
        f"{sum_sales_sql(-_YEAR_DAYS - _BASELINE_DAYS, _BASELINE_DAYS)} as base_last_year",
        f"{sum_sales_sql(-_YEAR_DAYS, horizon_days)} * {_BASELINE_DAYS} / {horizon_days} as horizon_last_year",
        f"{sum_sales_sql(-_YEAR_DAYS, _YEAR_DAYS)} / 7 as mean_weekday",
        f"array({', '.join(weekday_sums)}) as weekdays",
        f"map_from_entries(collect_list(struct(day, sales)) filter (where day between 0 and {horizon_days - 1})) as actual",
    )
    fitted = (
        daily_sales.groupBy("category")
        .agg(*map(expr, agg_exprs))
        .where("first_day < 0")
    )
    seasonal_factor = when(
        col("first_day") <= -_YEAR_DAYS - _BASELINE_DAYS,
        _smoothed_ratio("horizon_last_year", "base_last_year"),
    ).otherwise(1.0)
    return fitted.withColumn(
        "day", explode(sequence(lit(0), lit(horizon_days - 1)))
    ).select(
        "category",
        date_add(lit(start), col("day")).alias("sale_date"),
        expr("zeroifnull(try_element_at(actual, day)) as actual_sales"),
        (
            col("level")
            * seasonal_factor
            * _smoothed_ratio("weekdays[day % 7]", "mean_weekday")
        ).alias("predicted_sales"),
    )


def _smoothed_ratio(numerator: str, denominator: str) -> Column:
    return expr(f"({numerator} + {_PRIOR_SALES}) / ({denominator} + {_PRIOR_SALES})")
