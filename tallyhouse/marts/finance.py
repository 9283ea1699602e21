"""Revenue reports and their reconciliation and data quality checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    grouping,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.entity import Entity
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money, total
from tallyhouse.functions.text import is_blank, normalize_business_id
from tallyhouse.marts.sales import SalesStar, sales_aggregates
from tallyhouse.operators.cleansing import cleanse
from tallyhouse.operators.ordering import (
    sum_following,
    sum_preceding,
    with_running_aggregates,
)
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.star import with_date_and_amount
from tallyhouse.retail import PRICE_REPAIR, QUANTITY_REPAIR, TRANSACTIONS
from tallyhouse.run import DEFAULT_RUN

ROLLUP_COLUMNS = ("category", "brand", "state")
ROLLUP_LEVELS = (
    ("category", "brand"),
    ("category", "state"),
    ("category",),
    ("state",),
    (),
)

AMOUNT_QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}


def monthly_revenue(star: SalesStar) -> DataFrame:
    """Compute monthly sales, units, buyers and revenue, with year-to-date and previous calendar month revenue.

    Undated sales get a separate row, so total revenue matches the fact table.
    """
    monthly_totals = star.over_buyers(
        star.per_customer(month_start("transaction_date").alias("sale_month")),
        ["sale_month"],
    )
    # Duplicate December into the next year's window partition so January can look up its previous month.
    year_offset = explode(expr("if(month(sale_month) = 12, array(0, 1), array(0))"))
    with_carryover = monthly_totals.withColumn("lent", year_offset).selectExpr(
        "*", "year(sale_month) + lent as year", "month(sale_month) - 12 * lent as month"
    )
    year_window = Window.partitionBy("year").orderBy("month")
    has_date = isnotnull("sale_month")
    year_to_date = F.sum(when(has_date & (col("lent") == 0), col("revenue"))).over(
        year_window
    )
    previous_revenue = F.max(when(has_date, col("revenue"))).over(
        year_window.rangeBetween(-1, -1)
    )
    return (
        with_carryover.withColumns(
            {
                "year_to_date": year_to_date.cast(MONEY_TOTAL_TYPE),
                "previous_revenue": previous_revenue,
            }
        )
        .where("lent = 0")
        .select(
            "sale_month",
            "sale_count",
            "units",
            "buyer_count",
            "revenue",
            "year_to_date",
            "previous_revenue",
        )
    )


def revenue_rollup(star: SalesStar) -> DataFrame:
    """Aggregate revenue by category, brand and customer state, with subtotals and a grand total.

    ``grouped_by`` identifies each row's grouping set, which distinguishes orphan key nulls from subtotal nulls.
    """
    facts = star.facts(customer=["state"], product=["category", "brand"])
    # Pre-aggregate at the finest grain so only aggregated rows are replicated for each grouping set.
    preaggregated = facts.groupBy(*ROLLUP_COLUMNS).agg(*sales_aggregates("copies"))
    level = concat_ws(
        "_", *(when(grouping(name) == 0, name) for name in ROLLUP_COLUMNS)
    )
    rollup = preaggregated.groupingSets(ROLLUP_LEVELS, *ROLLUP_COLUMNS).agg(
        level.alias("level"), *sales_aggregates()
    )
    return rollup.selectExpr(
        "if(level = '', 'total', level) as grouped_by",
        *ROLLUP_COLUMNS,
        "sale_count",
        "units",
        "revenue",
    )


def compute_amount_quantiles(star: SalesStar) -> DataFrame:
    """Compute the count, minimum, maximum, median and upper percentiles of sale amounts per category.

    The quantiles are exact because they are derived from the cumulative counts of each distinct amount.
    """
    facts = star.facts(product=["category"]).where("revenue is not null")
    amount_counts = facts.groupBy("category", "revenue").agg(
        F.sum("copies").alias("copies")
    )
    running_counts = with_running_aggregates(
        amount_counts,
        ["category"],
        ["revenue"],
        below=sum_preceding("copies"),
        above=sum_following("copies"),
    )
    cume_dist = expr("(below + copies) / (below + copies + above)")
    return running_counts.groupBy("category").agg(
        F.sum("copies").alias("sale_count"),
        F.min("revenue").alias("min_amount"),
        *(
            F.min(when(cume_dist >= q, col("revenue"))).alias(name)
            for name, q in AMOUNT_QUANTILES.items()
        ),
        F.max("revenue").alias("max_amount"),
    )


def compute_revenue_restatement(old_star: SalesStar, new_star: SalesStar) -> DataFrame:
    """Break down the monthly revenue change between two extracts by cause, joining sales on source ``id``.

    ``new_revenue`` is ``old_revenue`` plus ``added``, ``moved_in``, ``corrected`` and ``rematched``, minus ``removed``
    and ``moved_out``. A sale is rematched if its join fan-out from duplicate master IDs has changed.
    """

    def select_sales(star: SalesStar, alias: str) -> DataFrame:
        sale = struct(
            month_start("transaction_date").alias("month"),
            zeroifnull("revenue").alias("amount"),
            "copies",
        )
        return star.facts().select("id", sale.alias(alias))

    same_month = "old is not null and new is not null and old.month <=> new.month"
    joined = (
        select_sales(old_star, "old")
        .join(select_sales(new_star, "new"), "id", "full")
        .withColumn("stays", expr(same_month))
    )
    unpivoted = joined.selectExpr(
        "*", "stack(2, false, old, true, new) as (is_new, sale)"
    ).where("sale is not null")
    revenue = "sale.amount * sale.copies"
    measures = {
        "old_revenue": ("not is_new", revenue),
        "added": ("old is null", revenue),
        "removed": ("new is null", revenue),
        "moved_in": ("is_new and old is not null and not stays", revenue),
        "moved_out": ("not is_new and new is not null and not stays", revenue),
        "corrected": ("is_new and stays", "(new.amount - old.amount) * old.copies"),
        "rematched": ("is_new and stays", "new.amount * (new.copies - old.copies)"),
        "new_revenue": ("is_new", revenue),
    }
    return unpivoted.groupBy(col("sale.month").alias("sale_month")).agg(
        *(
            sum_money(when(expr(condition), expr(value))).alias(name)
            for name, (condition, value) in measures.items()
        )
    )


def reconcile(ods_transactions: DataFrame, star: SalesStar) -> DataFrame:
    """Reconcile the fact table against the cleansed transactions by month.

    ``inflated_amount`` is the extra revenue caused by duplicate master IDs. The orphan metrics cover
    facts with no matching customer or product.
    """
    month = month_start("transaction_date").alias("sale_month")
    cleansed_by_month = with_date_and_amount(ods_transactions).groupBy(month)
    cleansed_totals = cleansed_by_month.agg(
        count("*").alias("ods_rows"), sum_money("amount").alias("ods_amount")
    )
    facts = star.facts(customer=(), product=())
    fact_totals = facts.groupBy(
        month, expr("customer_rows is null or product_rows is null as is_orphan")
    ).agg(*sales_aggregates("copies"))
    return (
        union_all([cleansed_totals, fact_totals])
        .groupBy("sale_month")
        .agg(
            total("ods_rows").alias("ods_rows"),
            sum_money("ods_amount").alias("ods_amount"),
            total("sale_count").alias("fact_rows"),
            sum_money("revenue").alias("fact_amount"),
            (sum_money("revenue") - sum_money("ods_amount"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("inflated_amount"),
            total(expr("if(is_orphan, sale_count, null)")).alias("orphan_rows"),
            sum_money(expr("if(is_orphan, revenue, null)")).alias("orphan_amount"),
        )
    )


def revenue_on_defaults(staged_transactions: DataFrame) -> DataFrame:
    """Compute how much revenue depends on quantities, prices or dates imputed during cleansing."""
    sales = _cleanse_sales(
        staged_transactions,
        (~QUANTITY_REPAIR.accepts(col("quantity"))).alias("quantity_defaulted"),
        (~PRICE_REPAIR.accepts(col("unit_price"))).alias("price_defaulted"),
        is_blank("transaction_date").alias("date_defaulted"),
    )
    date_status = expr(
        "case when date_defaulted then 'DEFAULTED' when transaction_date is null then 'UNREADABLE' else 'GIVEN' end"
    )
    group_totals = sales.groupBy(
        "quantity_defaulted", "price_defaulted", date_status.alias("date_status")
    ).agg(count("*").alias("transaction_count"), sum_money("amount").alias("revenue"))
    # There are at most twelve groups, so it is safe to collect them into one row with the grand total.
    collected = group_totals.agg(
        collect_list(struct("*")).alias("kinds"), F.sum("revenue").alias("overall")
    )
    return collected.select(inline("kinds"), "overall").selectExpr(
        *group_totals.columns,
        "try_divide(double(revenue), double(overall)) as revenue_share",
    )


def summarize_orphan_keys(
    staged_transactions: DataFrame,
    masters: Mapping[Entity, DataFrame],
    prior_masters: Mapping[Entity, DataFrame],
) -> DataFrame:
    """Summarise customer and product IDs found in sales but missing from master data, with the affected revenue.

    ``known_before`` indicates whether the ID exists in ``prior_masters``. Sales are filtered to orphans first, so
    only their dates and amounts need to be parsed.
    """

    def select_distinct_ids(df: DataFrame, entity: Entity) -> DataFrame:
        return df.select(
            normalize_business_id(entity.business_id).alias("missing_id")
        ).distinct()

    def summarize_foreign_key(key_col: str, entity: Entity) -> DataFrame:
        with_key = staged_transactions.where(~is_blank(key_col)).withColumn(
            "missing_id", normalize_business_id(key_col)
        )
        orphans = _cleanse_sales(
            lookup(
                with_key,
                select_distinct_ids(masters[entity], entity),
                "missing_id",
                "left_anti",
            ),
            "missing_id",
        )
        orphan_totals = orphans.groupBy("missing_id").agg(
            count("*").alias("transaction_count"),
            sum_money("amount").alias("total_amount"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        prior_ids = select_distinct_ids(prior_masters[entity], entity).withColumn(
            "known", lit(True)
        )
        return orphan_totals.join(prior_ids, "missing_id", "left").select(
            lit(key_col).alias("field_name"),
            *orphan_totals.columns,
            isnotnull("known").alias("known_before"),
        )

    return union_all(
        summarize_foreign_key(field.name, field.refers_to)
        for field in TRANSACTIONS.foreign_keys
    )


def _cleanse_sales(
    staged_transactions: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    return with_date_and_amount(
        cleanse(staged_transactions, TRANSACTIONS, DEFAULT_RUN, *extra_cols)
    )
