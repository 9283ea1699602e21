-- uses: fact_sales
select sale_month, ods_rows, ods_amount, fact_rows, fact_amount,
    (fact_amount - ods_amount)::decimal(24, 2) as inflated_amount, orphan_rows, orphan_amount
from (
    select date_trunc('month', sale_date)::date as sale_month, count(*) as ods_rows,
        ifnull(sum(amount), 0)::decimal(24, 2) as ods_amount
    from dated_sales
    group by all
) join (
    select date_trunc('month', transaction_date)::date as fact_month, count(*) as fact_rows,
        ifnull(sum(amount), 0)::decimal(24, 2) as fact_amount,
        count(*) filter (customer_key is null or product_key is null) as orphan_rows,
        ifnull(sum(amount) filter (customer_key is null or product_key is null), 0)::decimal(24, 2) as orphan_amount
    from fact_sales
    group by all
) on sale_month is not distinct from fact_month
