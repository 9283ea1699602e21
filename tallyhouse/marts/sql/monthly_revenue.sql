-- uses: fact_sales
with months as (
    select date_trunc('month', transaction_date)::date as sale_month, count(*) as sale_count,
        sum(quantity)::bigint as units, count(distinct customer_key) as buyer_count,
        ifnull(sum(amount), 0)::decimal(24, 2) as revenue
    from fact_sales
    group by all
)
select *,
    (select sum(revenue)::decimal(24, 2) from months m
        where year(m.sale_month) = year(months.sale_month) and m.sale_month <= months.sale_month) as year_to_date,
    (select revenue from months m where m.sale_month + interval 1 month = months.sale_month) as previous_revenue
from months
