-- uses: fact_sales
select sale_month, category,
    (row_number() over (partition by sale_month, category order by units desc, revenue desc, product_key))::integer
        as product_rank,
    product_key, product_id, product_name, units, revenue, buyer_count
from (
    select date_trunc('month', transaction_date)::date as sale_month, product_key, sum(quantity)::bigint as units,
        ifnull(sum(amount), 0)::decimal(24, 2) as revenue, count(distinct customer_key) as buyer_count
    from fact_sales
    where transaction_date is not null
    group by all
) join dim_product using (product_key)
qualify product_rank <= 10
