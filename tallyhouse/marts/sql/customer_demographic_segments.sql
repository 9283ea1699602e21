-- uses: fact_sales
select state, gender, age // 10 * 10 as age_band,
    count(distinct dim_customer.customer_key) as customer_count,
    count(distinct fact_sales.customer_key) as buyer_count,
    count(sale_key) as sale_count,
    ifnull(sum(amount), 0)::decimal(24, 2) as revenue
from dim_customer left join fact_sales using (customer_key)
group by all
