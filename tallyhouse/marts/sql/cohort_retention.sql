-- uses: fact_sales
with purchases as (
    select *, date_trunc('month', min(transaction_date) over (partition by customer_key))::date as cohort_month
    from fact_sales
    where customer_key is not null and transaction_date is not null
)
select cohort_month, date_diff('month', cohort_month, transaction_date)::integer as months_since,
    count(distinct customer_key) as active_customers, cohort_size, active_customers / cohort_size as retention,
    ifnull(sum(amount), 0)::decimal(24, 2) as revenue
from purchases
join (select cohort_month, count(distinct customer_key) as cohort_size from purchases group by all) using (cohort_month)
group by cohort_month, months_since, cohort_size
