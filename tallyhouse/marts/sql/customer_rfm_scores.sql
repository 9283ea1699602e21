-- uses: fact_sales
select *,
    (1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over ())::integer as recency_score,
    (1 + 5 * (rank() over (order by purchase_days) - 1) // count(*) over ())::integer as frequency_score,
    (1 + 5 * (rank() over (order by revenue) - 1) // count(*) over ())::integer as monetary_score
from (
    select customer_key, (date '2024-01-01' - max(transaction_date))::integer as recency_days,
        count(distinct transaction_date) as purchase_days, ifnull(sum(amount), 0)::decimal(24, 2) as revenue
    from fact_sales
    where customer_key is not null and transaction_date < date '2024-01-01'
    group by all
)
