-- uses: dated_sales
with prices as (
    select id, transaction_id, product as product_id, unit_price
    from dated_sales
    where price_kept and product != 'unknown'
), medians as (
    select product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] as median_price, count(*) as price_count
    from prices
    group by product_id
)
select prices.*, median_price, price_count
from prices join medians using (product_id)
where unit_price > 10 * median_price or 10 * unit_price < median_price
