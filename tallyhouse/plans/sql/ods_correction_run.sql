-- uses: repaired_products, sourced_facts
with list_prices as (
    select lower(product_id) as product, arg_max(price, id) as list_price
    from repaired_products
    where is_current and identified and price_kept
    group by all
),
sales as (
    select id, transaction_id, lower(transaction_id) as record, sent.unit_price as sent_price,
        not price_kept and list_price is not null as corrected, if(corrected, list_price, unit_price) as price
    from dated_sales left join list_prices using (product)
),
reported as (
    select record, cleansed.price, count(*) as finding_count
    from sales staged join sales cleansed using (record)
    where staged.sent_price is distinct from cleansed.price::varchar
    group by all
),
published as (
    select record, count(*) as mart_rows,
        ifnull(sum(try_cast(quantity * price::decimal(24, 2) as decimal(14, 2))), 0)::decimal(24, 2) as mart_amount
    from sourced_facts join sales using (id)
    group by record
)
select id, transaction_id, price as unit_price, finding_count, mart_rows, mart_amount
from sales join reported using (record, price) join published using (record)
where corrected
