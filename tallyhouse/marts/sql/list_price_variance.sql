-- uses: dated_sales, repaired_products
with priced as (
    select s.product, s.amount, s.quantity * l.price::decimal(24, 2) as at_list_price
    from dated_sales s
    left join (from repaired_products where is_current and identified and price_kept) l
        on lower(l.product_id) = s.product and l.sent.created_timestamp::date <= s.sale_date
    where s.price_kept and s.sale_date is not null and s.amount is not null
    qualify row_number() over (partition by s.id order by l.sent.created_timestamp desc, l.id desc) = 1
)
select product as product_id, count(at_list_price) as listed_sales, count(*) - listed_sales as unlisted_sales,
    ifnull(sum(amount) filter (at_list_price is not null), 0)::decimal(24, 2) as sold_value,
    ifnull(sum(at_list_price), 0)::decimal(24, 2) as list_value,
    (list_value - sold_value)::decimal(24, 2) as discount_value
from priced
group by product
