-- uses: fact_sales
select map {1: 'category_brand', 2: 'category_state', 3: 'category', 6: 'state', 7: 'total'}
        [grouping(category, brand, state)] as grouped_by,
    category, brand, state, count(*) as sale_count, sum(quantity)::bigint as units,
    ifnull(sum(amount), 0)::decimal(24, 2) as revenue
from fact_sales left join dim_product using (product_key) left join dim_customer using (customer_key)
group by grouping sets ((category, brand), (category, state), (category), (state), ())
having count(*) > 0
