-- uses: dated_sales, repaired_customers, dim_product_upsert, earlier_sourced_facts
with customers as (
    select row_number() over (order by bool_and(is_current), id) as customer_key,
        max(lower(customer_id)) filter (is_current) as customer
    from repaired_customers
    where identified
    group by id
),
now as (
    select dated_sales.id, transaction_id, customer_key, product_key, quantity,
        unit_price::decimal(12, 2) as unit_price,
        sale_date as transaction_date, amount
    from dated_sales
    left join customers using (customer)
    left join (from dim_product_upsert where change_type != 'RETIRED') listed on product = lower(listed.product_id)
),
pairs as (
    select unnest(if(now.id is null, was, now)),
        case
            when was.id is null then 'INSERTED'
            when now.id is null then 'DELETED'
            else if(was is not distinct from now, 'UNCHANGED', 'UPDATED')
        end as change_type
    from earlier_sourced_facts was
    full join now on now.id = was.id and now.customer_key is not distinct from was.customer_key
        and now.product_key is not distinct from was.product_key
)
select row_number() over (order by change_type = 'INSERTED', id, customer_key, product_key) as sale_key, * from pairs
