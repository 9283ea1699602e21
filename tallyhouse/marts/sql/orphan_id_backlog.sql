-- uses: dated_sales
with named as (
    select 'customer_id' as field_name, lower(trim(sent.customer_id, ' ')) as missing_id, amount, sale_date
    from dated_sales
    union all select 'product_id', lower(trim(sent.product_id, ' ')), amount, sale_date from dated_sales
), known_now as (
    select 'customer_id' as field_name, lower(trim(customer_id, ' ')) as missing_id from raw_customers
    union select 'product_id', lower(trim(product_id, ' ')) from raw_products
), known_then as (
    select 'customer_id' as field_name, lower(trim(customer_id, ' ')) as missing_id from prior_customers
    union select 'product_id', lower(trim(product_id, ' ')) from prior_products
)
select field_name, missing_id, count(*) as transaction_count, ifnull(sum(amount), 0)::decimal(24, 2) as total_amount,
    min(sale_date) as first_date, max(sale_date) as last_date, count(known_then.missing_id) > 0 as known_before
from (from named anti join known_now using (field_name, missing_id))
left join known_then using (field_name, missing_id)
where missing_id > ''
group by all
