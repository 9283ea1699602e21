-- uses: newest_sales, dim_customer, dim_product
select id, transaction_id,
    (select max(customer_key) from dim_customer d where lower(d.customer_id) = customer) as customer_key,
    (select max(product_key) from dim_product d where lower(d.product_id) = product) as product_key,
    quantity, unit_price::decimal(12, 2) as unit_price, sale_date as transaction_date, amount, source_rows
from newest_sales
