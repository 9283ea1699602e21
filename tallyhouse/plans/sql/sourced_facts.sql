-- uses: dated_sales, dim_customer, dim_product
select id, transaction_id, customer_key, product_key, quantity, unit_price::decimal(12, 2) as unit_price,
    sale_date as transaction_date, amount
from dated_sales
left join dim_customer on customer = lower(dim_customer.customer_id)
left join dim_product on product = lower(dim_product.product_id)
