-- uses: fact_sales
select sale_key, transaction_id, customer_key, customer_id, age, state, product_key, product_id, category,
    transaction_date, amount
from fact_sales left join dim_customer using (customer_key) left join dim_product using (product_key)
