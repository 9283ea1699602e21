-- uses: sourced_facts
select row_number() over (order by id, customer_key, product_key) as sale_key, * exclude (id) from sourced_facts
