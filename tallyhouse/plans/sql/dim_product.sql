-- uses: ods_products
select row_number() over (order by id) as product_key, product_id, product_name, category, brand from ods_products
