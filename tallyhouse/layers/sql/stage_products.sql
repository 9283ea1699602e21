select * replace (trim(product_id, ' ') as product_id, trim(product_name, ' ') as product_name),
    timestamp '2024-01-01' as load_timestamp,
    'SOURCE_SYSTEM' as data_source
from raw_products
where length(product_id) > 0
