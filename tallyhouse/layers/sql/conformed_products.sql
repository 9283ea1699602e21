select id, product_id, product_name, category, brand,
    if(regexp_full_match(price, '[[:space:]]*[+-]?(\d+[.]?\d*|[.]\d+)([eE][+-]?\d+)?[[:space:]]*'),
        try_cast(price as decimal(10, 2)), null) as price,
    null::varchar as data_quality_score, 'PENDING' as cleaning_status, timestamp '2024-01-01' as processed_timestamp
from raw_products
