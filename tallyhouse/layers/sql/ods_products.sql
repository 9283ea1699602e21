-- uses: repaired_products
select id, product_id, product_name, category, brand, price,
    score::varchar as data_quality_score, 'CLEANED' as cleaning_status, timestamp '2024-01-01' as processed_timestamp
from repaired_products
where is_current and identified
