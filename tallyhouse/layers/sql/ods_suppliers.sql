-- uses: repaired_suppliers
select id, supplier_id, supplier_name, email, city,
    score::varchar as data_quality_score, 'CLEANED' as cleaning_status, timestamp '2024-01-01' as processed_timestamp
from repaired_suppliers
where is_current and identified
