-- uses: repaired_transactions
select id, transaction_id, customer_id, product_id, quantity, unit_price, transaction_date,
    score::varchar as data_quality_score, 'CLEANED' as cleaning_status, timestamp '2024-01-01' as processed_timestamp
from repaired_transactions
where is_current and identified
