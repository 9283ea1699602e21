-- uses: repaired_customers
select id, customer_id, first_name, last_name, age, gender, city, state, registration_date, annual_income, total_orders,
    score::varchar as data_quality_score, 'CLEANED' as cleaning_status, timestamp '2024-01-01' as processed_timestamp
from repaired_customers
where is_current and identified
