select * replace (
        trim(customer_id, ' ') as customer_id, trim(first_name, ' ') as first_name, trim(last_name, ' ') as last_name),
    timestamp '2024-01-01' as load_timestamp,
    'SOURCE_SYSTEM' as data_source
from raw_customers
where length(customer_id) > 0
