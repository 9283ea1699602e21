select * replace (
        trim(transaction_id, ' ') as transaction_id,
        trim(customer_id, ' ') as customer_id,
        trim(product_id, ' ') as product_id),
    timestamp '2024-01-01' as load_timestamp,
    'SOURCE_SYSTEM' as data_source
from raw_transactions
where length(transaction_id) > 0
