select id, transaction_id, customer_id, product_id, quantity, unit_price, transaction_date, created_timestamp
from raw_transactions
