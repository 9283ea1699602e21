-- The business ID of every source row. An empty table has one row without an id.
select entity, id, business_id, created_timestamp
from (values ('customers'), ('products'), ('transactions'), ('suppliers')) entities(entity)
left join (
    select 'customers' as entity, id, customer_id as business_id, created_timestamp from raw_customers
    union all select 'products', id, product_id, created_timestamp from raw_products
    union all select 'transactions', id, transaction_id, created_timestamp from raw_transactions
    union all select 'suppliers', id, supplier_id, created_timestamp from raw_suppliers
) using (entity)
