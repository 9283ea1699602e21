-- uses: stage_transactions, repaired_customers, repaired_products
-- Both foreign keys of every staged transaction, against the master rows of both extracts.
select is_current, 'transactions' as table_name, transaction_id as record_id, unnest([
    {field: 'customer_id', original: customer_id, cleaned: 'NOT_FOUND_IN_ODS_CUSTOMERS',
        verdict: if(has_customer, null, 'REFERENTIAL_MISMATCH/CRITICAL')},
    {field: 'product_id', original: product_id, cleaned: 'NOT_FOUND_IN_ODS_PRODUCTS',
        verdict: if(has_product, null, 'REFERENTIAL_MISMATCH/CRITICAL')}
]) as checked
from (
    select *,
        exists (from repaired_customers m
            where m.identified and m.is_current = s.is_current and lower(m.customer_id) = lower(s.customer_id)
        ) as has_customer,
        exists (from repaired_products m
            where m.identified and m.is_current = s.is_current and lower(m.product_id) = lower(s.product_id)
        ) as has_product
    from (select *, unnest([true, false]) as is_current from stage_transactions) s
)
