-- uses: summaries_by_extract
with earlier as (
    select table_name, count(business_id) as staged_rows,
        if(table_name = 'staging_transactions', count(distinct lower(trim(business_id, ' '))), 0) as flagged,
        if(table_name = 'staging_transactions', 2 * staged_rows, 0) as orphans
    from (select table_name from source_to_staging)
    left join (
        select 'staging_customers' as table_name, nullif(customer_id, '') as business_id from prior_customers
        union all select 'staging_products', nullif(product_id, '') from prior_products
        union all select 'staging_transactions', nullif(transaction_id, '') from prior_transactions
        union all select 'staging_suppliers', nullif(supplier_id, '') from prior_suppliers
    ) using (table_name)
    group by table_name
)
select * exclude (is_current) from summaries_by_extract where not is_current
union all
select '20231201000000', table_name, staged_rows, staged_rows - flagged, orphans, orphans, 0, 0, 0,
    (((20000 * (staged_rows - flagged) + staged_rows) // nullif(2 * staged_rows, 0)) * 0.01)::decimal(5, 2),
    timestamp '2023-12-01'
from earlier
