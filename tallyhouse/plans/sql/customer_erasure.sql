-- uses: earlier_stage_customers, earlier_stage_transactions, earlier_ods_to_warehouse, earlier_findings
with erased as (
    select lower(trim(customer_id, ' ')) as customer from prior_customers where customer not in ('', 'unknown')
    except select lower(trim(customer_id, ' ')) from raw_customers
),
stored as (
    select 'staging_customers' as table_name, customer_id, null::decimal(14, 2) as amount from earlier_stage_customers
    union all select unnest(['ods_customers', 'dim_customer', 'dm_marketing_customers']), customer_id, null
        from earlier_stage_customers where customer_id > ''
    union all select 'staging_transactions', customer_id, null from earlier_stage_transactions
    union all select 'ods_transactions', customer_id, null from earlier_stage_transactions where transaction_id > ''
    union all select unnest(['fact_sales', 'dm_finance_sales']), customer_id, amount from earlier_ods_to_warehouse
    union all select 'data_quality_audit',
        case when table_name = 'customers' then record_id when field_name = 'customer_id' then original_value end, null
        from (from earlier_findings union all by name from audit_history)
),
tables as (
    select unnest(['staging_customers', 'ods_customers', 'dim_customer', 'dm_marketing_customers', 'data_quality_audit',
        'staging_transactions', 'ods_transactions', 'fact_sales', 'dm_finance_sales']) as table_name
)
select table_name,
    if(table_name similar to '.*(transactions|sales)', 0, count(customer)) as deleted_rows,
    count(customer) - deleted_rows as changed_rows,
    count(stored.table_name) - deleted_rows as row_count,
    if(table_name like '%sales', ifnull(sum(amount), 0), null)::decimal(24, 2) as total_amount
from tables left join stored using (table_name) left join erased on customer = lower(trim(customer_id, ' '))
group by table_name
