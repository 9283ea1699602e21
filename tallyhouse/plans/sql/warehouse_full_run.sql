-- uses: source_to_staging, findings, fact_sales, ods_transactions, ods_suppliers
select table_name, staged_rows as row_count, null::decimal(24, 2) as total_amount from source_to_staging
union all select 'ods_customers', count(*), null from ods_customers
union all select 'ods_products', count(*), null from ods_products
union all select 'ods_transactions', count(*), null from ods_transactions
union all select unnest(['ods_suppliers', 'dm_hr_suppliers']), count(*), null from ods_suppliers
union all select unnest(['dim_customer', 'dm_marketing_customers']), count(*), null from dim_customer
union all select 'dim_product', count(*), null from dim_product
union all select unnest(['fact_sales', 'dm_finance_sales']), count(*), ifnull(sum(amount), 0)::decimal(24, 2)
    from fact_sales
union all select 'data_quality_audit', count(*), null from findings
union all values ('data_quality_summary', 4, null), ('etl_control_log', 5, null)
