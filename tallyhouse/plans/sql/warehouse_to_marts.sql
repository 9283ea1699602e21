-- uses: fact_sales, ods_suppliers
select 'dm_finance_sales' as mart, sale_key as row_key, transaction_id as business_id, amount,
    null as city, null as email
from fact_sales
union all select 'dm_marketing_customers', customer_key, customer_id, null, city, null from dim_customer
union all select 'dm_hr_suppliers', id, supplier_id, null, city, email from ods_suppliers
