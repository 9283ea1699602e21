-- uses: ods_customers, ods_products, ods_transactions, ods_suppliers
select table_name, data_quality_score::integer as data_quality_score, count(*) as row_count
from (
    select 'ods_customers' as table_name, data_quality_score from ods_customers
    union all select 'ods_products', data_quality_score from ods_products
    union all select 'ods_transactions', data_quality_score from ods_transactions
    union all select 'ods_suppliers', data_quality_score from ods_suppliers
)
group by all
