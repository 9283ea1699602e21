-- The text columns of the source tables.
select table_name[5:] as table_name, column_name as field_name
from information_schema.columns
where table_name in ('raw_customers', 'raw_products', 'raw_transactions', 'raw_suppliers') and data_type = 'VARCHAR'
