-- Every text value of the current extract, with the business ID of its row.
select 'customers' as table_name, id, business_id, field_name, value
from (select customer_id as business_id, * from raw_customers) unpivot include nulls (value for field_name in (
    customer_id, first_name, last_name, age, gender, city, state, registration_date, annual_income, total_orders))
union all
select 'products', id, business_id, field_name, value
from (select product_id as business_id, * from raw_products) unpivot include nulls (value for field_name in (
    product_id, product_name, category, brand, price))
union all
select 'transactions', id, business_id, field_name, value
from (select transaction_id as business_id, * from raw_transactions) unpivot include nulls (value for field_name in (
    transaction_id, customer_id, product_id, quantity, unit_price, transaction_date))
union all
select 'suppliers', id, business_id, field_name, value
from (select supplier_id as business_id, * from raw_suppliers) unpivot include nulls (value for field_name in (
    supplier_id, supplier_name, email, city))
