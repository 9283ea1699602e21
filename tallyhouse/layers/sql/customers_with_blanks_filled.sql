-- uses: repaired_customers
select id, customer_id, first_name, last_name, registration_date, annual_income, total_orders
from repaired_customers
where is_current
