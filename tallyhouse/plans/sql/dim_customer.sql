-- uses: ods_customers
select row_number() over (order by id) as customer_key,
    customer_id, first_name, last_name, age::integer as age, gender, city, state
from ods_customers
