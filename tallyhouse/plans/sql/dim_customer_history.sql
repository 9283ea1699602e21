-- uses: repaired_customers
with entered as (
    select lower(customer_id) as customer_id, id, sent.created_timestamp as valid_from,
        {first_name: first_name, last_name: last_name, age: age::integer, gender: gender, city: city, state: state}
            as attributes
    from repaired_customers
    where is_current and identified
), openers as (
    from entered
    qualify attributes is distinct from lag(attributes) over (
        partition by customer_id order by valid_from nulls first, id)
)
select customer_id, (row_number() over versions)::integer as version_number, unnest(attributes),
    valid_from, lead(valid_from) over versions as valid_to, lead(id) over versions is null as is_current
from openers
window versions as (partition by customer_id order by valid_from nulls first, id)
