-- uses: repaired_customers
with people as (
    select distinct lower(customer_id) as customer, city, age::integer as age,
        lower(first_name || ' ' || last_name) as name
    from repaired_customers
    where is_current and identified and age_kept and 'unknown' not in (lower(first_name), lower(last_name), lower(city))
), neighbours as (
    select a.customer as customer_a, b.customer as customer_b, a.name as x, b.name as y,
        unnest(range(0, length(a.name) + 1)) as cut
    from people a join people b on a.city = b.city and a.age = b.age and a.customer < b.customer
    where abs(length(a.name) - length(b.name)) <= 1
)
-- The built-in edit distance counts bytes, so the names are compared around each cut instead.
select customer_a, customer_b, min(if(x = y, 0, 1)) as name_distance
from neighbours
where x[:cut] = y[:cut] and (x[cut + 2:] in (y[cut + 1:], y[cut + 2:]) or x[cut + 1:] = y[cut + 2:])
group by all
