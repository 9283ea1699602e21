-- uses: ods_customers, similar_customers
with recursive links(a, b) as (
    select customer_a, customer_b from similar_customers union all select customer_b, customer_a from similar_customers
), reach(customer_id, reached) as (
    select lower(customer_id), lower(customer_id) from ods_customers
    union
    select customer_id, b from reach join links on reached = a
)
select customer_id, min(reached) as group_id, count(*) over (partition by min(reached)) as group_size
from reach
group by customer_id
