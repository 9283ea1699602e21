-- uses: supplier_addresses
with recursive links(a, b) as (
    select distinct one.supplier, other.supplier
    from supplier_addresses one join supplier_addresses other using (address)
), reach(supplier, reached) as (
    select supplier, supplier from supplier_addresses
    union
    select supplier, b from reach join links on reached = a
), members as (
    select supplier, min(reached) as group_id from reach group by supplier
)
select supplier as supplier_id, group_id, group_size, address_count
from members join (
    select group_id, count(distinct supplier) as group_size, count(distinct address) as address_count
    from members join supplier_addresses using (supplier)
    group by group_id
) using (group_id)
