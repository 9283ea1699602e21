-- uses: raw_cells
with prior_cells as (
    select 'customers' as table_name, id, field_name, value from prior_customers
        unpivot include nulls (value for field_name in (columns(* exclude (id, created_timestamp))))
    union all select 'products', id, field_name, value from prior_products
        unpivot include nulls (value for field_name in (columns(* exclude (id, created_timestamp))))
    union all select 'transactions', id, field_name, value from prior_transactions
        unpivot include nulls (value for field_name in (columns(* exclude (id, created_timestamp))))
    union all select 'suppliers', id, field_name, value from prior_suppliers
        unpivot include nulls (value for field_name in (columns(* exclude (id, created_timestamp))))
), differing as (
    select table_name, id, field_name,
        if(was.id is null, 'INSERTED', if(now.id is null, 'DELETED', 'UPDATED')) as change_type
    from prior_cells was full join raw_cells now using (table_name, id, field_name)
    where change_type != 'UPDATED' or was.value is distinct from now.value
)
select differing.table_name, id, change_type,
    string_agg(field_name, ',' order by ordinal_position) filter (change_type = 'UPDATED') as changed_fields
from differing
join information_schema.columns declared
    on declared.table_name = 'raw_' || differing.table_name and column_name = field_name
group by all
