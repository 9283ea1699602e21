-- uses: raw_cells
select table_name, business_id, count(*) as row_count, count(distinct other_values) as version_count,
    min(id) as first_id, max(id) as last_id
from (
    select table_name, id, lower(trim(business_id, ' ')) as business_id, list(value order by field_name) as other_values
    from raw_cells
    where field_name != table_name[:-2] || '_id'
    group by all
)
where business_id > ''
group by all
having count(*) > 1
