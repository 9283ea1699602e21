-- uses: raw_fields, raw_cells
select table_name, field_name,
    count(id) as row_count,
    count(id) - count(value) as null_count,
    count(*) filter (value = '') as empty_count,
    count(*) filter (regexp_full_match(value, ' +')) as spaces_count,
    count(*) filter (regexp_matches(value, '[^ ]') and (value[1] = ' ' or value[-1] = ' ')) as padded_count,
    count(distinct value) as distinct_values,
    max(length(value))::integer as max_length,
    first(value order by frequency desc, value) as top_value,
    ifnull(max(frequency), 0) as top_count
from raw_fields
left join (select *, count(value) over (partition by table_name, field_name, value) as frequency from raw_cells)
    using (table_name, field_name)
group by all
