-- uses: source_ids
select 'staging_' || entity as table_name,
    count(id) as raw_rows,
    count(id) filter (ifnull(business_id, '') = '') as dropped_rows,
    count(id) filter (business_id > '') as staged_rows,
    count(id) filter (regexp_full_match(business_id, ' +')) as empty_id_rows,
    count(distinct nullif(lower(trim(business_id, ' ')), '')) as distinct_ids
from source_ids
group by all
