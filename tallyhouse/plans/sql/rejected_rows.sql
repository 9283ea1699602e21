-- uses: source_ids
select entity as table_name, id,
    if(business_id is null, 'NULL_ID', if(business_id = '', 'EMPTY_ID', 'SPACES_ID')) as reason,
    if(reason = 'SPACES_ID', 'STAGING_TO_ODS', 'SOURCE_TO_STAGING') as dropped_in,
    created_timestamp
from source_ids
where id is not null and regexp_full_match(ifnull(business_id, ''), ' *')
