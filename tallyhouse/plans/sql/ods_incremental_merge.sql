-- uses: ods_transactions
with untouched as (
    select * exclude (created_timestamp) from raw_transactions
    intersect select * exclude (created_timestamp) from prior_transactions
)
select * replace (
    if(id in (select id from untouched), timestamp '2023-12-01', timestamp '2024-01-01') as processed_timestamp)
from ods_transactions
