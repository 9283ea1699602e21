-- uses: warehouse_full_run, earlier_warehouse_full_run, summaries_by_extract
with calls(call_number, is_current, pattern) as (
    values (1, true, 'staging_.*'), (2, false, '(dim|fact)_.*'), (4, true, 'ods_.*'), (6, false, 'dm_(fin|mar).*'),
        (6, true, 'dm_hr.*'), (7, true, '(dim|fact)_.*'), (8, true, 'dm_.*')
),
audited as (
    select sum(clean_records)::bigint as clean_records, sum(issues_found)::bigint as issues_found
    from summaries_by_extract
    where not is_current
)
select call_number, table_name, row_count, total_amount, null::bigint as clean_records, null::bigint as issues_found
from (select true as is_current, * from warehouse_full_run union all select false, * from earlier_warehouse_full_run)
join calls using (is_current)
where table_name similar to pattern
union all select 3, table_name, row_count + (select issues_found from audited), null, null, null
    from earlier_warehouse_full_run where table_name = 'data_quality_audit'
union all select 5, 'data_quality_summary', 8, null, clean_records, issues_found from audited
