-- uses: source_to_staging, findings_by_extract
-- The current run's summary. is_current tells against which extract's cleansed tables it was audited.
select staged.is_current, '20240101000000' as audit_run_id, staged.table_name,
    staged_rows as total_records,
    greatest(staged_rows - count(distinct lower(record_id)), 0) as clean_records,
    count(record_id) as issues_found,
    count(*) filter (severity_level = 'CRITICAL') as critical_issues,
    count(*) filter (severity_level = 'HIGH') as high_issues,
    count(*) filter (severity_level = 'MEDIUM') as medium_issues,
    count(*) filter (severity_level = 'LOW') as low_issues,
    (((20000 * clean_records + staged_rows) // nullif(2 * staged_rows, 0)) * 0.01)::decimal(5, 2)
        as data_quality_percentage,
    timestamp '2024-01-01' as audit_timestamp
from (select table_name, staged_rows, unnest([true, false]) as is_current from source_to_staging) staged
left join findings_by_extract found
    on found.is_current = staged.is_current and 'staging_' || found.table_name = staged.table_name
group by staged.is_current, staged.table_name, staged_rows
