-- uses: findings_by_extract
select '20240101000000' as audit_run_id, * exclude (is_current),
    timestamp '2024-01-01' as audit_timestamp, 'STAGING_TO_ODS' as process_name
from findings_by_extract
where not is_current
