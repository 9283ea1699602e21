-- uses: findings
select '20240101000000' as audit_run_id, *, timestamp '2024-01-01' as audit_timestamp, 'STAGING_TO_ODS' as process_name
from findings
