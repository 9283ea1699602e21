select audit_run_id, table_name, count(*) as issues_found, min(audit_timestamp) as run_timestamp
from audit_history
group by all
