select * from summary_history qualify audit_timestamp = max(audit_timestamp) over (partition by table_name)
