select audit_run_id, table_name, issue_type, severity_level, count(*) as issues from audit_history group by all
