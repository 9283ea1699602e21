-- uses: findings, dq_summary, earlier_findings, earlier_dq_summary
with runs(change_number, audit_run_id, audit_timestamp) as (
    values (2, '20231201000000', timestamp '2023-12-01'), (3, '20231201000000', timestamp '2024-01-01')
),
audits as (
    select unnest([1, 2, 3]) as change_number, * from audit_history
    union all by name
    from (select 2 as change_number, * from earlier_findings union all select 3, * from findings) natural join runs
),
summaries as (
    select unnest([1, 2, 3]) as change_number, * from summary_history
    union all by name
    select runs.*, table_name, issues_found, data_quality_percentage
    from (select 2 as change_number, * from earlier_dq_summary union all select 3, * from dq_summary)
    join runs using (change_number)
)
select change_number, 'vw_dq_issues_by_type' as view_name, audit_run_id, table_name, issue_type, severity_level,
    count(*) as issues, null::decimal(5, 2) as data_quality_percentage, null::timestamp as run_timestamp
from audits group by all
union all
select change_number, 'vw_dq_trend', audit_run_id, table_name, null, null, count(*), null, min(audit_timestamp)
from audits group by all
union all
select change_number, 'vw_dq_latest_summary', audit_run_id, table_name, null, null, issues_found,
    data_quality_percentage, audit_timestamp
from summaries qualify audit_timestamp = max(audit_timestamp) over (partition by change_number, table_name)
